"""Classify skills as required or preferred from the context of their mention in a description."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from hiretide.functions.sql import regex_replace
from hiretide.functions.text import lowercase_chars
from hiretide.learning import surroundings
from hiretide.learning.training import (
    IS_TEST,
    IS_TRAIN,
    ScoringResult,
    fit_binary_classifier,
    is_constant_model,
    load_model,
    report_metrics,
    split_by_digest,
    with_probability,
)
from hiretide.operators.labels import get_latest_labels, tag_descriptions
from hiretide.operators.staging import DESCRIPTION_COLUMN
from hiretide.schemas import VERSION_KEY
from hiretide.sources.scratch import materialize
from hiretide.sources.workers import prepare_workers


def infer_required_skills(
    payloads: DataFrame, taxonomy: DataFrame, reviews: DataFrame, folder: str
) -> ScoringResult:
    """Train a classifier and predict `required_probability` per version and matched skill."""
    prepare_workers(payloads.sparkSession)
    versions = materialize(
        tag_descriptions(payloads, taxonomy)
        .join(get_latest_labels(reviews), VERSION_KEY, "left")
        .selectExpr(
            f"* EXCEPT ({DESCRIPTION_COLUMN}, labels)",
            lowercase_chars(DESCRIPTION_COLUMN) + " AS text",
        )
        .transform(_with_word_positions)
    )
    mentions = (
        _mentions(versions)
        .selectExpr(
            "*",
            """CASE WHEN array_contains(required, skill) THEN true
                    WHEN array_contains(preferred, skill) THEN false END AS labelled_required""",
        )
        .selectExpr(
            "*", split_by_digest("payload_hash", "labelled_required IS NOT NULL")
        )
    )
    train_df = mentions.filter(IS_TRAIN).selectExpr(
        "*", "double(labelled_required) AS label"
    )
    fit_binary_classifier(
        [
            HashingTF(
                numFeatures=1 << 16, binary=True, inputCol="terms", outputCol="features"
            )
        ],
        LogisticRegression(regParam=0.003, standardization=False, maxIter=30),
        train_df.withColumn("terms", surroundings.terms("words", "position")),
        folder,
    )
    scored = materialize(
        _with_probability(mentions, folder).selectExpr(
            "posting_key",
            "payload_hash",
            "skill",
            "split",
            "labelled_required",
            "probability AS required_probability",
        )
    )
    metrics = scored.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        "avg(int((required_probability >= 0.5) = labelled_required)) AS accuracy",
    )
    return ScoringResult(scored, report_metrics(metrics, folder))


def score_required_skills(
    payloads: DataFrame, taxonomy: DataFrame, folder: str
) -> DataFrame:
    """Return `required_probability` per version and matched skill using a saved model."""
    prepare_workers(payloads.sparkSession)
    versions = materialize(
        tag_descriptions(payloads, taxonomy)
        .selectExpr(
            f"* EXCEPT ({DESCRIPTION_COLUMN})",
            lowercase_chars(DESCRIPTION_COLUMN) + " AS text",
        )
        .transform(_with_word_positions)
    )
    return _with_probability(_mentions(versions), folder).selectExpr(
        *VERSION_KEY, "skill", "probability AS required_probability"
    )


def _with_word_positions(versions: DataFrame) -> DataFrame:
    """Replace the text with its hashed `words`, and each match's regex with its word index."""
    # Each separator becomes one space, so a match's word index is the number of spaces before it.
    spaced_text = regex_replace("text", r"[^a-z \p{L}\p{N}]", " ")
    prefix = "left(spaced, regexp_instr(text, found.regex) - 1)"
    position = f"transform(array({prefix}), head -> length(head) - length(replace(head, ' ')))[0]"
    return versions.selectExpr("*", f"{spaced_text} AS spaced").selectExpr(
        "* EXCEPT (text, spaced, matches)",
        "transform(split(spaced, ' '), word -> hash(word)) AS words",
        f"transform(matches, found -> struct(found.skill, {position} AS position)) AS matches",
    )


def _mentions(versions: DataFrame) -> DataFrame:
    """Return one row per version and skill, with the `position` of the skill's first mention."""
    first_position = "array_min(filter(matches, found -> found.skill = skill).position)"
    return versions.selectExpr("*", "explode(matched_skills) AS skill").selectExpr(
        "* EXCEPT (matches)", f"{first_position} AS position"
    )


def _with_probability(mentions: DataFrame, folder: str) -> DataFrame:
    if is_constant_model(mentions.sparkSession, folder):
        return with_probability(mentions, folder)
    model = load_model(mentions.sparkSession, folder).stages[-1]
    return mentions.withColumn(
        "probability", surroundings.probability("words", "position", model)
    )
