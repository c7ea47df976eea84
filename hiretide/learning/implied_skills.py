"""Learn from labels to predict skills that a description only implies or the patterns miss.

The model is a human-readable, editable table of cues. Each cue has a phrase, a skill, and a
reliability: how often descriptions containing the phrase are labelled with that skill. Training
and scoring are both implemented as joins.
"""

from pyspark.sql import DataFrame

from hiretide.errors import MissingInputError
from hiretide.functions.sql import to_columns, once
from hiretide.functions.text import lowercase_chars, word_ngrams, words
from hiretide.learning.training import (
    IS_TEST,
    IS_TRAIN,
    ScoringResult,
    report_metrics,
    split_by_digest,
)
from hiretide.operators.grouping import join_group_aggregates
from hiretide.operators.labels import get_latest_labels, tag_descriptions
from hiretide.operators.staging import DESCRIPTION_COLUMN
from hiretide.schemas import VERSION_KEY
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.scratch import materialize

# Pseudo-count of false positives added to every cue, so that rare phrases get a low reliability.
PRIOR_MISSES = 2
MIN_RELIABILITY = 0.6

CUES_SCHEMA = "phrase STRING, skill STRING, reliability DOUBLE"


def infer_implied_skills(
    payloads: DataFrame, taxonomy: DataFrame, reviews: DataFrame, folder: str
) -> ScoringResult:
    """Learn and save cues, then predict matched plus implied skills for each described version."""
    versions = materialize(
        tag_descriptions(payloads, taxonomy)
        .join(get_latest_labels(reviews), VERSION_KEY, "left")
        .selectExpr(
            "posting_key",
            "payload_hash",
            split_by_digest("payload_hash", "labels IS NOT NULL"),
            "matched_skills",
            "labels",
            DESCRIPTION_COLUMN,
        )
    )
    cues_table = ParquetTable(payloads.sparkSession, f"{folder}/model", CUES_SCHEMA)
    cues_table.append(learn_cues(versions.filter(IS_TRAIN)))
    scored = materialize(
        apply_cues(versions, cues_table.read()).drop(DESCRIPTION_COLUMN)
    )

    def f1_expr(skills_column: str) -> str:
        true_positives = f"sum(array_size(array_intersect({skills_column}, labels)))"
        return f"try_divide(2 * {true_positives}, sum(array_size({skills_column}) + array_size(labels)))"

    metrics = scored.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        f1_expr("matched_skills") + " AS matched_f1",
        f1_expr("predicted_skills") + " AS predicted_f1",
    )
    return ScoringResult(scored.drop("labels"), report_metrics(metrics, folder))


def score_implied_skills(
    payloads: DataFrame, taxonomy: DataFrame, folder: str
) -> DataFrame:
    """Return each described version's `matched_skills` and `predicted_skills` using saved cues."""
    spark = payloads.sparkSession
    if not Location(spark, f"{folder}/model/_SUCCESS").exists():
        raise MissingInputError(f"there are no cues for implied skills at {folder}")
    cues = ParquetTable(spark, f"{folder}/model", CUES_SCHEMA).read()
    versions = tag_descriptions(payloads, taxonomy)
    versions = materialize(
        versions.select(*VERSION_KEY, "matched_skills", DESCRIPTION_COLUMN)
    )
    return apply_cues(versions, cues).drop(DESCRIPTION_COLUMN)


def learn_cues(train_df: DataFrame) -> DataFrame:
    """Find phrases that reliably co-occur with a labelled skill that no pattern matched."""
    phrases = _with_words(train_df).selectExpr(
        "array_except(labels, matched_skills) AS missed",
        f"explode({word_ngrams('words', 2)}) AS phrase",
    )
    pair_counts = (
        phrases.selectExpr("phrase", "explode(missed) AS skill")
        .groupBy("phrase", "skill")
        .count()
    )
    phrase_counts = phrases.groupBy("phrase").agg(*to_columns("count(*) AS uses"))
    return (
        join_group_aggregates(
            pair_counts.filter(f"count > {PRIOR_MISSES}"), phrase_counts, ["phrase"]
        )
        .selectExpr(
            "phrase", "skill", f"count / (uses + {PRIOR_MISSES}) AS reliability"
        )
        .filter(f"reliability >= {MIN_RELIABILITY}")
    )


def apply_cues(versions: DataFrame, cues: DataFrame) -> DataFrame:
    """Add `predicted_skills` to versions that have a description and `matched_skills`."""
    implied_skills = (
        _with_words(versions)
        .selectExpr("*", "posexplode(words) AS (i, word)")
        .selectExpr(
            *VERSION_KEY, "stack(2, word, word || ' ' || get(words, i + 1)) AS phrase"
        )
        .join(cues, "phrase")
        .groupBy(*VERSION_KEY)
        .agg(*to_columns("collect_set(skill) AS implied"))
    )
    return versions.join(implied_skills, VERSION_KEY, "left").selectExpr(
        *versions.columns,
        "sort_array(array_union(matched_skills, nvl(implied, array()))) AS predicted_skills",
    )


def _with_words(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "*", once(words(lowercase_chars(DESCRIPTION_COLUMN))) + " AS words"
    )
