"""Predict job families from descriptions, for postings whose titles match no rule.

The model is naive Bayes on unigrams and bigrams. It is stored as two Parquet tables, so the
vocabulary can be any size and downstream jobs can score with a join.
"""

import math

from pyspark.sql import DataFrame

from hiretide.errors import MissingInputError
from hiretide.functions.sql import collection_literal, to_columns, quoted
from hiretide.functions.text import lowercase_chars, word_ngrams, words
from hiretide.functions.titles import DEFAULT_FAMILY
from hiretide.learning.training import (
    IS_TEST,
    IS_TRAIN,
    ScoringResult,
    report_metrics,
    split_by_digest,
)
from hiretide.operators.grouping import join_group_aggregates
from hiretide.operators.staging import DESCRIPTION_COLUMN
from hiretide.sources.files import Location
from hiretide.sources.scratch import materialize
from hiretide.sources.small import create_small_df

# Feature selection: a phrase must occur in at least MIN_ROLES roles, and its chi-squared statistic
# across job families must be at least MIN_CLASS_SKEW per degree of freedom.
MIN_ROLES = 3
MIN_CLASS_SKEW = 3.0
SMOOTHING = 0.3

# Decimal sums are order-independent, so identical texts get identical scores.
_DECIMAL_TYPE = "DECIMAL(8, 6)"


def infer_job_family(postings: DataFrame, folder: str) -> ScoringResult:
    """Train on rule-assigned job families and predict one for every posting with a description.

    Descriptions are the only input feature. All postings of a role fall in the same split. The
    model is saved to a new folder.
    """
    examples = materialize(
        postings.selectExpr(
            "posting_key",
            "requisition_key",
            split_by_digest(
                "requisition_key", f"job_family != {quoted(DEFAULT_FAMILY)}"
            ),
            "job_family AS rule_family",
            DESCRIPTION_COLUMN,
        )
    ).filter(f"{DESCRIPTION_COLUMN} IS NOT NULL")
    _fit(examples.filter(IS_TRAIN), f"{folder}/model")
    scored = materialize(
        examples.join(score_job_family(examples, folder), "posting_key").selectExpr(
            "posting_key", "split", "rule_family", "predicted_family", "confidence"
        )
    )
    metrics = scored.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_family <=> rule_family)) AS accuracy",
    )
    return ScoringResult(scored, report_metrics(metrics, folder))


def score_job_family(postings: DataFrame, folder: str) -> DataFrame:
    """Return each described posting's `predicted_family` and `confidence` using a saved model."""
    spark = postings.sparkSession
    if not Location(spark, f"{folder}/model/families").exists():
        raise MissingInputError(f"there is no job family model at {folder}")
    families = sorted(spark.read.parquet(f"{folder}/model/families").collect())
    family_names = collection_literal([row.family for row in families], "ARRAY<STRING>")
    score_exprs = [
        f"{math.log(row.roles)}D + nvl(sum(log_chances[{i}]), 0)"
        for i, row in enumerate(families)
    ]
    return (
        _explode_phrases(
            postings.filter(f"{DESCRIPTION_COLUMN} IS NOT NULL"), "posting_key"
        )
        .join(spark.read.parquet(f"{folder}/model/phrases"), "phrase", "left")
        .groupBy("posting_key")
        .agg(
            *to_columns(
                f"CAST(array({', '.join(score_exprs)}) AS ARRAY<DOUBLE>) AS scores"
            )
        )
        .selectExpr("*", "array_max(scores) AS best")
        .selectExpr(
            "*",
            "aggregate(scores, 0D, (sum, score) -> sum + exp(score - best)) AS odds",
        )
        .selectExpr(
            "posting_key",
            f"get({family_names}, int(array_position(scores, best)) - 1) AS predicted_family",
            "nvl(try_divide(1, odds), 0) AS confidence",
        )
    )


def _fit(train_df: DataFrame, folder: str) -> None:
    """Fit the naive Bayes model and write its tables to `folder`.

    Each role has a total weight of 1 regardless of how often it is listed, split equally across
    its distinct descriptions.
    """
    texts = materialize(
        train_df.select("requisition_key", "rule_family", DESCRIPTION_COLUMN).distinct()
    )
    weights = texts.groupBy("requisition_key").agg(
        *to_columns("1 / count(*) AS weight")
    )
    role_counts_df = texts.groupBy("rule_family").agg(
        *to_columns("count(DISTINCT requisition_key)")
    )
    role_counts = dict(sorted(role_counts_df.collect()))

    prior = f"{collection_literal(role_counts, 'MAP<STRING, DOUBLE>')}[rule_family] / {sum(role_counts.values())}"
    chi_squared = f"sum(uses * uses / ({prior})) / sum(uses) - sum(uses)"
    per_family_exprs = ", ".join(
        f"sum(IF(rule_family = {quoted(name)}, uses, 0))" for name in role_counts
    )
    selected_phrases = materialize(
        _explode_phrases(
            join_group_aggregates(texts, weights, ["requisition_key"]),
            "rule_family",
            "weight",
        )
        .filter("phrase IS NOT NULL")
        .groupBy("phrase", "rule_family")
        .agg(*to_columns("sum(weight) AS uses"))
        .groupBy("phrase")
        .agg(
            *to_columns(
                "round(sum(uses), 3) AS roles",
                f"round({chi_squared}, 6) AS chi_squared",
                f"CAST(array({per_family_exprs}) AS ARRAY<DOUBLE>) AS per_family",
            )
        )
        .filter(
            f"roles >= {MIN_ROLES} AND chi_squared >= {MIN_CLASS_SKEW * (len(role_counts) - 1)}"
        )
    )
    total_exprs = ", ".join(
        f"sum(per_family[{i}] + {SMOOTHING}D)" for i in range(len(role_counts))
    )
    (totals,) = selected_phrases.selectExpr(
        "count(*)", f"array({total_exprs})"
    ).first()[1:]
    likelihood = (
        f"(uses + {SMOOTHING}D) / {collection_literal(totals, 'ARRAY<DOUBLE>')}[i]"
    )
    log_likelihoods = (
        f"transform(per_family, (uses, i) -> CAST(ln({likelihood}) AS {_DECIMAL_TYPE}))"
    )
    selected_phrases.selectExpr(
        "phrase", f"{log_likelihoods} AS log_chances"
    ).write.parquet(f"{folder}/phrases")
    families = [{"family": name, "roles": count} for name, count in role_counts.items()]
    families_df = create_small_df(
        train_df.sparkSession, families, "family STRING, roles BIGINT"
    )
    families_df.write.parquet(f"{folder}/families")


def _explode_phrases(df: DataFrame, *keep_columns: str) -> DataFrame:
    tokenized = df.selectExpr(
        *keep_columns, words(lowercase_chars(DESCRIPTION_COLUMN)) + " AS words"
    )
    return tokenized.selectExpr(
        *keep_columns, f"explode_outer({word_ngrams('words', 2)}) AS phrase"
    )
