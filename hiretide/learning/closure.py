"""Predict which open postings will be closed in two weeks."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.dates import utc_date
from hiretide.functions.sql import collection_literal, date_literal, to_columns
from hiretide.learning.training import (
    ScoringResult,
    fit_binary_classifier,
    report_metrics,
    with_probability,
)
from hiretide.operators.history import PostingHistory
from hiretide.sources.scratch import materialize

HORIZON = timedelta(days=14)

_FEATURES = {
    "job_family": "job_family",
    "seniority_band": "seniority_band",
    "company": "company_token",
    "employment_type": "employment_type",
    "is_people_leadership": "is_people_leadership",
    "is_remote": "is_remote",
    "has_pay": "compensation_summary IS NOT NULL",
    "was_edited": "payload_hash != first_hash",
    "age": f"floor(log2(greatest(datediff(snapshot_date, {utc_date('published_at')}), 1)))",
    "days_listed": "floor(log2(datediff(snapshot_date, array_min(seen_dates)) + 1))",
}


def predict_closure(
    history: PostingHistory, as_of: date | None, folder: str
) -> DataFrame:
    """Train a model and predict `close_probability` for each posting listed on `as_of`.

    Rows after `as_of` are excluded to prevent data leakage. The model trains on earlier dates,
    each labelled from the first snapshot at least two weeks after it.
    """
    history_as_of = history.until(as_of)
    outcome_dates = _get_outcome_dates(
        [day for day in history.dates if as_of and day <= as_of]
    )
    examples_df = materialize(_build_examples(history_as_of, outcome_dates, as_of))
    fit_binary_classifier(
        [
            FeatureHasher(
                numFeatures=1 << 16, inputCols=list(_FEATURES), outputCol="features"
            )
        ],
        LogisticRegression(regParam=0.003, standardization=False, maxIter=30),
        examples_df.filter("label IS NOT NULL"),
        folder,
    )
    return _predict_close_probabilities(examples_df.filter("label IS NULL"), folder)


def score_closure(history: PostingHistory, folder: str) -> DataFrame:
    """Predict `close_probability` for each open posting using a model saved by `predict_closure`."""
    return _predict_close_probabilities(
        _build_examples(history, {}, history.latest_date), folder
    )


def backtest_closure(history: PostingHistory, folder: str) -> ScoringResult:
    """Predict as of two weeks before the latest date and evaluate against the actual outcomes."""
    dates = history.dates
    cutoff = max((day for day in dates if day <= dates[-1] - HORIZON), default=None)
    latest_snapshot_df = history.latest_day().sightings()
    open_postings_df = latest_snapshot_df.selectExpr(
        "posting_key", "true AS open"
    ).distinct()
    scored_df = materialize(
        predict_closure(history, cutoff, folder)
        .join(open_postings_df, "posting_key", "left")
        .selectExpr(
            "posting_key",
            f"{date_literal(cutoff)} AS cutoff_date",
            "open IS NULL AS closed",
            "close_probability",
        )
    )
    return ScoringResult(scored_df, report_metrics(_compute_roc_auc(scored_df), folder))


def _predict_close_probabilities(examples_df: DataFrame, folder: str) -> DataFrame:
    predictions_df = with_probability(examples_df, folder)
    # Round away floating-point noise from the nondeterministic order of gradient aggregation.
    return predictions_df.selectExpr(
        "posting_key", "round(probability, 5) AS close_probability"
    )


def _get_outcome_dates(dates: Sequence[date]) -> dict[date, date]:
    """Map each date to the first snapshot date at least `HORIZON` later, omitting dates with none."""
    outcome_indexes = {day: bisect_left(dates, day + HORIZON) for day in dates}
    return {
        day: dates[index]
        for day, index in outcome_indexes.items()
        if index < len(dates)
    }


def _build_examples(
    history: PostingHistory, outcome_dates: dict[date, date], as_of: date | None
) -> DataFrame:
    """Build point-in-time features per posting and selected date. Rows for `as_of` have a null label."""
    posting_summary_df = (
        history.live_days()
        .groupBy("posting_key")
        .agg(
            *to_columns(
                "collect_set(snapshot_date) AS seen_dates",
                "min(struct(snapshot_date, payload_hash)).payload_hash AS first_hash",
            )
        )
    )
    daily_postings_df = (
        history.sightings()
        .filter(F.col("snapshot_date").isin(*outcome_dates, as_of))
        .groupBy("posting_key", "snapshot_date")
        .agg(
            *to_columns(
                "max(struct(fetched_at, payload_hash, ats, company_token)) AS kept"
            )
        )
        .selectExpr("posting_key", "snapshot_date", "kept.*")
    )
    outcome_dates_by_str = {
        str(day): outcome_date for day, outcome_date in outcome_dates.items()
    }
    outcome_map_expr = collection_literal(outcome_dates_by_str, "MAP<STRING, DATE>")
    return history.describe(
        daily_postings_df.join(posting_summary_df, "posting_key")
    ).selectExpr(
        "posting_key",
        f"double(NOT array_contains(seen_dates, {outcome_map_expr}[string(snapshot_date)])) AS label",
        *(f"string({expression}) AS {name}" for name, expression in _FEATURES.items()),
    )


def _compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC from label counts per probability.

    Probabilities have five decimal places, so the unpartitioned window has at most 100,001 rows.
    """
    label_counts_df = scored_df.groupBy("close_probability").agg(
        *to_columns(
            "double(count_if(closed)) AS closed",
            "double(count_if(NOT closed)) AS stayed",
        )
    )
    negatives_below_expr = "sum(stayed) OVER (ORDER BY close_probability) - stayed / 2"
    ranked_df = label_counts_df.selectExpr("*", f"{negatives_below_expr} AS below")
    return ranked_df.selectExpr(
        "bigint(nvl(sum(closed + stayed), 0)) AS test_rows",
        "try_divide(sum(closed * below), sum(closed) * sum(stayed)) AS area_under_roc",
    )
