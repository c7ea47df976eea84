"""Compute market-wide metrics from compact, mergeable summaries instead of row-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.dates import utc_date, week_start
from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import cumulative_histogram, value_at_rank
from hiretide.operators.history import PostingHistory
from hiretide.sources.scratch import materialize

# A sketch retains about 2^13 hashes: exact up to that cardinality, with about 1.1% error above it.
SKETCH_SIZE_LOG2 = 13
# A title is frequent if it accounts for at least 1/N of all listings.
FREQUENT_SUPPORT_DIVISOR = 500


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of postings and versions per date and segment."""

    def sketch_expr(columns: str) -> str:
        return f"theta_sketch_agg(xxhash64({columns}), {SKETCH_SIZE_LOG2})"

    return (
        snapshots.filter("posting_key IS NOT NULL")
        .fillna("none", ["segment"])
        .groupBy("snapshot_date", "segment")
        .agg(
            *to_columns(
                "count(*) AS snapshot_rows",
                sketch_expr("posting_key") + " AS postings",
                sketch_expr("posting_key, payload_hash") + " AS versions",
            )
        )
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings and versions per segment, for each week and overall (`all`)."""
    period_expr = (
        f"explode(array(string({week_start('snapshot_date')}), 'all')) AS period"
    )
    estimate_exprs = [
        f"theta_sketch_estimate(theta_union_agg({column}, {SKETCH_SIZE_LOG2})) AS {column}"
        for column in ("postings", "versions")
    ]
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("period", "segment")
        .agg(*to_columns("sum(snapshot_rows) AS snapshot_rows", *estimate_exprs))
    )


def compute_age_quantiles(unified_postings: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 listing age in days per week and job family.

    Ages are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    group_cols = ["week_start", "job_family"]
    ages = unified_postings.filter("published_at IS NOT NULL").selectExpr(
        week_start("snapshot_date") + " AS week_start",
        "job_family",
        "posting_count",
        f"bigint(datediff(snapshot_date, {utc_date('published_at')})) AS age",
    )
    percentile_exprs = [
        value_at_rank("age", f"({percentile} * group_rows + 99) DIV 100")
        + f" AS p{percentile}"
        for percentile in (50, 90, 99)
    ]
    return (
        cumulative_histogram(ages, group_cols, "age", weight="posting_count")
        .groupBy(*group_cols)
        .agg(*to_columns("sum(value_rows) AS posting_days", *percentile_exprs))
    )


def find_frequent_titles(
    history: PostingHistory, one_in: int = FREQUENT_SUPPORT_DIVISOR
) -> DataFrame:
    """Return role titles with at least 1/`one_in` of listings, using exact per-version counts."""
    title_counts = materialize(
        history.per_version("count(*) AS days")
        .filter("title IS NOT NULL")
        .groupBy("role_title")
        .agg(*to_columns("sum(days) AS posting_days"))
    )
    total_posting_days = title_counts.selectExpr("sum(posting_days)").scalar()
    return title_counts.filter(F.col("posting_days") * one_in >= total_posting_days)
