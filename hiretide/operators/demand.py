"""Hiring demand metrics over time, by job family, skill, role, company and week."""

from pyspark.sql import DataFrame

from hiretide.functions.dates import week_start
from hiretide.functions.pay import parse_pay_band
from hiretide.functions.sql import collection_literal, to_columns
from hiretide.operators.grouping import (
    cumulative_histogram,
    histogram_median,
    join_group_aggregates,
)
from hiretide.operators.history import PostingHistory
from hiretide.schemas import VERSION_KEY
from hiretide.sources.scratch import materialize


def role_demand(listed: DataFrame) -> DataFrame:
    """Count listings and roles per date and job family.

    `listed` is the snapshot fact table or its unweighted rows.
    """
    counts = listed.groupBy("snapshot_date", "job_family").agg(
        *to_columns(
            "sum(posting_count) AS listings", "count(DISTINCT requisition_key) AS roles"
        )
    )
    total_roles = "sum(roles) OVER (PARTITION BY snapshot_date)"
    return counts.selectExpr("*", f"roles / {total_roles} AS role_share")


def compute_role_fanout(unified: DataFrame) -> DataFrame:
    """Count listings and distinct locations per date and role."""
    return (
        unified.filter("title IS NOT NULL")
        .groupBy("snapshot_date", "company_token", "requisition_key", "role_title")
        .agg(
            *to_columns(
                "sum(posting_count) AS postings_in_requisition",
                "count(DISTINCT location_raw) AS locations",
                "bool_or(is_remote) AS any_remote",
            )
        )
    )


def skill_trend(history: PostingHistory) -> DataFrame:
    """Compute posting count and share per skill and snapshot date, with changes since the prior one.

    A posting's dates are encoded as bitmaps of 64 days each. Merging them with `bit_or` counts the
    posting once per day and shuffles one row per posting, skill and 64-day block, whereas a
    distinct count would shuffle one row per posting, skill and day.
    """
    version_bitmaps = (
        history.listed()
        .selectExpr("*", "shiftright(unix_date(snapshot_date), 6) AS block")
        .groupBy(*VERSION_KEY, "ats", "company_token", "block")
        .agg(
            *to_columns("bit_or(shiftleft(1L, unix_date(snapshot_date) & 63)) AS days")
        )
    )
    # Append a null skill to every posting as a sentinel; its count is the daily total.
    counts = materialize(
        history.expand(version_bitmaps)
        .selectExpr("*", "explode(array_append(matches.skill, NULL)) AS skill")
        .groupBy("posting_key", "skill", "block")
        .agg(*to_columns("bit_or(days) AS days"))
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(days, bit) = 1")
        .selectExpr("date_from_unix_date(block * 64 + bit) AS snapshot_date", "skill")
        .groupBy("snapshot_date", "skill")
        .agg(*to_columns("count(*) AS postings"))
    )
    daily_totals = counts.filter("skill IS NULL").selectExpr(
        "snapshot_date", "postings AS total"
    )
    date_spine = collection_literal(
        [row.asDict() for row in daily_totals.collect()],
        "ARRAY<STRUCT<snapshot_date: DATE, total: BIGINT>>",
    )
    skills = counts.filter("skill IS NOT NULL").selectExpr("skill").distinct()
    skill_window = "OVER (PARTITION BY skill ORDER BY snapshot_date)"
    return (
        skills.selectExpr("skill", f"inline({date_spine})")
        .join(counts, ["snapshot_date", "skill"], "left")
        .fillna(0)
        .selectExpr(
            "snapshot_date",
            "skill",
            "postings",
            "postings / total AS share",
            f"postings - lag(postings) {skill_window} AS postings_change",
            f"postings / total - lag(postings / total) {skill_window} AS share_change",
        )
    )


def company_momentum(unified: DataFrame) -> DataFrame:
    """Compute each company's daily open roles, ratio to its 28-day average, and market rank."""
    daily_counts = materialize(
        unified.groupBy("company_token", "snapshot_date").agg(
            *to_columns("count(DISTINCT requisition_key) AS open_roles")
        )
    )
    # Derive ranks from a daily histogram to avoid sorting all companies in one window partition.
    ranks = cumulative_histogram(
        daily_counts, ["snapshot_date"], "open_roles"
    ).selectExpr(
        "snapshot_date", "open_roles", "group_rows - rank_to + 1 AS market_rank"
    )
    rolling_avg = """avg(open_roles) OVER (
        PARTITION BY company_token ORDER BY unix_date(snapshot_date) RANGE 27 PRECEDING
    ) AS average_28d"""
    ranked_df = join_group_aggregates(
        daily_counts.selectExpr("*", rolling_avg),
        ranks,
        ["snapshot_date", "open_roles"],
    )
    return ranked_df.selectExpr(
        "company_token",
        "snapshot_date",
        "open_roles",
        "average_28d",
        "try_divide(open_roles, average_28d) AS momentum",
        "market_rank",
    )


def weekly_totals(listed: DataFrame) -> DataFrame:
    """Aggregate weekly hiring metrics by job family and seniority, with subtotals labelled `all`.

    `listed` is the snapshot fact table or its unweighted rows. A role's weights sum to 1 on each
    day it is listed, so counting those days gives the same `role_days` as summing the weights.
    """
    week = "week_start"
    family = "job_family"
    band = "seniority_band"
    role_keys = [week, family, band, "company_token", "requisition_key"]
    # Pre-aggregate daily rows, because grouping sets and distinct counts each multiply their input.
    per_posting = materialize(
        listed.selectExpr("*", f"{week_start('snapshot_date')} AS {week}")
        .groupBy(*role_keys, "posting_key")
        .agg(
            *to_columns(
                "sum(posting_count) AS days",
                "bit_or(shiftleft(1, weekday(snapshot_date))) AS weekdays",
                "sum(IF(is_remote, posting_count, 0)) AS remote_days",
                "sum(IF(has_disclosed_pay, posting_count, 0)) AS pay_days",
            )
        )
    )
    per_role = per_posting.groupBy(*role_keys).agg(
        *to_columns("bit_count(bit_or(weekdays)) AS days")
    )

    def aggregate_with_subtotals(df: DataFrame, *aggregates: str) -> DataFrame:
        grouping_sets = [[week, family, band], [week, family], [week, band], [week]]
        totals = df.groupingSets(grouping_sets, week, family, band).agg(
            *to_columns(*aggregates)
        )
        return totals.fillna("all", [family, band])

    posting_totals = aggregate_with_subtotals(
        per_posting,
        "sum(days) AS posting_days",
        "count(DISTINCT posting_key) AS postings",
        "sum(remote_days) / sum(days) AS remote_share",
        "sum(pay_days) / sum(days) AS pay_share",
    )
    role_totals = aggregate_with_subtotals(
        per_role,
        "double(sum(days)) AS role_days",
        "count(*) AS roles",
        "count(DISTINCT company_token) AS companies",
    )
    metrics = (
        "posting_days role_days postings roles companies remote_share pay_share".split()
    )
    return posting_totals.join(role_totals, [week, family, band]).selectExpr(
        week, family, band, *metrics
    )


def pay_bands(postings: DataFrame) -> DataFrame:
    """Aggregate published pay, in thousands, by currency, job family and seniority.

    No currency conversion is applied.
    """
    group_keys = ["currency", "job_family", "seniority_band"]
    parsed_df = postings.selectExpr(
        "*", f"inline(array({parse_pay_band('compensation_summary')}))"
    )
    bands = parsed_df.filter("currency IS NOT NULL")
    histogram = cumulative_histogram(
        bands, group_keys, "midpoint", "min(low) low", "max(high) high"
    )
    return histogram.groupBy(*group_keys).agg(
        *to_columns(
            "sum(value_rows) AS postings",
            "min(low) AS lowest",
            "max(high) AS highest",
            histogram_median("midpoint") + " AS median_midpoint",
        )
    )
