"""Build the four marts: the posting and company dimensions and two daily fact tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from hiretide.functions.dates import utc_date, week_start
from hiretide.functions.numbers import percentage, rounded_ratio
from hiretide.functions.sql import date_literal, to_columns
from hiretide.operators.grouping import (
    join_group_aggregates,
    expand_to_daily_rows,
    unfold_days,
)
from hiretide.operators.history import OBSERVATION_COLUMNS, PostingHistory
from hiretide.schemas import DIM_POSTING_COLUMNS, LISTING_COLUMNS, VERSION_KEY

# The payload fields that `build_listings` needs besides the title.
LISTING_FIELDS = ("is_remote", "compensation_summary")
LISTING_ATTRIBUTES = [
    c for c in LISTING_COLUMNS if c not in ("snapshot_date", "posting_count")
]
_HAS_DISCLOSED_PAY = "compensation_summary IS NOT NULL AS has_disclosed_pay"


def posting_states(history: PostingHistory) -> DataFrame:
    """Return each posting's latest observation, with that version's attributes and `seen_dates`.

    Snapshots are pre-aggregated before the first shuffle, so duplicate rows can't cause skew.
    """
    weekly = (
        history.describe(history.listed_weeks())
        if history.folded is None
        else history.folded
    )
    date_exprs = ", ".join(
        f"IF(counts[{n}] > 0, date_add(week, {n}), NULL)" for n in range(7)
    )
    states = weekly.drop("matches").selectExpr(
        "* EXCEPT (week, counts)",
        f"greatest({date_exprs}) AS last_seen_date",
        f"array_compact(array({date_exprs})) AS seen_dates",
    )
    leading_columns = [
        *VERSION_KEY,
        "last_seen_date",
        "fetched_at",
        *OBSERVATION_COLUMNS,
        "seen_dates",
    ]
    return merge_posting_states(
        states.selectExpr(*leading_columns, f"* EXCEPT ({', '.join(leading_columns)})")
    )


def merge_posting_states(states: DataFrame) -> DataFrame:
    """Merge `posting_states` rows into one row per posting.

    The merge is order-independent and idempotent, so backfills and replays need no special handling.
    A week has only 127 possible date sets, so the date range bounds what is collected per posting.
    """
    excluded_columns = ("posting_key", "first_seen_date", "seen_dates")
    attributes = ", ".join(
        name for name in states.columns if name not in excluded_columns
    )
    recency = f"struct(last_seen_date, fetched_at, payload_hash, {', '.join(OBSERVATION_COLUMNS)})"
    postings = states.groupBy("posting_key").agg(
        *to_columns(
            f"max_by(struct({attributes}), {recency}) AS latest",
            "array_distinct(flatten(collect_set(seen_dates))) AS seen_dates",
        )
    )
    return postings.selectExpr(
        "posting_key",
        "latest.*",
        "seen_dates",
        "array_min(seen_dates) AS first_seen_date",
    )


def with_open_state(states: DataFrame, latest_date: date | None) -> DataFrame:
    """Add `is_open` and `days_observed_open` to `posting_states`.

    A posting is open if it was seen on the latest date of all, so a board that is missing on that
    date closes its postings.
    """
    is_open = f"last_seen_date = {date_literal(latest_date)}"
    days_open = "bigint(datediff(last_seen_date, first_seen_date))"
    return states.selectExpr(
        "*",
        f"{is_open} AS is_open",
        f"IF({is_open}, NULL, {days_open}) AS days_observed_open",
    )


def with_lifecycle(states: DataFrame, latest_date: date | None) -> DataFrame:
    """Add all derived columns of the posting dimension to `posting_states`."""
    return with_open_state(states, latest_date).selectExpr(
        "*",
        _HAS_DISCLOSED_PAY,
        "bigint(array_size(seen_dates)) AS snapshots_observed",
        f"bigint(datediff(last_seen_date, {utc_date('published_at')})) AS days_since_published",
    )


def dim_posting(history: PostingHistory) -> DataFrame:
    """Build one row per posting ever seen, with its latest attributes and lifecycle columns."""
    postings = with_lifecycle(posting_states(history), history.latest_date)
    return postings.selectExpr(*DIM_POSTING_COLUMNS)


def dim_company(history: PostingHistory) -> DataFrame:
    """Build each company's hiring profile on the latest date, omitting companies absent that day."""
    if history.folded is None:
        open_postings = (
            history.latest_day().narrowed().counted("company_name", "segment")
        )
    else:
        latest_date = date_literal(history.latest_date)
        latest_week = history.folded.filter(f"week = {week_start(latest_date)}")
        open_postings = unfold_days(latest_week).filter(
            f"snapshot_date = {latest_date}"
        )
    company_columns = ["company_token", "company_name", "segment"]
    company_stats = open_postings.groupBy(*company_columns).agg(
        *to_columns(
            "min(ats) AS ats",
            "sum(posting_count) AS open_postings",
            "count(DISTINCT requisition_key) AS open_requisitions",
            "bigint(array_size(collect_set(job_family))) AS job_families",
            "sum(IF(is_remote, posting_count, 0)) AS remote_postings",
            "sum(nvl2(compensation_summary, posting_count, 0)) AS with_pay",
            "min(published_at) AS oldest_posting_at",
            "max(published_at) AS newest_posting_at",
            "max(snapshot_date) AS as_of_date",
        )
    )
    return company_stats.selectExpr(
        *company_columns,
        "ats",
        "open_postings",
        "open_requisitions",
        "job_families",
        "remote_postings",
        percentage("remote_postings", "open_postings") + " AS pct_remote",
        percentage("with_pay", "open_postings") + " AS pct_with_pay_disclosed",
        rounded_ratio("open_postings", "open_requisitions", 2)
        + " AS postings_per_requisition",
        "oldest_posting_at",
        "newest_posting_at",
        "as_of_date",
    )


def build_listings(unified: DataFrame) -> DataFrame:
    """Build the unweighted snapshot fact rows, dropping untitled postings since they have no role.

    Input that is packed by week stays packed.
    """
    titled_postings = unified.filter("title IS NOT NULL").selectExpr(
        "*", _HAS_DISCLOSED_PAY
    )
    if "counts" in unified.columns:
        return titled_postings.selectExpr(*LISTING_ATTRIBUTES, "week", "counts")
    return titled_postings.selectExpr(*LISTING_COLUMNS)


def fct_posting_snapshot(listings: DataFrame) -> DataFrame:
    """Add `requisition_weight` to `build_listings` output, so each role sums to 1 per day.

    Packed listings are weighted by week, then expanded to daily rows for a date-partitioned write.
    """
    if "counts" in listings.columns:
        weekly_keys = ["week", "requisition_key"]
        totals = ", ".join(f"sum(counts[{weekday}])" for weekday in range(7))
        role_totals = listings.groupBy(*weekly_keys).agg(
            *to_columns(f"array({totals}) AS totals")
        )
        weekly = join_group_aggregates(
            listings, role_totals.filter("array_max(totals) > 1"), weekly_keys, "left"
        )
        return expand_to_daily_rows(
            weekly, "company_token", "requisition_key"
        ).selectExpr(
            *LISTING_COLUMNS,
            "1D / nvl(totals[weekday(snapshot_date)], 1) AS requisition_weight",
        )
    daily_keys = ["snapshot_date", "requisition_key"]
    multi_listing_roles = listings.groupBy(*daily_keys).count().filter("count > 1")
    return join_group_aggregates(
        listings, multi_listing_roles, daily_keys, "left"
    ).selectExpr(*listings.columns, "1D / nvl(count, 1) AS requisition_weight")


def fct_posting_skill(unified: DataFrame) -> DataFrame:
    """Build one row per posting, day and taxonomy row that matches the description."""
    return unified.selectExpr(
        "posting_key",
        "snapshot_date",
        "company_token",
        "job_family",
        "seniority_band",
        "is_remote",
        "inline(matches)",
        "1 AS mention_count",
    )


# Builder function for each mart. The skill fact table requires a history with a taxonomy.
MART_BUILDERS: dict[str, Callable[[PostingHistory], DataFrame]] = {
    "dim_posting": dim_posting,
    "dim_company": dim_company,
    "fct_posting_snapshot": lambda history: fct_posting_snapshot(
        build_listings(history.unified())
    ),
    "fct_posting_skill": lambda history: fct_posting_skill(history.unified()),
}
FACT_TABLES = ("fct_posting_snapshot", "fct_posting_skill")
