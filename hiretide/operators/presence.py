"""Track when postings, versions and boards appear and disappear, using only the snapshots.

"Previous" and "next" refer to adjacent snapshot dates, not calendar days. Rows are aggregated to
one per key and date before any window, so no window partition has more rows than there are dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hiretide.functions.sql import collection_literal, date_literal, to_columns
from hiretide.sources.small import collect_distinct_dates


class SnapshotCalendar:
    """Builds SQL expressions that convert between snapshot dates and their 0-based indices."""

    def __init__(self, dates: Sequence[date]):
        self.last = len(dates) - 1
        self._first = date_literal(dates[0] if dates else None)
        self._dates = collection_literal(list(dates), "ARRAY<DATE>")
        index_by_offset = {
            (day - dates[0]).days: index for index, day in enumerate(dates)
        }
        indices = [
            index_by_offset.get(offset)
            for offset in range(max(index_by_offset, default=0) + 1)
        ]
        self._numbers = collection_literal(indices, "ARRAY<INT>")

    def number(self, date_expr: str) -> str:
        return f"get({self._numbers}, datediff({date_expr}, {self._first}))"

    def date(self, index_expr: str) -> str:
        return f"get({self._dates}, {index_expr})"


def compute_posting_flows(snapshots: DataFrame) -> DataFrame:
    """Count open postings per company and date, and those newly opened, reopened or closed."""
    calendar = SnapshotCalendar(collect_distinct_dates(snapshots))
    posting_days = _with_adjacent_days(
        snapshots.filter("posting_key IS NOT NULL"), calendar
    )
    daily_counts = posting_days.groupBy("company_token", "day").agg(
        *to_columns(
            "count(*) AS listed",
            "count_if(previous_day IS NULL) AS opened",
            "count_if(previous_day < day - 1) AS reopened",
            "count_if(next_day IS DISTINCT FROM day + 1) AS gone_next",
        )
    )
    metrics = ["open_postings", "opened", "reopened", "closed"]
    changes = daily_counts.selectExpr(
        "company_token",
        f"""stack(2, day, listed, opened, reopened, 0L, day + 1, 0L, 0L, 0L, gone_next)
            AS (day, {", ".join(metrics)})""",
    )
    return (
        changes.filter(f"day <= {calendar.last} AND open_postings + closed > 0")
        .selectExpr(
            "company_token", calendar.date("day") + " AS snapshot_date", *metrics
        )
        .groupBy("company_token", "snapshot_date")
        .agg(*to_columns(*(f"sum({metric}) AS {metric}" for metric in metrics)))
    )


def find_board_outages(snapshots: DataFrame) -> DataFrame:
    """Find date gaps in which a known company has no rows, and count the postings that reappeared."""
    calendar = SnapshotCalendar(collect_distinct_dates(snapshots))
    # Rows with a null posting key show that the board was available, but don't count as postings.
    transitions = (
        _with_adjacent_days(snapshots, calendar)
        .groupBy("company_token", "day", "next_day")
        .agg(*to_columns("count(posting_key) AS postings"))
    )
    company_days = transitions.groupBy("company_token", "day").agg(
        *to_columns(
            "sum(postings) AS postings_before",
            "collect_list(struct(next_day, postings)) moves",
        )
    )
    recovery_day = "lead(day) OVER (PARTITION BY company_token ORDER BY day) AS back_on"
    outage_end = f"nvl(back_on - 1, {calendar.last})"
    recovered_count = (
        "nvl(get(filter(moves, move -> move.next_day = back_on), 0).postings, 0)"
    )
    return (
        company_days.selectExpr("*", recovery_day)
        .filter(f"{outage_end} > day")
        .selectExpr(
            "company_token",
            calendar.date("day + 1") + " AS first_missing",
            calendar.date(outage_end) + " AS last_missing",
            f"bigint({outage_end} - day) AS dates_missed",
            "back_on IS NULL AS ongoing",
            "postings_before",
            f"IF(back_on IS NULL, NULL, {recovered_count}) AS postings_back",
        )
    )


def build_version_periods(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of consecutive dates on which a posting had the same payload."""
    calendar = SnapshotCalendar(collect_distinct_dates(snapshots))
    date_window = "OVER (PARTITION BY posting_key ORDER BY day)"
    daily = (
        snapshots.filter("posting_key IS NOT NULL")
        .selectExpr("*", calendar.number("snapshot_date") + " AS day")
        .groupBy("posting_key", "day")
        .agg(
            *to_columns(
                "max(struct(fetched_at, payload_hash)).payload_hash AS payload_hash"
            )
        )
    )

    def is_same_period(window_func: str, offset: int) -> str:
        same_payload = f"{window_func}(payload_hash) {date_window} <=> payload_hash"
        return (
            f"({same_payload} AND {window_func}(day) {date_window} <=> day + {offset})"
        )

    boundaries = daily.selectExpr(
        "*",
        f"NOT {is_same_period('lag', -1)} AS is_first",
        f"NOT {is_same_period('lead', 1)} AS is_last",
    ).filter("is_first OR is_last")
    periods = boundaries.selectExpr(
        "*",
        f"IF(is_last, day, lead(day) {date_window}) AS last_day",
        f"int(count_if(is_first) {date_window}) AS period_number",
    )
    return periods.filter("is_first").selectExpr(
        "posting_key",
        "period_number",
        "payload_hash",
        calendar.date("day") + " AS valid_from",
        calendar.date("last_day") + " AS valid_to",
        "bigint(last_day - day + 1) AS snapshots",
        f"last_day = {calendar.last} AS is_current",
    )


def build_company_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods in which a company kept the same vendor, name and segment."""
    state_columns = ["ats", "company_name", "segment"]
    date_window = "OVER (PARTITION BY company_token ORDER BY snapshot_date)"
    precedence = (
        "struct(-unix_micros(fetched_at), ats, company_name, segment IS NULL, segment)"
    )
    daily = (
        snapshots.groupBy("company_token", "snapshot_date", *state_columns)
        .agg(*to_columns("max(fetched_at) AS fetched_at"))
        .groupBy("company_token", "snapshot_date")
        .agg(
            *to_columns(
                f"min_by(struct({', '.join(state_columns)}), {precedence}) AS state"
            )
        )
    )
    changes = daily.selectExpr(
        "*",
        f"lag(state) {date_window} AS previous_state",
        f"lag(snapshot_date) {date_window} AS previous_date",
        "max(snapshot_date) OVER (PARTITION BY company_token) AS final_date",
    ).filter("state IS DISTINCT FROM previous_state")
    return changes.selectExpr(
        "company_token",
        "snapshot_date AS first_date",
        f"nvl(lead(previous_date) {date_window}, final_date) AS last_date",
        "state.*",
        f"lead(snapshot_date) {date_window} IS NULL AS is_current",
        "nvl(state.ats != previous_state.ats, false) AS moved_vendor",
    )


def _with_adjacent_days(snapshots: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Return one row per company, posting and listed `day`, with `previous_day` and `next_day`."""
    listed_days = f"sort_array(collect_set({calendar.number('snapshot_date')})) AS days"
    return (
        snapshots.groupBy("company_token", "posting_key")
        .agg(*to_columns(listed_days))
        .selectExpr("*", "posexplode(days) AS (i, day)")
        .selectExpr(
            "company_token",
            "posting_key",
            "day",
            "get(days, i - 1) AS previous_day",
            "get(days, i + 1) AS next_day",
        )
    )
