"""Posting lifecycle analyses: time to fill, survival curves, edits, reposts and role lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretide.functions.sql import to_columns
from hiretide.operators.graphs import connected_components, find_roots
from hiretide.operators.grouping import (
    cumulative_histogram,
    histogram_median,
    join_group_aggregates,
)
from hiretide.operators.history import PostingHistory
from hiretide.sources.scratch import materialize

REPOST_WITHIN_DAYS = 30
WATCHED_FIELDS = (
    "compensation_summary",
    "department",
    "description_text",
    "is_remote",
    "location_raw",
    "title",
)
_DATE_RANGE_AGGS = ["min(first_date) AS first_date", "max(last_date) AS last_date"]


def time_to_fill(dim_posting: DataFrame) -> DataFrame:
    """Compute the mean and median days that closed postings were observed open, per job family."""
    closed = dim_posting.filter("NOT is_open").selectExpr(
        "job_family", "days_observed_open AS days"
    )
    return (
        cumulative_histogram(closed, ["job_family"], "days")
        .groupBy("job_family")
        .agg(
            *to_columns(
                "sum(value_rows) AS closed_postings",
                "sum(days * value_rows) / sum(value_rows) AS mean_days",
                histogram_median("days") + " AS median_days",
            )
        )
    )


def survival_curves(dim_posting: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of postings open after N days, per job family.

    Postings already present on the first date are excluded because their start date is unknown.
    """
    cohorts = materialize(
        dim_posting.groupBy(
            "job_family", "first_seen_date", "last_seen_date", "is_open"
        ).count()
    )
    first_date = cohorts.selectExpr("min(first_seen_date)").scalar()
    event_counts = (
        cohorts.filter(F.col("first_seen_date") > first_date)
        .selectExpr(
            "*", "bigint(datediff(last_seen_date, first_seen_date)) AS duration_days"
        )
        .groupBy("job_family", "duration_days")
        .agg(
            *to_columns(
                "sum(IF(is_open, 0, count)) closed",
                "sum(IF(is_open, count, 0)) still_open",
            )
        )
    )
    at_risk = "sum(closed + still_open) OVER (PARTITION BY job_family ORDER BY duration_days DESC)"
    cumulative_window = Window.partitionBy("job_family").orderBy("duration_days")
    return event_counts.selectExpr(
        "job_family", "duration_days", f"{at_risk} AS at_risk", "closed", "still_open"
    ).withColumn(
        "survival", F.product(F.expr("1 - closed / at_risk")).over(cumulative_window)
    )


def posting_edits(history: PostingHistory) -> DataFrame:
    """Return each payload change between a posting's consecutive snapshots, with the changed fields.

    The history must include descriptions. They are compared by hash to avoid shuffling the text.
    """
    date_window = "OVER (PARTITION BY posting_key ORDER BY snapshot_date)"
    daily = (
        history.sightings()
        .groupBy("posting_key", "snapshot_date")
        .agg(
            *to_columns(
                "max(struct(fetched_at, payload_hash, ats, company_token)) AS kept"
            )
        )
        .selectExpr("posting_key", "snapshot_date", "kept.*")
    )
    # The same payload can parse differently per vendor, so a vendor change also starts a new run.
    run_starts = daily.selectExpr(
        "*",
        f"lag(snapshot_date) {date_window} AS previous_date",
        f"lag(payload_hash) {date_window} AS previous_hash",
        f"lag(ats) {date_window} AS previous_ats",
    ).filter("payload_hash IS DISTINCT FROM previous_hash OR ats != previous_ats")

    runs = history.describe(run_starts, digests=True)
    changed_fields = ", ".join(
        f"IF({field} <=> lag({field}) {date_window}, NULL, '{field}')"
        for field in WATCHED_FIELDS
    )
    version_first_seen = (
        "min(snapshot_date) OVER (PARTITION BY posting_key, payload_hash)"
    )
    return (
        runs.selectExpr(
            "*",
            f"array_compact(array({changed_fields})) AS changed_fields",
            f"lag(title) {date_window} AS old_title",
        )
        .selectExpr("*", f"{version_first_seen} < snapshot_date AS is_revert")
        .filter("payload_hash != previous_hash")
        .selectExpr(
            "posting_key",
            "snapshot_date",
            "previous_date",
            "changed_fields",
            "old_title",
            "title AS new_title",
            "is_revert",
        )
    )


def role_reposts(postings: DataFrame) -> DataFrame:
    """Find postings that appeared within 30 days after another of the same role was last seen."""
    return _find_reposts(_materialize_posting_spans(postings))


def repost_chains(postings: DataFrame) -> DataFrame:
    """Return the root of each posting's repost chain and the days elapsed since the root appeared."""
    spans = _materialize_posting_spans(postings)
    edges = _find_reposts(spans).selectExpr(
        "posting_key AS node", "previous_key AS parent"
    )
    roots = find_roots(materialize(edges))
    root_dates = spans.selectExpr("posting_key AS root", "first_seen_date AS root_date")
    chains = roots.join(root_dates, "root").withColumnRenamed("node", "posting_key")
    start_date = "nvl(root_date, first_seen_date)"
    return spans.join(chains, "posting_key", "left").selectExpr(
        "posting_key",
        "nvl(root, posting_key) AS root_key",
        "nvl(depth, 0) AS depth",
        f"{start_date} AS search_started",
        f"bigint(datediff(last_seen_date, {start_date})) AS days_searching",
    )


def build_role_lineage(history: PostingHistory) -> DataFrame:
    """Group postings that ever shared a role key, directly or transitively.

    Only postings whose title was edited link two roles. The graph therefore has roles as nodes and
    those few postings as edges, regardless of how many listings a role has.
    """
    posting_roles = materialize(
        history.per_version(
            "min(snapshot_date) AS first_date", "max(snapshot_date) AS last_date"
        )
        .groupBy("posting_key", "requisition_key")
        .agg(*to_columns(*_DATE_RANGE_AGGS))
    )
    posting_nodes = posting_roles.groupBy("posting_key").agg(
        *to_columns("min(requisition_key) AS node")
    )
    with_nodes = join_group_aggregates(posting_roles, posting_nodes, ["posting_key"])
    components = connected_components(
        with_nodes.selectExpr("requisition_key AS a", "node AS b")
    )
    # A posting that never had a title is its own lineage; the prefix avoids collisions with role keys.
    lineage = "coalesce(component, node, 'posting ' || posting_key) AS lineage"
    with_components = with_nodes.join(components, "node", "left")
    members = materialize(with_components.selectExpr(*posting_roles.columns, lineage))
    lineages = members.groupBy("lineage").agg(
        *to_columns(
            "min(posting_key) AS lineage_key",
            "count(DISTINCT posting_key) AS postings",
            "count(DISTINCT requisition_key) AS role_keys",
            *_DATE_RANGE_AGGS,
        )
    )
    posting_lineages = members.selectExpr("posting_key", "lineage").distinct()
    return join_group_aggregates(posting_lineages, lineages, ["lineage"]).drop(
        "lineage"
    )


def _materialize_posting_spans(postings: DataFrame) -> DataFrame:
    return materialize(
        postings.selectExpr(
            "posting_key",
            "requisition_key",
            "first_seen_date",
            "last_seen_date",
            "location_raw",
        )
    )


def _find_reposts(spans: DataFrame) -> DataFrame:
    """Find reposts with an as-of join on one row per role and date, avoiding a pairwise self-join."""
    role_spans = spans.filter("requisition_key IS NOT NULL")
    timeline = (
        role_spans.selectExpr(
            "requisition_key",
            """stack(2, first_seen_date, NULL,
                        last_seen_date, struct(posting_key, last_seen_date, location_raw))
               AS (day, ended)""",
        )
        .groupBy("requisition_key", "day")
        .agg(*to_columns("min(ended) AS ended"))
    )
    predecessors = timeline.selectExpr(
        "requisition_key",
        "day AS first_seen_date",
        "lag(ended) IGNORE NULLS OVER (PARTITION BY requisition_key ORDER BY day) AS previous",
    ).selectExpr(
        "*", "bigint(datediff(first_seen_date, previous.last_seen_date)) AS gap_days"
    )
    recent = predecessors.filter(f"gap_days <= {REPOST_WITHIN_DAYS}")
    return join_group_aggregates(
        role_spans, recent, ["requisition_key", "first_seen_date"]
    ).selectExpr(
        "posting_key",
        "previous.posting_key AS previous_key",
        "requisition_key",
        "gap_days",
        "previous.location_raw <=> location_raw AS same_location",
    )
