"""Reconstruct raw postings from the store and compute store health metrics."""

from pyspark.sql import DataFrame

from hiretide.functions.json_text import parse_json_object
from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import (
    pack_days_by_week,
    join_group_aggregates,
    unfold_days,
)
from hiretide.schemas import RAW_COLUMNS, VERSION_KEY
from hiretide.sources.scratch import materialize_lookup


def raw_postings(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each snapshot row to its version's payload. Duplicate payloads fan out the join."""
    return snapshots.join(payloads, VERSION_KEY).selectExpr(*RAW_COLUMNS)


def join_blank_payloads(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each snapshot row once per matching payload row, with non-null payloads set to ''.

    Snapshots are joined only to versions that don't have exactly one payload row with non-null
    text. As long as there are few of those, no snapshot row is shuffled.
    """
    keyed_snapshots = snapshots.dropna(subset=VERSION_KEY)
    snapshot_keys = keyed_snapshots.selectExpr(*VERSION_KEY, "0 AS texts", "0 AS nulls")
    payload_flags = payloads.selectExpr(
        *VERSION_KEY, "int(payload IS NOT NULL)", "int(payload IS NULL)"
    )
    agg_exprs = to_columns("int(sum(texts)) AS texts", "int(sum(nulls)) AS nulls")
    payload_counts = (
        snapshot_keys.union(payload_flags).groupBy(*VERSION_KEY).agg(*agg_exprs)
    )
    anomalous_versions = materialize_lookup(
        payload_counts.filter("texts != 1 OR nulls != 0")
    )
    blanks_expr = (
        "array_repeat('', nvl(texts, 1)) || array_repeat(string(NULL), nvl(nulls, 0))"
    )
    return keyed_snapshots.join(anomalous_versions, VERSION_KEY, "left").selectExpr(
        *snapshots.columns, f"explode({blanks_expr}) AS payload"
    )


def coverage(raw_df: DataFrame) -> DataFrame:
    """Return one row with the row, company and date counts and the date range of raw postings."""
    daily_company_counts = raw_df.groupBy("company_token", "snapshot_date").count()
    return daily_company_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "count(DISTINCT company_token) AS companies",
        "count(DISTINCT snapshot_date) AS snapshots",
        "min(snapshot_date) AS first_date",
        "max(snapshot_date) AS last_date",
    )


def find_version_mismatches(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the versions that don't reconcile between snapshots and payloads.

    Comparing totals would let a missing and a duplicate payload cancel out. `row_error` is the
    number of raw postings that the mismatch adds or drops.
    """
    snapshot_keys = snapshots.selectExpr(*VERSION_KEY, "true AS is_snapshot")
    payload_keys = payloads.filter("posting_key IS NOT NULL").selectExpr(
        *VERSION_KEY, "false"
    )
    version_counts = (
        snapshot_keys.union(payload_keys)
        .groupBy(*VERSION_KEY)
        .agg(
            *to_columns(
                "count_if(is_snapshot) AS snapshot_rows",
                "count_if(NOT is_snapshot) AS payload_rows",
            )
        )
    )
    return version_counts.filter("payload_rows != 1 OR snapshot_rows = 0").selectExpr(
        "posting_key",
        "payload_hash",
        """CASE WHEN posting_key IS NULL THEN 'no_id' WHEN payload_rows = 0 THEN 'missing'
                WHEN payload_rows > 1 THEN 'repeated' ELSE 'unused' END AS problem""",
        "snapshot_rows",
        "payload_rows",
        "snapshot_rows * (payload_rows - 1) AS row_error",
    )


def unresolved_rows(snapshots: DataFrame, payloads: DataFrame) -> int:
    """Count the snapshot rows without exactly one payload; 0 for a consistent store."""
    total_df = find_version_mismatches(snapshots, payloads).selectExpr(
        "coalesce(sum(snapshot_rows), 0)"
    )
    return total_df.collect()[0][0]


def compute_expected_load(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row with the expected `coverage` and `unresolved_rows`, using only key columns."""
    payload_counts = payloads.groupBy(*VERSION_KEY).agg(
        *to_columns("count(*) AS copies")
    )
    weekly_snapshots = pack_days_by_week(snapshots, [*VERSION_KEY, "company_token"])
    return (
        unfold_days(
            join_group_aggregates(weekly_snapshots, payload_counts, VERSION_KEY, "left")
        )
        .selectExpr("*", "IF(copies > 0, snapshot_date, NULL) AS day")
        .selectExpr(
            "nvl(sum(posting_count * copies), 0) AS row_count",
            "count(DISTINCT IF(copies > 0, company_token, NULL)) AS companies",
            "count(DISTINCT day) AS snapshots",
            "min(day) AS first_date",
            "max(day) AS last_date",
            "nvl(sum(IF(copies = 1, 0, posting_count)), 0) AS unresolved_rows",
        )
        .selectExpr("struct(* EXCEPT (unresolved_rows)) AS coverage", "unresolved_rows")
    )


def compute_store_growth(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute row counts, new payloads, and stored versus live payload bytes per snapshot date."""
    payload_sizes = payloads.selectExpr(
        *VERSION_KEY, "first_seen_date", "octet_length(payload) AS bytes"
    )
    version_sizes = payload_sizes.groupBy(*VERSION_KEY).agg(
        *to_columns("sum(bytes) AS bytes")
    )
    live_stats = (
        join_group_aggregates(
            pack_days_by_week(snapshots, VERSION_KEY),
            version_sizes,
            VERSION_KEY,
            "left",
        )
        .transform(unfold_days)
        .groupBy("snapshot_date")
        .agg(
            *to_columns(
                "sum(posting_count) AS snapshot_rows",
                "sum(posting_count * bytes) AS live_bytes",
            )
        )
    )
    stored_stats = (
        payload_sizes.withColumnRenamed("first_seen_date", "snapshot_date")
        .groupBy("snapshot_date")
        .agg(*to_columns("count(*) AS new_payloads", "sum(bytes) AS stored_bytes"))
    )
    daily_stats = live_stats.join(stored_stats, "snapshot_date", "left").fillna(0)
    return daily_stats.selectExpr(
        "snapshot_date",
        "snapshot_rows",
        "new_payloads",
        "stored_bytes",
        "live_bytes",
        # The data is aggregated to one row per day, so an unpartitioned window is safe.
        "sum(stored_bytes) OVER (ORDER BY snapshot_date) AS total_stored_bytes",
    )


def compute_field_drift(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Report schema drift: the type, frequency and date range of each vendor's top-level fields."""
    json_type_expr = """CASE substring_index(schema_of_variant(field.value), '<', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        ELSE IF(field.value IS NULL, 'null', 'number') END"""
    schema_expr = f"""array_distinct(transform(
        map_entries({parse_json_object("payload", "MAP<STRING, VARIANT>")}),
        field -> struct(field.key AS field_name, {json_type_expr} AS json_type)
    ))"""
    version_schemas = payloads.selectExpr(
        *VERSION_KEY, f"nvl({schema_expr}, array()) AS shape"
    ).distinct()
    version_date_ranges = snapshots.groupBy(*VERSION_KEY, "ats").agg(
        *to_columns(
            "min(snapshot_date) AS first_date", "max(snapshot_date) AS last_date"
        )
    )
    date_range_exprs = ["min(first_date) AS first_date", "max(last_date) AS last_date"]
    schema_stats = (
        version_date_ranges.join(version_schemas, VERSION_KEY)
        .groupBy("ats", "shape")
        .agg(*to_columns("count(*) AS versions", *date_range_exprs))
    )
    # Append a null sentinel to every schema, so its group holds the vendor's total version count.
    field_stats = (
        schema_stats.selectExpr("*", "explode(array_append(shape, NULL)) AS field")
        .groupBy("ats", "field")
        .agg(*to_columns("sum(versions) AS versions", *date_range_exprs))
    )
    return field_stats.selectExpr(
        "ats",
        "field.*",
        "versions",
        "first_date",
        "last_date",
        "versions / max(versions) OVER (PARTITION BY ats) AS share",
    ).filter("field_name IS NOT NULL")
