"""Helpers for measuring a job's shuffle volume from its executed plan metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.operators.history import PostingHistory
from tests.building import TAXONOMY, to_compact_json, day, make_df, job

POSTINGS, DAYS = 60, 14


def make_constant_history(spark: SparkSession) -> PostingHistory:
    """Build two weeks of daily snapshots of the same synthetic postings, each with three skills."""
    version_exprs = [
        f"'acme:' || id % {POSTINGS} AS posting_key",
        "'0f' AS payload_hash",
    ]
    snapshots_df = spark.range(0, POSTINGS * DAYS, 1, 1).selectExpr(
        f"date_add(DATE'{day(0)}', int(id DIV {POSTINGS})) AS snapshot_date",
        "timestamp(snapshot_date) AS fetched_at",
        "'ashby' AS ats",
        "'Acme' AS company_name",
        "'acme' AS company_token",
        "'retail' AS segment",
        f"string(id % {POSTINGS}) AS posting_id",
        *version_exprs,
    )
    payloads_df = spark.range(0, POSTINGS, 1, 1).selectExpr(
        *version_exprs,
        f"DATE'{day(0)}' AS first_seen_date",
        f"'{to_compact_json(job(1, text='Python, SQL and Spark'))}' AS payload",
    )
    return PostingHistory(
        snapshots_df, payloads_df, make_df(spark, schemas.TAXONOMY, TAXONOMY)
    )


def measure_max_shuffle_records(df: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of records written by a single shuffle."""

    def get_max_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_max_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_max_records(node.plan())
        children = node.children()
        record_counts = [
            get_max_records(children.apply(index)) for index in range(children.size())
        ]
        if node_type == "ShuffleExchangeExec":
            record_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return max(record_counts, default=0)

    df.collect()
    return get_max_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic size-based broadcast joins."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_threshold)


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Patch a function with a spy and return the list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
