"""Queries that replay the input tables through streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import join_group_aggregates
from hiretide.queries.common import create_scratch_workspace
from hiretide.schemas import SNAPSHOT_COLUMNS, VERSION_KEY
from hiretide.sources.inputs import InputReader
from hiretide.streaming.ingest import EnvelopePersister
from hiretide.streaming.jobs import replay_job
from hiretide.streaming.replay import replay


def stream_persist_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream landed files into an empty store and return its snapshot rows with payload counts."""
    workspace = create_scratch_workspace(spark)
    store = workspace.store
    job = EnvelopePersister(
        store, workspace.landing.quarantine, workspace.stream("persist")
    )
    replay(job.writer, InputReader(spark, sf_dir).read_for_parsing("landing_files"))
    payload_counts = store.payloads.read().groupBy(*VERSION_KEY).count()
    return join_group_aggregates(
        store.snapshots.read(), payload_counts, VERSION_KEY, "left"
    ).selectExpr(*SNAPSHOT_COLUMNS, "nvl(count, 0) AS stored_payloads")


def stream_board_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the fetch attempts and return each board's final status."""
    return _run_replay("board-status", spark, sf_dir)


def stream_load_raw_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream snapshots and payloads separately and aggregate raw postings by date and company."""
    raw_postings = _run_replay("raw-postings", spark, sf_dir)
    return raw_postings.groupBy("snapshot_date", "company_token").agg(
        *to_columns(
            "count(*) AS raw_rows",
            "count(DISTINCT posting_id) AS postings",
            "sum(octet_length(payload)) AS payload_bytes",
        )
    )


def stream_posting_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return each posting's observations, versions and open state."""
    return _run_replay("lifecycle", spark, sf_dir)


def stream_snapshot_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return the weighted daily fact table."""
    return _run_replay("snapshot-fact", spark, sf_dir)


def stream_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return weekly demand per skill."""
    return _run_replay("skill-demand", spark, sf_dir)


def stream_search_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the snapshots and return one alert per saved search and newly matching posting."""
    return _run_replay("search-alerts", spark, sf_dir)


def _run_replay(job_name: str, spark: SparkSession, sf_dir: str) -> DataFrame:
    return replay_job(
        job_name,
        InputReader(spark, sf_dir),
        create_scratch_workspace(spark).stream(job_name),
    )
