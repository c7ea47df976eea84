"""Queries for ingesting job board responses into the store."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import boards, envelopes
from hiretide.plans.daily import run_daily
from hiretide.plans.landing import land_boards
from hiretide.plans.persist import persist_days
from hiretide.queries.common import (
    create_scratch_workspace,
    join_counts,
    count_by_key,
    create_workspace_with_store,
)
from hiretide.schemas import SNAPSHOT_COLUMNS
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import materialize
from hiretide.sources.small import collect_distinct_dates, create_small_df

REFETCHED_VENDOR = "ashby"


def daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job and return the outcome and fact table row counts per fetched date."""
    inputs = InputReader(spark, sf_dir)
    workspace = create_workspace_with_store(inputs)
    responses = inputs.read_for_parsing("board_responses")
    results = run_daily(
        responses, inputs.read("companies"), inputs.read("skills"), workspace
    )
    results_df = create_small_df(
        spark,
        [asdict(result) for result in results],
        "snapshot_date DATE, boards BIGINT, postings BIGINT, outcome STRING, payloads_added BIGINT",
    )
    if not workspace.warehouse.exists():
        return results_df.selectExpr(
            "*", "0L AS published_rows", "0L AS published_skill_rows"
        )
    release = workspace.warehouse.current()
    published_counts = [
        count_by_key(release.read(fact_table), "snapshot_date", f"count(*) AS {alias}")
        for fact_table, alias in [
            ("fct_posting_snapshot", "published_rows"),
            ("fct_posting_skill", "published_skill_rows"),
        ]
    ]
    return join_counts("snapshot_date", [results_df, *published_counts], "left")


def land_board_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all board responses and return one row per envelope, with its job IDs."""
    inputs = InputReader(spark, sf_dir)
    landing = create_scratch_workspace(spark).landing
    land_boards(
        inputs.read_for_parsing("board_responses"), inputs.read("companies"), landing
    )
    return envelopes.list_job_ids(envelopes.parse_envelopes(landing.files()))


def refetch_selected_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-ingest one vendor into a populated landing zone and report files kept, replaced or added."""
    inputs = InputReader(spark, sf_dir)
    landing = create_scratch_workspace(spark).landing
    landing.put(inputs.read_for_parsing("landing_files"))
    responses = inputs.read_for_parsing("board_responses")
    result = land_boards(
        responses, inputs.read("companies"), landing, only=REFETCHED_VENDOR
    )
    existing_files = inputs.read("landing_files").selectExpr(
        "file_path", "true AS existed"
    )
    return (
        envelopes.parse_envelopes(landing.files())
        .selectExpr("file_path", "bigint(array_size(jobs)) AS job_count")
        .join(existing_files, "file_path", "left")
        .join(
            result.written.selectExpr("file_path", "true AS written"),
            "file_path",
            "left",
        )
        .selectExpr(
            "file_path",
            "IF(written, IF(existed, 'replaced', 'added'), 'kept') AS outcome",
            "job_count",
        )
    )


def ingest_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count successful, empty and skipped boards per fetched date and flag majority failures."""
    inputs = InputReader(spark, sf_dir)
    companies = inputs.read("companies")
    board_days = boards.board_days(
        inputs.read_for_parsing("board_responses"), companies
    )
    return boards.fetch_health(board_days, companies.count())


def skipped_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tracked boards that produced no envelope on a fetched date, with the reason."""
    inputs = InputReader(spark, sf_dir)
    companies = inputs.read("companies")
    board_days = boards.board_days(
        inputs.read_for_parsing("board_responses"), companies
    )
    return boards.skipped_boards(
        board_days, companies, collect_distinct_dates(inputs.read("board_responses"))
    )


def board_registry_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify tracked boards as live, empty, moved or gone, and report untracked live boards."""
    inputs = InputReader(spark, sf_dir)
    attempts = inputs.read_for_parsing("board_responses")
    if inputs.has("board_probes"):
        attempts = attempts.unionByName(inputs.read("board_probes"))
    return boards.audit_registry(attempts, inputs.read("companies"))


def scan_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the landed files and copy invalid ones to quarantine."""
    parsed = _parse_landing_files(InputReader(spark, sf_dir))
    scanned = materialize(envelopes.describe_files(parsed))
    create_scratch_workspace(spark).landing.quarantine.append(
        envelopes.invalid_files(scanned)
    )
    return scanned.drop("problem", "file_text")


def landed_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every job in the valid landed files, with its posting key and content hash."""
    unpacked = envelopes.unpack(_parse_landing_files(InputReader(spark, sf_dir)))
    return envelopes.observations(unpacked).selectExpr(*SNAPSHOT_COLUMNS)


def new_payload_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payload versions from the landed files that are not yet in the store."""
    inputs = InputReader(spark, sf_dir)
    observations = envelopes.observations(
        envelopes.unpack(_parse_landing_files(inputs))
    )
    return envelopes.unseen_versions(observations, inputs.read("store_payloads"))


def persist_landed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist the landed files into a copy of the store and return its row counts per date."""
    inputs = InputReader(spark, sf_dir)
    workspace = create_workspace_with_store(inputs)
    store = workspace.store
    files = inputs.read_for_parsing("landing_files")
    added_by_date = persist_days(files, store, workspace.landing.quarantine)
    count_dfs = [
        count_by_key(
            store.snapshots.read().withColumnRenamed("snapshot_date", "store_date"),
            "store_date",
            "count(*) AS snapshot_rows",
            "count(DISTINCT posting_key) AS postings",
        ),
        count_by_key(
            store.payloads.read().withColumnRenamed("first_seen_date", "store_date"),
            "store_date",
            "count(*) AS payload_rows",
        ),
        create_small_df(
            spark,
            [
                {"store_date": day, "payloads_added": count}
                for day, count in added_by_date.items()
            ],
            "store_date DATE, payloads_added BIGINT",
        ).selectExpr("*", "true AS replaced"),
    ]
    return (
        join_counts("store_date", count_dfs)
        .fillna(False)
        .filter("snapshot_rows + payload_rows > 0")
    )


def _parse_landing_files(inputs: InputReader) -> DataFrame:
    return envelopes.parse_envelopes(inputs.read_for_parsing("landing_files"))
