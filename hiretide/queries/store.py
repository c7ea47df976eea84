"""Queries for the store's contents and data integrity."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import presence, storage
from hiretide.plans import load, repair
from hiretide.queries.common import create_scratch_workspace, join_counts, count_by_key
from hiretide.schemas import VERSION_KEY
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import new_scratch_folder


def load_raw_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw postings table and return its rows with each payload's MD5 hash and size."""
    table = create_scratch_workspace(spark).raw_postings
    load.load_raw_postings(*_read_store_tables(spark, sf_dir), table)
    return table.read().selectExpr(
        "* EXCEPT (payload)",
        "md5(payload) AS payload_md5",
        "bigint(octet_length(payload)) AS payload_bytes",
    )


def warehouse_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the row, company and date coverage of the raw postings."""
    return storage.coverage(storage.raw_postings(*_read_store_tables(spark, sf_dir)))


def store_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find versions with missing, duplicate or orphaned payloads, and jobs without an ID."""
    return storage.find_version_mismatches(*_read_store_tables(spark, sf_dir))


def store_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily store growth and the size of the payloads active on each day."""
    return storage.compute_store_growth(*_read_store_tables(spark, sf_dir))


def payload_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift: each vendor's JSON fields and types, with their dates and frequency."""
    inputs = InputReader(spark, sf_dir)
    payloads = inputs.read_for_parsing("store_payloads")
    return storage.compute_field_drift(inputs.read("store_snapshots"), payloads)


def repair_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the store from landed files and count rows kept, restored and quarantined per date."""
    snapshots, payloads = _read_store_tables(spark, sf_dir)
    files = InputReader(spark, sf_dir).read_for_parsing("landing_files")
    result = repair.repair_store(
        snapshots, payloads, files, new_scratch_folder(spark, "store")
    )
    repaired_snapshots = result.store.snapshots.read().join(
        result.restored.selectExpr("*", "true AS restored"), VERSION_KEY, "left"
    )
    count_dfs = [
        count_by_key(snapshots, "snapshot_date", "count(*) AS rows_before"),
        count_by_key(
            repaired_snapshots,
            "snapshot_date",
            "count(*) AS rows_kept",
            "count(restored) AS rows_restored",
        ),
        count_by_key(
            result.quarantine.read(), "snapshot_date", "count(*) AS rows_quarantined"
        ),
    ]
    return join_counts("snapshot_date", count_dfs, "left")


def board_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges in which a company's board is missing from the snapshots."""
    return presence.find_board_outages(
        InputReader(spark, sf_dir).read("store_snapshots")
    )


def company_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change history of each company's vendor, name and segment."""
    return presence.build_company_history(
        InputReader(spark, sf_dir).read("store_snapshots")
    )


def posting_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings opened, reopened and closed per company and day."""
    return presence.compute_posting_flows(
        InputReader(spark, sf_dir).read("store_snapshots")
    )


def posting_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validity periods of each posting version."""
    return presence.build_version_periods(
        InputReader(spark, sf_dir).read("store_snapshots")
    )


def _read_store_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = InputReader(spark, sf_dir)
    return inputs.read("store_snapshots"), inputs.read("store_payloads")
