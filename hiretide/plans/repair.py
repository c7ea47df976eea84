"""Repair an inconsistent store so that it can be loaded again."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hiretide import schemas
from hiretide.errors import HiretideError, InconsistentStoreError
from hiretide.functions.sql import to_columns
from hiretide.operators import envelopes, storage
from hiretide.operators.grouping import join_group_aggregates
from hiretide.schemas import SNAPSHOT_COLUMNS, VERSION_KEY
from hiretide.session import run_concurrently
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.scratch import materialize
from hiretide.sources.store import SnapshotStore


@dataclass(frozen=True)
class RepairResult:
    """The repaired store, the quarantined snapshot rows, and the keys of the restored payloads."""

    store: SnapshotStore
    quarantine: ParquetTable
    restored: DataFrame


def repair_store(
    snapshots: DataFrame, payloads: DataFrame, landed_files: DataFrame, root: str
) -> RepairResult:
    """Write a consistent copy of a store to a new directory, leaving the original unchanged.

    Payloads are deduplicated, and missing ones are restored from any landed file that contains the
    same version. Snapshot rows that still have no payload are written to `<root>/quarantine`.
    """
    spark = snapshots.sparkSession
    store = SnapshotStore.at(spark, root)
    if store.snapshots.exists() or store.payloads.exists():
        raise HiretideError(
            f"there is a store at {root} already; repair into a new folder"
        )
    deduped_payloads = (
        payloads.filter("posting_key IS NOT NULL")
        .groupBy(*VERSION_KEY)
        .agg(
            *to_columns(
                "min(first_seen_date) AS first_seen_date", "first(payload) AS payload"
            )
        )
    )
    missing_versions = materialize(
        snapshots.groupBy(*VERSION_KEY)
        .agg(*to_columns("min(snapshot_date) AS first_seen_date"))
        .join(deduped_payloads, VERSION_KEY, "left_anti")
    )
    landed_postings = envelopes.observations(
        envelopes.unpack(envelopes.parse_envelopes(landed_files))
    )
    restored_payloads = materialize(
        landed_postings.selectExpr(*VERSION_KEY, "payload")
        .join(missing_versions, VERSION_KEY)
        .dropDuplicates(VERSION_KEY)
    )
    unrecoverable_versions = missing_versions.join(
        restored_payloads, VERSION_KEY, "left_anti"
    ).selectExpr(*VERSION_KEY, "true lost")
    flagged_df = join_group_aggregates(
        snapshots, unrecoverable_versions, VERSION_KEY, "left"
    ).selectExpr(
        *SNAPSHOT_COLUMNS,
        "CASE WHEN posting_key IS NULL THEN 'no id' WHEN lost THEN 'payload lost' END AS reason",
    )
    valid_df = flagged_df.filter("reason IS NULL").drop("reason")

    quarantine = ParquetTable(
        spark, f"{root}/quarantine", f"{schemas.SNAPSHOTS}, reason STRING"
    )
    run_concurrently(
        spark,
        lambda: store.add(valid_df, deduped_payloads.unionByName(restored_payloads)),
        lambda: quarantine.append(flagged_df.filter("reason IS NOT NULL")),
    )
    if unresolved_count := storage.unresolved_rows(
        store.snapshots.read(), store.payloads.read()
    ):
        raise InconsistentStoreError(
            f"{unresolved_count} rows of the repaired store don't reconcile"
        )
    return RepairResult(store, quarantine, restored_payloads.selectExpr(*VERSION_KEY))
