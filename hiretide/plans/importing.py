"""Import posting history from an external store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.errors import HiretideError
from hiretide.plans.load import RawLoad, load_raw_postings, require_snapshots
from hiretide.session import run_concurrently
from hiretide.sources.editions import VersionRegistry
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import collect_distinct_dates
from hiretide.sources.store import SnapshotStore
from hiretide.sources.workspace import Workspace

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "ats",
    "company_name",
    "company_token",
    "fetched_at",
    "posting_id",
    "snapshot_date",
)


@dataclass(frozen=True)
class ImportResult:
    """Null counts per required snapshot column, and the load result for the accepted rows."""

    nulls: dict[str, int]
    load: RawLoad


def daily_files(spark: SparkSession, folder: str) -> SnapshotStore:
    """Open a store laid out as `snapshots/<date>.parquet` and `payloads/<date>.parquet`.

    Use it for reading only.
    """
    return SnapshotStore(
        ParquetTable(spark, f"{folder}/snapshots", schemas.SNAPSHOTS),
        ParquetTable(spark, f"{folder}/payloads", schemas.PAYLOADS),
    )


def import_store(source: SnapshotStore, workspace: Workspace) -> ImportResult:
    """Copy `source` into a workspace's empty store and load the raw table.

    Snapshot rows with nulls in required columns go to `workspace.rejected_snapshots`, along with
    the names of those columns. The source is not modified. An interrupted import can be rerun, and
    the copy is skipped once it has completed.
    """
    snapshots = source.snapshots.read()
    store = workspace.store
    require_snapshots(snapshots)
    spark = snapshots.sparkSession
    source_path = Location(spark, source.snapshots.path).absolute()
    import_state = VersionRegistry(spark, f"{workspace.root}/import")
    if not import_state.exists() and not (
        store.snapshots.exists() or store.payloads.exists()
    ):
        import_state.publish(1, {"source": source_path, "finished": False})
    if not import_state.exists() or import_state.latest()[1]["source"] != source_path:
        raise HiretideError(f"there is a store in {workspace.root} already")

    if not import_state.latest()[1]["finished"]:
        null_checks_sql = ", ".join(
            f"IF({column} IS NULL, '{column}', NULL)" for column in REQUIRED_COLUMNS
        )
        flagged_df = snapshots.selectExpr(
            "*", f"concat_ws(',', {null_checks_sql}) AS null_columns"
        )
        run_concurrently(
            spark,
            lambda: _overwrite_date_partitions(
                snapshots.dropna(subset=REQUIRED_COLUMNS), store.snapshots
            ),
            lambda: _overwrite_date_partitions(source.payloads.read(), store.payloads),
            lambda: workspace.rejected_snapshots.replace(
                flagged_df.filter("null_columns != ''")
            ),
        )
        import_state.publish(2, {"source": source_path, "finished": True})

    null_count_exprs = [
        f"count_if({column} IS NULL) AS {column}" for column in REQUIRED_COLUMNS
    ]
    null_counts = (
        workspace.rejected_snapshots.read()
        .selectExpr(*null_count_exprs)
        .first()
        .asDict()
    )
    for column, null_count in null_counts.items():
        log.log(
            logging.WARNING if null_count else logging.INFO,
            "%d rows lack %s",
            null_count,
            column,
        )
    load_result = load_raw_postings(
        store.snapshots.read(), store.payloads.read(), workspace.raw_postings
    )
    return ImportResult(null_counts, load_result)


def _overwrite_date_partitions(df: DataFrame, table: ParquetTable) -> None:
    table.replace_dates(
        df, collect_distinct_dates(df, table.partitioned_by), table.is_scattered(df)
    )
