"""Read input tables from a folder of `<name>.parquet` datasets or from a workspace."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.errors import MissingInputError
from hiretide.session import configure_session
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.store import SnapshotStore
from hiretide.sources.workspace import Workspace

INPUT_SCHEMAS = {
    "companies": schemas.COMPANIES,
    "board_responses": schemas.RESPONSES,
    "board_probes": schemas.RESPONSES,
    "landing_files": schemas.LANDING_FILES,
    "store_snapshots": schemas.SNAPSHOTS,
    "store_payloads": schemas.PAYLOADS,
    "skills": schemas.TAXONOMY,
    "skills_revised": schemas.TAXONOMY,
    "skill_reviews": schemas.SKILL_REVIEWS,
    "saved_searches": schemas.SAVED_SEARCHES,
}


class InputReader:
    """Reads the input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a text-heavy table, repartitioning it if needed to use all cores."""
        table = self._table(name)
        return table.spread(table.read())

    def stream(self, name: str, max_bytes_per_trigger: int = 1 << 38) -> DataFrame:
        """Read a table as a file stream. The table must be stored as a folder."""
        table = self._table(name)
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            table.path
        )

    def store(self) -> SnapshotStore:
        """Return the snapshot and payload tables as a store. Callers must treat it as read-only."""
        return SnapshotStore(
            self._table("store_snapshots"), self._table("store_payloads")
        )

    def _table(self, name: str) -> ParquetTable:
        if (table := self._find(name)) is None:
            raise MissingInputError(
                f"there is no table at {self.folder}/{name}.parquet"
            )
        return table

    def _find(self, name: str) -> ParquetTable | None:
        """Locate a table, falling back to the workspace layout for the history and taxonomy."""
        table = ParquetTable(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_SCHEMAS[name]
        )
        if table.exists():
            return table
        workspace = Workspace(self.spark, self.folder)
        if name == "skills" and workspace.taxonomy.exists():
            return replace(table, path=workspace.taxonomy.current())
        store = workspace.store
        table = {
            "store_snapshots": store.snapshots,
            "store_payloads": store.payloads,
        }.get(name)
        return table if table and table.exists() else None
