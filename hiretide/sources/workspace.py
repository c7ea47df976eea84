"""Standard directory layout for all job data, under one root on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.errors import MissingInputError
from hiretide.sources.editions import VersionedFolder, VersionedTable
from hiretide.sources.landing import LandingFolder
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.store import SnapshotStore
from hiretide.sources.warehouse import Warehouse


class Workspace:
    """Provides access to the landing folder, store, taxonomy, warehouse and report data."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.landing = LandingFolder(spark, f"{root}/landing")
        self.store = SnapshotStore.at(spark, f"{root}/store")
        self.taxonomy = VersionedTable(spark, f"{root}/taxonomy", schemas.TAXONOMY)
        self.raw_postings = VersionedTable(
            spark, f"{root}/raw_postings", schemas.RAW_POSTINGS
        )
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.site = VersionedFolder(spark, f"{root}/site")
        self.archive = Warehouse(spark, f"{root}/archive")
        self.sketches = ParquetTable(
            spark, f"{root}/sketches", schemas.SKETCHES, "snapshot_date"
        )
        self.rejected_snapshots = VersionedTable(
            spark,
            f"{root}/rejected_snapshots",
            f"{schemas.SNAPSHOTS}, null_columns STRING",
        )

    def skills(self) -> DataFrame:
        """Return the taxonomy. Raise if missing, as a build would publish an empty skill fact."""
        if not self.taxonomy.exists():
            raise MissingInputError(f"no taxonomy has been loaded into {self.root}")
        return self.taxonomy.read()

    def stream(self, name: str) -> str:
        """Return the directory for a streaming job's checkpoint and tables."""
        return f"{self.root}/streams/{name}"
