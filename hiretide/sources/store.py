"""Snapshot store holding the full history of all boards, deduplicated by posting version."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.session import run_concurrently
from hiretide.sources.parquet import ParquetTable


@dataclass(frozen=True)
class SnapshotStore:
    """A narrow `snapshots` table of the versions listed each day, and their text in `payloads`.

    Snapshot partitions can be overwritten. Payloads are append-only, so reprocessing an earlier
    date never removes a payload that a later snapshot references.
    """

    snapshots: ParquetTable
    payloads: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Return the store at `root`, which need not exist yet."""
        return cls(
            ParquetTable(
                spark,
                f"{root}/snapshots",
                schemas.SNAPSHOTS,
                partitioned_by="snapshot_date",
                order=("company_token", "posting_id"),
            ),
            ParquetTable(
                spark,
                f"{root}/payloads",
                schemas.PAYLOADS,
                partitioned_by="first_seen_date",
                order=("posting_key", "payload_hash"),
            ),
        )

    def add(self, snapshots_df: DataFrame, payloads_df: DataFrame) -> Self:
        """Import an existing history by appending to both tables without deduplication."""
        run_concurrently(
            self.snapshots.spark,
            lambda: self.snapshots.append(
                snapshots_df, self.snapshots.is_scattered(snapshots_df)
            ),
            lambda: self.payloads.append(
                payloads_df, self.payloads.is_scattered(payloads_df)
            ),
        )
        return self
