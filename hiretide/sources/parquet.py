"""A Parquet table with a declared schema, optionally partitioned by one column, usually a date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from hiretide.sources.files import Location
from hiretide.sources.small import collect_distinct_dates, create_small_df

# Below this size a table may have fewer row groups than there are cores.
REPARTITION_THRESHOLD_BYTES = 128 << 20


@dataclass(frozen=True)
class ParquetTable:
    """ZSTD-compressed Parquet files at `path`, each sorted by `order`. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: str
    partitioned_by: str | None = None
    order: Sequence[str] = ()

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table with columns in schema order. A missing table reads as empty."""
        if not self.exists():
            return self._empty()
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.selectExpr(*self._empty().columns) if self.partitioned_by else df

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition a small table's rows across all cores before expensive per-row processing.

        Large or partitioned tables already have enough input splits and are not shuffled.
        """
        if self.partitioned_by or not self.exists():
            return df
        if Location(self.spark, self.path).is_smaller_than(REPARTITION_THRESHOLD_BYTES):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether `df` needs a rebalance because each task would write many partitions."""
        if not self.partitioned_by:
            return False
        output_files_df = df.selectExpr(
            "spark_partition_id() AS task", self.partitioned_by
        ).distinct()
        baseline_files_expr = (
            f"count(DISTINCT task) + count(DISTINCT {self.partitioned_by})"
        )
        return output_files_df.selectExpr(
            f"count(*) > 2 * ({baseline_files_expr})"
        ).first()[0]

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df`. Disable `rebalance` if each Spark partition already holds few dates."""
        self._writer(self._rebalanced(df) if rebalance else df, "append").save(
            self.path
        )

    def append_unseen(self, df: DataFrame) -> None:
        """Append only the rows not already in the table, making the write idempotent."""
        self.append(df.subtract(self.read()))

    def replace_dates(
        self, df: DataFrame, dates: Collection[date], rebalance: bool = True
    ) -> None:
        """Overwrite the given date partitions with `df`, leaving other partitions untouched."""
        if not dates:
            return
        observation = Observation()
        dates_metric = F.collect_set(self.partitioned_by).alias("dates")
        output_df = self._rebalanced(df) if rebalance else df
        writer = self._writer(output_df.observe(observation, dates_metric), "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        # Dynamic partition overwrite skips dates with no rows, which would leave stale data.
        # The observation only avoids a second scan in the common case; that scan alone
        # determines which partitions to truncate.
        if not set(dates) <= set(observation.get.get("dates", ())):
            for day in set(dates).difference(
                collect_distinct_dates(df, self.partitioned_by)
            ):
                empty_df = self._empty().drop(self.partitioned_by)
                empty_df.write.parquet(
                    f"{self.path}/{self.partitioned_by}={day}", mode="overwrite"
                )

    def _empty(self) -> DataFrame:
        return create_small_df(self.spark, [], self.schema)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce few files and large ones span many tasks."""
        return df.hint("rebalance", self.partitioned_by) if self.partitioned_by else df

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        partition_columns = [self.partitioned_by] if self.partitioned_by else []
        if self.order:
            df = df.sortWithinPartitions(*partition_columns, *self.order)
        writer = df.write.format("parquet").mode(mode).option("compression", "zstd")
        return writer.partitionBy(*partition_columns)
