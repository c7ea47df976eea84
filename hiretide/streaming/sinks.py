"""Idempotent Parquet sinks that apply each micro-batch exactly once, even if Spark replays it."""

from collections import deque
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import create_small_df
from hiretide.sources.warehouse import Warehouse

# Number of hash partitions for keys. Must not change once a job has run.
NUM_BUCKETS = 64


class BatchLog:
    """An append-only table with one partition per micro-batch, visible only once fully written."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._root = root
        self._schema = schema

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch, and read it back by partition path so Spark's size estimate is accurate."""
        partition = ParquetTable(
            self._spark, f"{self._root}/rows/batch={batch_id}", self._schema
        )
        if partition.exists():
            _force_evaluation(rows)
        else:
            staging_path = f"{self._root}/pending/{uuid4().hex}"
            ParquetTable(self._spark, staging_path, self._schema).append(rows)
            Location(self._spark, staging_path).move_to(
                Location(self._spark, partition.path)
            )
        return partition.read()

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` column."""
        table = ParquetTable(
            self._spark, f"{self._root}/rows", f"{self._schema}, batch BIGINT"
        )
        return _read_partitions(table, "batch", batch_ids)


class PartitionedLog:
    """An append-only table partitioned by a column, then by micro-batch.

    Each batch lists and reads only the partitions it affects. A replay overwrites its own output.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_col: str):
        self._table = ParquetTable(spark, root, f"{schema}, batch BIGINT")
        self._column = partition_col

    def write(self, batch_id: int, rows: DataFrame, rebalance: bool = True) -> list:
        """Append a batch, and return its distinct partition values."""
        observation = Observation()
        output_df = rows.hint("rebalance", self._column) if rebalance else rows
        output_df = output_df.withColumn("batch", F.lit(batch_id))
        writer = output_df.observe(
            observation, F.collect_set(self._column).alias("values")
        ).write
        writer = writer.options(partitionOverwriteMode="dynamic", compression="zstd")
        writer.parquet(
            self._table.path, mode="overwrite", partitionBy=[self._column, "batch"]
        )
        return sorted(observation.get.get("values", ()))

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the `batch` column."""
        return _read_partitions(self._table, self._column, partition_values)


class BucketedStateTable:
    """A bucketed table in which each micro-batch updates some buckets from their previous state.

    Of the versions written during one job run, the latest few are retained for slow readers.
    """

    KEPT_STATES = 3

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._states = Warehouse(spark, root)
        self._empty = create_small_df(spark, [], f"{schema}, bucket INT")
        self._written_in_this_run: set[str] = set()
        self._recent: deque[set[str]] = deque(maxlen=self.KEPT_STATES)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default)."""
        if not self._states.exists():
            return self._empty
        return self._states.current().read("rows", buckets)

    def advance(
        self,
        batch_id: int,
        buckets: Collection[int],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite buckets by applying `update_fn` to their rows, unless the batch is committed."""
        state = self._states.revision()
        if "rows" not in state.entries:
            state.write("rows", update_fn(self._empty), "bucket")
        elif state.entries["rows"]["batch"] != batch_id:
            state.replace_partitions("rows", buckets, update_fn(self.read(buckets)))
        else:
            return
        state.entries["rows"]["batch"] = batch_id
        state.publish()
        self._written_in_this_run |= state.paths("rows", buckets)
        self._recent.append(state.paths("rows"))
        for path in self._written_in_this_run.difference(*self._recent):
            self._written_in_this_run.remove(path)
            Location(state.spark, path).remove()


def with_bucket(rows: DataFrame, key: str = "posting_key") -> DataFrame:
    """Add a `bucket` column by hashing each row's key."""
    return rows.selectExpr("*", f"int(pmod(xxhash64({key}), {NUM_BUCKETS})) AS bucket")


def collect_buckets(rows: DataFrame, key: str = "posting_key") -> list[int]:
    """Return the distinct buckets that the rows' keys hash to."""
    return [
        row.bucket
        for row in with_bucket(rows, key).select("bucket").distinct().collect()
    ]


def create_batch_writer(
    stream: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls `write_batch` per micro-batch and checkpoints under `root`."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return writer.foreachBatch(write_batch)


def drain(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _read_partitions(
    table: ParquetTable, column: str, values: Collection | None
) -> DataFrame:
    empty_df = create_small_df(table.spark, [], table.schema)
    partition_dirs = {
        name
        for name in Location(table.spark, table.path).names()
        if name.startswith(column)
    }
    if values is not None:
        partition_dirs &= {f"{column}={value}" for value in values}
    if not partition_dirs:
        return empty_df
    reader = table.spark.read.schema(table.schema).option("basePath", table.path)
    return reader.parquet(*(f"{table.path}/{name}" for name in partition_dirs)).select(
        empty_df.columns
    )


def _force_evaluation(rows: DataFrame) -> None:
    """Run a no-op write, since Spark commits operator state only if a replayed batch is computed."""
    rows.write.format("noop").mode("append").save()
