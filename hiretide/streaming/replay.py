"""Replay stored tables through a streaming job, for backfills or comparison with a batch run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hiretide.sources.files import Location
from hiretide.sources.scratch import new_scratch_folder
from hiretide.streaming.sinks import drain

NUM_DELIVERIES = 3


def replay(
    create_writer: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of the tables through a job. `create_writer` takes one stream per table.

    Rows are hash-partitioned into `deliveries` chunks, so dates and companies arrive out of order.
    The job is stopped after each chunk and restarted from its checkpoint for the next.
    """
    spark = tables[0].sparkSession
    folders = [new_scratch_folder(spark, "replay") for _ in tables]
    for table, folder in zip(tables, folders):
        chunked = table.selectExpr("*", f"pmod(xxhash64(*), {deliveries}) AS delivery")
        chunked.write.parquet(
            f"{folder}/waiting", partitionBy="delivery", compression="zstd"
        )

    for delivery in range(deliveries):
        streams = []
        for table, folder in zip(tables, folders):
            staged_partition = Location(spark, f"{folder}/waiting/delivery={delivery}")
            if staged_partition.exists():
                staged_partition.move_to(Location(spark, f"{folder}/inbox/{delivery}"))
            streams.append(
                spark.readStream.schema(table.schema).parquet(f"{folder}/inbox/*")
            )
        drain(create_writer(*streams))
