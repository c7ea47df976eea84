"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Postings compress more than 10x, so even small partitions can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.sql.files.openCostInBytes": "256k",
    # A task writing a few weeks of data can keep one file open per date, which avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # The JVM's case mappings are sufficient, and ICU's take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Processing text in Python uses many times the Arrow batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Streams never drop late data, so keep state on disk in RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default Spark configuration without overriding values that are already set."""
    conf = dict(DEFAULT_SPARK_CONF)
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        conf["spark.sql.shuffle.partitions"] = num_cores
        conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = num_cores
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_spark_session() -> SparkSession:
    """Get or create the configured session. Master and resources come from spark-submit."""
    builder = SparkSession.builder.appName("hiretide").config(
        "spark.ui.enabled", "false"
    )
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
