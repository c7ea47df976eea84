"""Stateful aggregation for detecting first-seen keys in a stream."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hiretide.functions.sql import to_columns

SPLIT_BYTES = 16 << 20
_SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"


def aggregate_by_key(
    stream: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate a stream by key, in update mode; `is_new` is true in a key's first batch only.

    Unlike `dropDuplicates`, this partially aggregates rows before the shuffle, so a hot key doesn't
    overload one task. The batch timestamp is stored in the checkpoint, so a replay flags the same
    keys as new.
    """
    timestamped = stream.selectExpr("*", "current_timestamp() AS batch_time")
    is_new_agg = "min(batch_time) = max(batch_time) AS is_new"
    return timestamped.groupBy(*keys).agg(*to_columns(is_new_agg, *aggregates))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at `SPLIT_BYTES` per task.

    `aggregate_by_key` holds a task's rows in memory to aggregate them, at many times their on-disk
    size. With the cap, a larger batch produces more tasks rather than larger ones.
    """
    original_value = spark.conf.get(_SPLIT_SIZE_CONF_KEY)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    original_bytes = int(number) << 10 * " kmgtp".index(unit)
    spark.conf.set(_SPLIT_SIZE_CONF_KEY, min(original_bytes, SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SIZE_CONF_KEY, original_value)
