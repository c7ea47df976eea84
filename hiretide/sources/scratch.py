"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hiretide.errors import MissingInputError
from hiretide.session import is_local
from hiretide.sources.files import Location

# Lookup tables with more rows than this get no broadcast hint and fall back to a shuffle join.
BROADCAST_ROWS = 500_000

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A path not used before, below `spark.checkpoint.dir`, valid until the application ends."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or _get_fallback_folder(spark)
    return (
        f"{_get_application_folder(spark.sparkContext, shared)}/{label}-{uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse.

    Parquet is used instead of caching or RDD checkpointing because it allows column pruning in
    later scans and gives Spark accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`. They must not be read afterwards."""
    for df in dfs:
        Location(df.sparkSession, _MATERIALIZED_FOLDERS.pop(df)).remove()


def materialize_and_count(
    rows: DataFrame, condition: str = "true", compression: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same job."""
    observation = Observation()
    observed_df = rows.observe(observation, F.expr(f"count_if({condition}) AS found"))
    materialized_df = materialize(observed_df, compression)
    return materialized_df, observation.get.get("found", 0)


def materialize_lookup(keys: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough.

    Spark's auto-broadcast threshold ignores the size of the other side of the join, so it would
    shuffle a much larger table to join a few MB of keys.
    """
    lookup_df, row_count = materialize_and_count(keys)
    return lookup_df.hint("broadcast") if row_count <= BROADCAST_ROWS else lookup_df


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a `with` block, so long-running jobs don't accumulate files."""
    materialized_df = materialize(rows)
    yield materialized_df
    delete_materialized(materialized_df)


def _get_fallback_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not is_local(spark):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="hiretide-"))
    return context.getCheckpointDir()


@cache
def _get_application_folder(context: SparkContext, shared: str) -> str:
    folder = f"{shared.rstrip('/')}/hiretide-{context.applicationId}-{uuid4().hex}"
    Location(SparkSession.active(), folder).create_temporary_folder()
    return folder
