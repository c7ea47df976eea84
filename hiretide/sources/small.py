"""Move small, bounded data (settings, dates, run summaries) between Spark and the driver."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from hiretide.errors import SizeLimitError
from hiretide.functions.sql import collection_literal


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a SQL literal, without starting Python workers."""
    array_literal = collection_literal(rows, f"ARRAY<STRUCT<{schema}>>")
    return (
        spark.range(0, 1, 1, 1).selectExpr(f"inline({array_literal})").limit(len(rows))
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `SizeLimitError` instead of truncating if they exceed `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"there are more than {limit:,} {description}")
    return rows


def iter_slices(df: DataFrame, batch_size: int) -> Iterator[Sequence[Row]]:
    """Yield the rows of a settings table in one or more batches of at most `batch_size`."""
    first_rows = df.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        yield first_rows
    else:
        yield from batched(df.toLocalIterator(), batch_size)


def collect_distinct_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Collect a column's sorted distinct dates. Bounded by the date range, not the row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )
