"""Shard rows along a Hilbert curve so filters on any clustering column can skip most files."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.sql import collection_literal
from hiretide.llm.ranges import compute_exact_ranges, compute_approx_ranges
from hiretide.session import run_concurrently


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    row_bytes: str = "4096",
) -> DataFrame:
    """Add each row's `curve_index`, `shard` and `slot` (its position within the shard).

    Each dimension is a SQL expression of any sortable type, quantised into 2^bits cells with
    roughly equal row counts, nulls first. Rows are sorted by Hilbert index, then by `doc_id`, and
    split into contiguous shards whose sizes differ by at most one. A skewed cell is therefore
    spread across multiple shards and tasks. Slots are consecutive and start at 0.

    `row_bytes` is a SQL expression that estimates the row size. It is only used to balance tasks
    and should be cheap to read: the other columns are scanned just once, for the single shuffle.

    Null ids sort first within their cell, and duplicate rows get adjacent positions. Existing
    columns with the three output names are overwritten. If there are fewer rows than shards, some
    shards are empty.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, a dimension, 1 to 16 bits for each and under 64 in all"
        )
    quantizers = [
        partial(_quantize_dimension, docs, dimension, bits) for dimension in dimensions
    ]
    indexed_df = docs.selectExpr(
        "doc_id",
        f"{hilbert_index(run_concurrently(docs.sparkSession, *quantizers), bits)} AS curve_index",
        f"greatest({row_bytes}, 64) AS weight",
        "struct(*) AS original",
    )
    ranges = compute_approx_ranges(indexed_df, "struct(curve_index, doc_id)", "weight")
    sizes = dict(
        indexed_df.selectExpr(f"{ranges.number()} AS n").groupBy("n").count().collect()
    )
    *offsets, total = accumulate(
        (sizes.get(n, 0) for n in range(len(ranges))), initial=0
    )

    local_rank = (
        "row_number() OVER (PARTITION BY range_number ORDER BY curve_index, doc_id) - 1"
    )
    sharded_df = (
        ranges.partition(indexed_df)
        .selectExpr(
            "*",
            f"{collection_literal(offsets, 'ARRAY<BIGINT>')}[range_number] + {local_rank} AS rank",
        )
        .selectExpr("*", f"int(rank * {num_shards} DIV {max(total, 1)}) AS shard")
        .selectExpr(
            "*",
            f"rank - (shard * {total}L + {num_shards - 1}) DIV {num_shards} AS slot",
        )
    )
    row = F.col("original")
    for name in ("curve_index", "shard", "slot"):
        row = row.withField(name, F.col(name))
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_hilbert_shards` to a new directory and read it back.

    Each shard is a partition of Parquet files in curve order, whose statistics allow data skipping.
    """
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    )
    writer.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and per-column (low, high) bounds for shard pruning."""
    bounds = [
        F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c)
        for c in columns
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[str], bits: int) -> str:
    """Build SQL for a point's Hilbert index (Skilling, "Programming the Hilbert curve", 2004).

    Starting from the most significant bit, each axis either inverts the lower bits of the first
    axis or swaps its own lower bits with them. The bits are then interleaved and Gray-decoded.
    """
    steps = [
        {"bit": b, "axis": a}
        for b in reversed(range(bits))
        for a in range(len(coordinates))
    ]
    steps = collection_literal(steps, "ARRAY<STRUCT<bit INT, axis INT>>")
    bit = "getbit(point[step.axis], step.bit)"
    xor_mask = f"""CASE
        WHEN {bit} = 1 THEN IF(axis = 0, -1, 0)
        WHEN axis IN (0, step.axis) THEN point[0] ^ point[step.axis]
        ELSE 0 END"""
    rotate = f"transform(point, (x, axis) -> x ^ (({xor_mask}) & (shiftleft(1, step.bit) - 1)))"
    index = (
        f"aggregate({steps}, 0L, (index, step) -> 2 * index + ((index & 1) ^ {bit}))"
    )
    initial_point = f"CAST(array({', '.join(coordinates)}) AS ARRAY<INT>)"
    return f"aggregate({steps}, {initial_point}, (point, step) -> {rotate}, point -> {index})"


def _quantize_dimension(docs: DataFrame, dimension: str, bits: int) -> str:
    """Build SQL for a row's exact quantile bucket, rescaled to 2^bits cells if there are few rows."""
    quantiles = compute_exact_ranges(docs, f"struct({dimension} AS value)", 1 << bits)
    return f"{quantiles.number()} * {1 << bits}L DIV {len(quantiles)}"
