"""Count each document's private bits: the sketch bits that no other document sets.

The sketch is split into shards, each folded to 2^32 bits. Folding can only undercount, so the count
remains a lower bound on the document's distance from every other. Bits and counts take only a few
bytes each, so they are shuffled as packed arrays, one per destination shard.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiretide.llm.arrays import binary_column, flatten_bytes, hash_columns
from hiretide.llm.frames import map_batches

# Target number of bits per shard. A task processes one shard at a time.
SHARD_BITS = 1 << 21

BIT_COUNTS_DTYPE = np.dtype(
    [("doc_id", "i8"), ("rows", "i1"), ("size", "i4"), ("private", "i4")]
)
SetReader = Callable[[pa.RecordBatch], list[np.ndarray]]


def count_private_bits(
    rows: DataFrame, read_sets: SetReader, size_estimate: str
) -> DataFrame:
    """Return each doc_id's row count (`rows`), set `size` and number of `private` bits.

    A bit that repeats within a batch is shuffled once, without a doc_id, so even a passage found in
    a third of all documents doesn't become a hot key. `size_estimate` is a SQL expression for a
    row's approximate set size, used to choose the number of shards.
    """
    num_shards = math.ceil(
        (rows.selectExpr(f"sum({size_estimate} + 8)").first()[0] or 1) / SHARD_BITS
    )

    def partition_bits(batch: pa.RecordBatch) -> Iterator[dict]:
        """Route bits to shards, provisionally counting those unique in the batch as private."""
        ids = batch["doc_id"].to_numpy()
        sets = read_sets(batch)
        sizes = list(map(len, sets))
        hashes = np.concatenate(sets)
        is_repeated = _is_repeated(hashes.astype(np.uint32))
        unique_hashes = hashes[~is_repeated]
        common_hashes = np.unique(hashes[is_repeated])
        row_indices = np.repeat(np.arange(len(ids)), sizes)[~is_repeated]
        yield _tallies(
            num_shards,
            ids,
            rows=1,
            size=sizes,
            private=np.bincount(row_indices, None, len(ids)),
        )
        yield _pack_by_shard(
            num_shards,
            unique_hashes,
            bits=unique_hashes.astype(np.uint32),
            owners=ids[row_indices],
        )
        yield _pack_by_shard(
            num_shards, common_hashes, common_bits=common_hashes.astype(np.uint32)
        )

    def subtract_shared_bits(shard: pa.Table) -> pa.Table:
        """Forward the provisional counts, with negative corrections for bits seen elsewhere."""
        owner_ids = _unpack_columns(shard, np.int64, "owners")
        is_shared = _is_repeated(
            _unpack_columns(shard, np.uint32, "bits", "common_bits")
        )[: len(owner_ids)]
        ids, shared_counts = np.unique(owner_ids[is_shared], return_counts=True)
        corrections = pa.table(_tallies(num_shards, ids, private=-shared_counts))
        return pa.concat_tables(
            [shard.select(corrections.column_names).drop_null(), corrections]
        )

    counts_schema = "shard BIGINT, tallies BINARY"
    return (
        map_batches(
            rows,
            f"{counts_schema}, bits BINARY, owners BINARY, common_bits BINARY",
            partition_bits,
        )
        .groupBy("shard")
        .applyInArrow(subtract_shared_bits, counts_schema)
        .groupBy("shard")
        .applyInArrow(
            _sum_bit_counts, "doc_id BIGINT, rows BIGINT, size BIGINT, private BIGINT"
        )
    )


def _sum_bit_counts(shard: pa.Table) -> pa.Table:
    counts = _unpack_columns(shard, BIT_COUNTS_DTYPE, "tallies")
    table = pa.table(
        {name: counts[name].astype(np.int64) for name in BIT_COUNTS_DTYPE.names}
    )
    totals = table.group_by("doc_id", use_threads=False).aggregate(
        [("rows", "sum"), ("size", "max"), ("private", "sum")]
    )
    return totals.rename_columns(BIT_COUNTS_DTYPE.names)


def _tallies(num_shards: int, ids: np.ndarray, **counts) -> dict:
    records = np.zeros(len(ids), BIT_COUNTS_DTYPE)
    for name, values in {"doc_id": ids, **counts}.items():
        records[name] = values
    return _pack_by_shard(
        num_shards, hash_columns([ids.view(np.uint64)], len(ids)), tallies=records
    )


def _pack_by_shard(num_shards: int, hashes: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack the columns into one row per shard, partitioning on the upper 32 bits of each hash."""
    shard_ids = ((hashes >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    sorted_shard_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_shard_ids, prepend=-1))
    offsets = np.append(starts, len(order))
    packed = {
        name: binary_column(values[order], offsets) for name, values in columns.items()
    }
    return {"shard": sorted_shard_ids[starts]} | packed


def _unpack_columns(shard: pa.Table, kind: np.dtype, *names: str) -> np.ndarray:
    buffers = [
        flatten_bytes(chunk)[0] for name in names for chunk in shard[name].chunks
    ]
    return np.concatenate(buffers).view(kind)


def _is_repeated(bits: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the 32-bit values that occur more than once."""
    sorted_keys = np.sort(
        bits.astype(np.uint64) << 32 | np.arange(len(bits), dtype=np.uint64)
    )
    duplicate_indices = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> 32 == 0)
    mask = np.zeros(len(bits), bool)
    mask[
        sorted_keys[np.concatenate([duplicate_indices, duplicate_indices + 1])].astype(
            np.uint32
        )
    ] = True
    return mask
