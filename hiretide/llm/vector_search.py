"""Exact top-k maximum inner product search for batches of queries.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard's ball tree for one query block. Shards are searched in waves, with coverage
growing eightfold each time. After each wave the results are merged, and each query's current kth
score becomes a lower bound that lets the next wave prune each tree starting at the root.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.llm.arrays import flatten_lists
from hiretide.llm.ball_tree import NO_SCORE, BallTree
from hiretide.operators.grouping import top_n_per_group
from hiretide.sources.scratch import materialize
from hiretide.sources.small import create_small_df
from hiretide.sources.workers import prepare_workers

# Target number of vector components per shard (8 MB as doubles) and of queries per block.
SHARD_VALUES = 1 << 20
BLOCK_QUERIES = 4096
WAVE_GROWTH = 8

HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each valid row.

    Drops rows with a null id, a null `embedding`, a null or non-finite component, or a scaled L2
    norm above 2^31, which could overflow 64-bit scores. Other columns are ignored.
    """
    scaled_df = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"transform(embedding, x -> {scale}D * x) AS scaled",
    )
    is_valid = "vec_id IS NOT NULL AND aggregate(scaled, 0D, (sum, x) -> sum + x * x) <= pow(2, 62)"
    return scaled_df.filter(is_valid).selectExpr(
        "vec_id", "transform(scaled, x -> floor(x)) AS vector"
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    values_per_shard: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to k highest-scoring matches per query as (query_id, rank, vec_id, score).

    Both inputs must be in the format returned by `quantize`. A query never matches its own id, and
    ties are broken by the smaller id. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Shorter vectors are zero-padded. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    spark = prepare_workers(vectors.sparkSession)
    vectors = _deduplicate_vectors(vectors)
    queries = _deduplicate_vectors(queries)
    num_values = vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    num_shards = math.ceil(num_values / values_per_shard)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    vectors = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {max(num_shards, 1)}) AS shard"
    )
    queries = queries.selectExpr(
        "vec_id AS query_id",
        "vector AS query",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )

    hits = create_small_df(spark, [], f"{HITS_SCHEMA}, position INT")
    wave_start = 0
    while wave_start < num_shards:
        wave_end = min(max(wave_start * WAVE_GROWTH, 1), num_shards)
        min_scores = hits.filter(f"position = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        wave_queries = queries.join(min_scores, "query_id", "left")
        wave_hits = _search_wave(
            vectors,
            wave_queries,
            range(wave_start, wave_end),
            num_shards,
            num_blocks,
            k,
        )
        candidates = hits.drop("position").union(wave_hits)
        hits = materialize(
            top_n_per_group(candidates, ["query_id"], "score DESC, vec_id", k)
        )
        wave_start = wave_end
    return hits.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _search_wave(
    vectors: DataFrame,
    queries: DataFrame,
    steps: range,
    num_shards: int,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Search shard (b + step) % num_shards for each query block b and each step.

    Offsetting by block spreads the load across shards, even in the first wave.
    """
    step_expr = f"explode(sequence({steps[0]}, {steps[-1]})) AS step"
    tile_queries = queries.selectExpr("*", step_expr).selectExpr(
        f"pmod(block + step, {num_shards}) AS shard",
        "block",
        "query_id",
        "query",
        "floor",
    )
    tile_vectors = (
        vectors.selectExpr("*", step_expr)
        .selectExpr("*", f"pmod(shard - step, {num_shards}) AS first")
        .filter(f"first < {num_blocks}")
        .selectExpr(
            "*", f"explode(sequence(first, {num_blocks - 1}, {num_shards})) AS block"
        )
        .select("shard", "block", "vec_id", "vector")
    )
    tiles = tile_vectors.groupBy("shard", "block").cogroup(
        tile_queries.groupBy("shard", "block")
    )
    return tiles.applyInArrow(partial(_search_tile, k=k), HITS_SCHEMA)


def _search_tile(shard: pa.Table, block: pa.Table, *, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    points, queries = _to_padded_matrices(shard["vector"], block["query"])
    query_ids = block["query_id"].to_numpy()
    min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
    top_k = BallTree(shard["vec_id"].to_numpy(), points).search(
        query_ids, queries, min_scores, k
    )
    indices = np.nonzero(
        (top_k.scores > NO_SCORE) & (top_k.scores >= min_scores[:, None])
    )
    return pa.table(
        {
            "query_id": query_ids[indices[0]],
            "vec_id": top_k.ids[indices],
            "score": top_k.scores[indices],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    ragged = [flatten_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in ragged)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, (values, offsets) in zip(matrices, ragged):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
