"""Exact Jaccard self-join on word shingles using parity sketches, and near-duplicate grouping.

1. Prefilter. A private bit (one set by only one document) adds to that document's Hamming distance
   from every other. Documents with too many can't match, which prunes most of a corpus.
2. Deduplicate. Documents with identical shingle sets are reduced to one representative.
3. Block. Within each size band, the sketch is split into blocks. Each set uses its rarest blocks
   as join keys, one more than may differ, so by the pigeonhole principle matches share a bucket.
4. Verify, by Hamming distance and then exactly. Members are first compared with their bucket's
   leader, which resolves large clusters in linear time, then with members not yet connected.

Bucket size is not capped; large buckets are compared in tiles of bounded size. When grouping, a
tile returns a spanning forest instead of all pairs. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hiretide.functions.sql import to_columns
from hiretide.llm.arrays import binary_column, list_column, lengths_to_offsets
from hiretide.llm.frames import filter_by_ids, map_batches, select_texts
from hiretide.llm.parity_sketches import (
    Similarity,
    build_dense_sketches,
    build_shingle_sets,
)
from hiretide.llm.private_bits import SetReader, count_private_bits
from hiretide.operators.graphs import connected_components
from hiretide.operators.grouping import join_group_aggregates
from hiretide.sources.scratch import delete_materialized, materialize

# Target number of shingles per chunk (one side of a tile).
CHUNK_SHINGLES = 1 << 19
# Fixed cost per set, in shingles, which bounds the number of sets in a tile.
SET_OVERHEAD = 256
BYTES_PER_WORD = 5


@dataclass(frozen=True)
class JaccardJoinResult:
    """Result of a Jaccard self-join.

    `members` holds each doc_id, its n_shingles, and the `representative` of its shingle set.
    `pairs` holds the matching representatives a < b, with their intersection and union sizes.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the smallest id in its group).

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    shingles of `shingle_size` words, or a single shingle of all its words if it has fewer. Two
    documents match if their Jaccard similarity is at least the threshold. The result is exact for
    any threshold, but below about 0.6 the blocking keys are no longer selective.

    Null or blank text has an empty set and matches nothing. Rows with the same id are treated as
    one document, using max(text). Rows with a null id are excluded. Other columns are ignored, and
    empty input returns no rows.
    """
    similarity = Similarity.of(threshold)
    members, sets = _build_candidate_sets(docs, similarity, shingle_size)
    components = connected_components(
        _find_spanning_links(sets, similarity, chunk_shingles)
    )
    delete_materialized(sets)
    return members.join(
        components, members.representative == components.node, "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "nvl(component, representative) AS component_id"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> JaccardJoinResult:
    """Return all matching pairs of distinct sets, using the rules of `find_near_duplicate_groups`.

    A cluster of n near duplicates has up to n^2 / 2 pairs, so prefer that function if only the
    groups are needed.
    """
    similarity = Similarity.of(threshold)
    members, sets = _build_candidate_sets(docs, similarity, shingle_size)
    candidates = _merge_buckets_by_leader(sets, similarity).selectExpr(
        "*", "doc_id AS label", "true AS probes"
    )
    pairs = _verify_candidates(
        candidates, sets, similarity, chunk_shingles, spanning=False
    ).distinct()
    delete_materialized(sets)
    return JaccardJoinResult(members.withColumnRenamed("size", "n_shingles"), pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns unchanged.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, shingle_size)
    return filter_by_ids(docs, groups.filter("doc_id != component_id"), "left_anti")


def _build_candidate_sets(
    docs: DataFrame, similarity: Similarity, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `size` and `representative`, and the distinct prefiltered sets."""
    if shingle_size < 1:
        raise ValueError("a shingle needs a word")
    can_match = similarity.holds(F.expr("size - private"), F.col("size"))
    texts = select_texts(docs).filter("doc_id IS NOT NULL")

    def shingle_texts(batch: pa.RecordBatch) -> list[np.ndarray]:
        return build_shingle_sets(batch["text"], shingle_size)

    size_estimate = f"octet_length(text) / {BYTES_PER_WORD}"
    bit_counts = materialize(count_private_bits(texts, shingle_texts, size_estimate))
    is_candidate = (can_match & (F.col("size") > 0)) | (F.col("rows") > 1)
    candidates = _compute_shingle_sets(
        filter_by_ids(texts, bit_counts.filter(is_candidate), "left_semi"),
        shingle_texts,
    )
    members = _with_representatives(candidates)
    representatives = members.filter("doc_id = representative AND size > 0")
    # Recount after deduplication: bits shared only with exact duplicates are now private.
    recounted = count_private_bits(
        filter_by_ids(candidates, representatives, "left_semi"),
        _unpack_shingle_sets,
        "size",
    )
    matchable = recounted.filter(can_match).select("doc_id", "private")
    sets = materialize(candidates.drop("fingerprint").join(matchable, "doc_id"))
    delete_materialized(candidates)
    return (
        members.union(
            bit_counts.filter(~is_candidate).select("doc_id", "size", "doc_id")
        ),
        sets,
    )


def _compute_shingle_sets(texts: DataFrame, read_sets: SetReader) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        sets = read_sets(batch)
        sizes = list(map(len, sets))
        yield {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "fingerprint": list(map(xxh3_128_digest, sets)),
            "hashes": binary_column(np.concatenate(sets), lengths_to_offsets(sizes)),
        }

    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    schema = "doc_id BIGINT, size BIGINT, fingerprint BINARY, hashes BINARY"
    return materialize(map_batches(deduplicated, schema, shingle_batch))


def _unpack_shingle_sets(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in rows["hashes"].to_pylist()]


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Return each doc_id with its `size` and `representative`, the smallest id with that set."""
    fingerprints = sets.drop("hashes")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    joined = join_group_aggregates(fingerprints, min_ids, ["fingerprint"])
    representative = "IF(size > 0, least, doc_id) AS representative"
    return materialize(joined.selectExpr("doc_id", "size", representative))


def _find_spanning_links(
    sets: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Return enough edges (a, b) to preserve the connected components of the similarity graph."""
    verify = partial(
        _verify_candidates,
        sets=sets,
        similarity=similarity,
        chunk_shingles=chunk_shingles,
    )
    candidate_groups = _merge_buckets_by_leader(sets, similarity)
    leader_links = verify(
        candidate_groups.selectExpr("*", "doc_id AS label", "doc_id = leader AS probes")
    )

    # Sets that share a label are already connected. Only those outside their group's most common
    # label probe in the second pass.
    labels = leader_links.groupBy(F.col("b").alias("doc_id")).agg(
        F.min("a").alias("label")
    )
    non_leaders = materialize(
        candidate_groups.filter("doc_id != leader")
        .join(labels, "doc_id", "left")
        .withColumn("label", F.nvl("label", "doc_id"))
    )
    unresolved_groups = (
        non_leaders.groupBy("leader", "label")
        .agg(F.count("*").alias("sets"))
        .groupBy("leader")
        .agg(
            *to_columns("max(struct(sets, label)).label AS main", "count(*) AS labels")
        )
        .filter("labels > 1")
    )
    remaining = join_group_aggregates(
        non_leaders, unresolved_groups, ["leader"]
    ).selectExpr("leader", "doc_id", "size", "label", "label != main AS probes")
    return leader_links.union(verify(remaining)).select("a", "b")


def _select_blocking_keys(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per set and selected blocking `key`, excluding keys unique to one set."""

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        max_overlaps = batch["size"].to_numpy() - batch["private"].to_numpy()
        row_indices, bands, keys, spare_counts = zip(
            *(
                (
                    row,
                    band,
                    *similarity.block_keys(hashes, int(max_overlaps[row]), band),
                )
                for row, hashes in enumerate(_unpack_shingle_sets(batch))
                for band in similarity.bands(len(hashes))
            )
        )
        keys = list_column(
            np.concatenate(keys), lengths_to_offsets(list(map(len, keys)))
        )
        doc_columns = {
            name: batch[name].take(row_indices)
            for name in ("doc_id", "size", "private")
        }
        yield doc_columns | {"band": bands, "spare": spare_counts, "keys": keys}

    schema = "doc_id BIGINT, size BIGINT, private BIGINT, band INT, spare INT, keys ARRAY<BIGINT>"
    sketches = materialize(map_batches(sets, schema, sketch_batch))
    blocks = sketches.selectExpr("* EXCEPT (keys)", "explode(keys) AS key")
    key_counts = (
        blocks.groupBy("key").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY doc_id, band ORDER BY crowd DESC, key)"
    )
    selected_keys = materialize(
        join_group_aggregates(blocks, key_counts, ["key"])
        .selectExpr(
            "key", "doc_id", "size", "private", f"{frequency_rank} > spare AS offered"
        )
        .filter("offered")
        .drop("offered")
    )
    delete_materialized(sketches)
    return selected_keys


def _merge_buckets_by_leader(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Merge buckets with the same `leader`, so that sets sharing many blocks are compared once.

    The leader is the member with the fewest private bits, which in a cluster of edited copies is
    the one closest to the original. Members that can't match any other member are dropped.
    """
    blocks = _select_blocking_keys(sets, similarity)
    buckets = blocks.groupBy("key").agg(
        *to_columns("min(struct(private, doc_id)) AS best", "min(size) AS smallest")
    )
    min_union = F.expr("size + greatest(best.private, smallest - (size - private))")
    candidate_groups = materialize(
        join_group_aggregates(blocks, buckets, ["key"])
        .filter(similarity.holds(F.expr("size - private"), min_union))
        .selectExpr("best.doc_id AS leader", "doc_id", "size")
        .distinct()
    )
    delete_materialized(blocks)
    return candidate_groups


def _verify_candidates(
    members: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    chunk_shingles: int,
    spanning: bool = True,
) -> DataFrame:
    """Return matches (a, b) between members flagged `probes` and others with the same leader.

    Probing and non-probing members are hash-partitioned into separate chunks of bounded size. A
    tile is a pair of chunks, of which at least the first holds probing members.
    """
    weight = f"(size + {SET_OVERHEAD}) / {chunk_shingles}"
    chunk_counts = members.groupBy("leader").agg(
        *to_columns(
            f"ceil(sum(IF(probes, least({weight}, 1), 0))) AS probing",
            f"ceil(sum(IF(probes, 0, least({weight}, 1)))) AS resting",
            "count_if(probes) AS probers",
        )
    )
    chunk_expr = "IF(probes, pmod(xxhash64(doc_id), probing), probing + pmod(xxhash64(doc_id), resting))"
    partner_expr = (
        "explode(sequence(0, IF(probes, probing + resting, probing) - 1)) AS partner"
    )
    tiled = (
        join_group_aggregates(members, chunk_counts.filter("probers > 0"), ["leader"])
        .drop("size")
        .join(sets, "doc_id")
        .selectExpr("*", f"{chunk_expr} AS chunk", partner_expr)
        .filter("partner != chunk OR probers > 1")
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
        .drop("probing", "resting", "probers", "probes", "partner")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        links = np.array(
            list(_find_tile_links(tile, similarity, spanning)), np.int64
        ).reshape(-1, 4)
        return pa.table(list(links.T), names=["a", "b", "intersection", "union"])

    schema = "a BIGINT, b BIGINT, intersection BIGINT, union BIGINT"
    return materialize(
        tiled.groupBy("leader", "low", "high").applyInArrow(compare_tile, schema)
    )


def _find_tile_links(
    tile: pa.Table, similarity: Similarity, spanning: bool
) -> Iterator[tuple]:
    """Yield matches between a tile's two chunks. If `spanning`, skip pairs already connected."""
    columns = ("doc_id", "size", "private", "label", "chunk")
    ids, sizes, private_counts, labels, chunks = (
        tile[name].to_numpy().copy() for name in columns
    )
    sets = _unpack_shingle_sets(tile)
    max_overlaps = sizes - private_counts
    sketches = build_dense_sketches(sets)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    high_rows = np.flatnonzero(chunks == high)
    for a in np.flatnonzero(chunks == low):
        candidates = high_rows[
            (labels[high_rows] != labels[a]) & ((high_rows > a) | (low < high))
        ]
        size_sums = sizes[candidates] + sizes[a]
        distance = np.bitwise_count(sketches[candidates] ^ sketches[a]).sum(
            axis=1, dtype=np.int64
        )
        max_intersection = np.minimum(
            (size_sums - distance) // 2,
            np.minimum(max_overlaps[candidates], max_overlaps[a]),
        )
        for b in candidates[
            similarity.holds(max_intersection, size_sums - max_intersection)
        ]:
            if labels[a] == labels[b]:
                continue
            intersection = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            union = sizes[a] + sizes[b] - intersection
            if not similarity.holds(intersection, union):
                continue
            if spanning:
                labels[labels == labels[b]] = labels[a]
            yield *(
                ids[[a, b]] if spanning else sorted(ids[[a, b]])
            ), intersection, union
