"""Find each posting's nearest open postings at other companies by Jaccard similarity of skills.

The result is exact, apart from tie-breaking among equally similar neighbours:

1. Postings with the same skills and company are deduplicated into one query (`asker`). Open
   postings with the same skills are pruned to a few candidates that are guaranteed to include
   every query's top matches.
2. Sets that are equal after removing at most one skill from each are joined on that common subset
   (`core`), again with pruned candidates. A query with `n` skills is resolved if its neighbours
   all reach `n / (n + 2)`, since no other set can be closer. The more postings there are, the more
   queries are resolved here.
3. The remaining queries use prefix filtering. Two similar sets must share one of the rarer skills
   of each, so sets are bucketed by those skills. If a query's buckets hold at least as many rows
   as there are candidates in total, it is compared with every candidate once instead. Large
   buckets are split into tiles of bounded size, all of which are compared. When many distinct sets
   contain only common skills, the number of tiles grows quadratically with the number of such sets.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns, once
from hiretide.operators.grouping import top_n_per_group, join_group_aggregates
from hiretide.operators.set_overlaps import NEIGHBOUR_SCHEMA, find_nearest_in_tile
from hiretide.sources.scratch import materialize, materialize_and_count
from hiretide.sources.workers import prepare_workers

NUM_NEIGHBOURS = 5
MIN_SKILLS = 3
MIN_SIMILARITY = 0.5
# Approximate number of queries, and of candidates, compared in one tile.
TILE_SIZE = 8192

_GLOBAL_BUCKET = "0L"
_QUERY_KEY = ["skills", "company_token"]


def similar_postings(
    postings: DataFrame, count: int = NUM_NEIGHBOURS, bucket_offers: int = TILE_SIZE
) -> DataFrame:
    """Find up to `count` neighbours per row of (posting_key, company_token, is_open, skill_set).

    Buckets with more than `bucket_offers` candidates are split into tiles. This controls task size
    and does not affect the result.
    """
    is_comparable = (
        f"company_token IS NOT NULL AND array_size(skill_set) >= {MIN_SKILLS}"
    )
    hashed = materialize(
        postings.filter(is_comparable).selectExpr(
            "posting_key",
            "company_token",
            "is_open",
            "sort_array(transform(skill_set, skill -> xxhash64(skill))) AS skills",
        )
    )
    queries = materialize(
        hashed.groupBy(*_QUERY_KEY).agg(*to_columns("min(posting_key) AS asker"))
    )
    open_postings = hashed.filter("is_open").selectExpr(
        "skills AS offered", "posting_key AS similar_key", "company_token AS offered_by"
    )
    candidates, num_candidates = materialize_and_count(
        _prune_candidates(open_postings, ["offered"], count)
    )

    core_matches = materialize(
        _select_top_k(_join_on_cores(queries, candidates, count), count)
    )
    bucketed_queries, bucketed_candidates = _assign_buckets(
        _find_unresolved_queries(queries, core_matches, count),
        candidates,
        num_candidates,
    )
    tile_matches = _scored(
        _score_in_tiles(bucketed_queries, bucketed_candidates, count, bucket_offers)
    )
    neighbours = _select_top_k(
        core_matches.drop("position").union(tile_matches), count
    ).join(queries, "asker")
    return join_group_aggregates(hashed, neighbours, _QUERY_KEY).selectExpr(
        "posting_key", "position", "similar_key", "similarity"
    )


def _prune_candidates(
    candidates: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Prune each group, keeping enough that its top `count` remain if any one company is excluded.

    Among sets that share the same skills with a query, the smallest are the most similar.
    """
    order_by = "array_size(offered), similar_key"
    per_company = top_n_per_group(candidates, [*keys, "offered_by"], order_by, count)
    return top_n_per_group(per_company, keys, order_by, 2 * count).drop("position")


def _join_on_cores(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    def explode_cores(skills: str) -> str:
        leave_one_out = f"transform({skills}, skill -> array_remove({skills}, skill))"
        return f"explode(array_append({leave_one_out}, {skills}))"

    candidate_cores = _prune_candidates(
        candidates.selectExpr("*", explode_cores("offered") + " AS core"),
        ["core"],
        count,
    )
    query_cores = queries.selectExpr(
        "*", f"{MIN_SIMILARITY}D AS needed", explode_cores("skills") + " AS core"
    )
    pairs = join_group_aggregates(query_cores, candidate_cores, ["core"]).filter(
        "company_token != offered_by"
    )
    overlap_expr = once("array_size(array_intersect(skills, offered))") + " AS shared"
    return _scored(
        pairs.selectExpr(
            "*", overlap_expr, "array_size(skills) + array_size(offered) sizes"
        )
    )


def _find_unresolved_queries(
    queries: DataFrame, core_matches: DataFrame, count: int
) -> DataFrame:
    """Return queries that may have closer neighbours, with the similarity threshold as `needed`."""
    kth_similarity = core_matches.filter(f"position = {count}").selectExpr(
        "asker", "similarity AS weakest"
    )
    return (
        queries.join(kth_similarity, "asker", "left")
        .selectExpr(
            *queries.columns, f"nvl(weakest + 1e-9, {MIN_SIMILARITY}D) AS needed"
        )
        .filter("needed <= array_size(skills) / (array_size(skills) + 2)")
    )


def _assign_buckets(
    queries: DataFrame, candidates: DataFrame, num_candidates: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket queries and candidates so that every sufficiently similar pair shares a `bucket`."""
    candidate_skills = candidates.selectExpr("explode(offered) AS skill")
    skill_frequencies = materialize(
        candidate_skills.groupBy("skill").agg(*to_columns("count(*) AS holders"))
    )
    bucketed_candidates = materialize(
        _explode_prefix_skills(
            candidates, "offered", f"{MIN_SIMILARITY}D", skill_frequencies
        )
    )
    bucket_sizes = bucketed_candidates.groupBy("bucket").agg(
        *to_columns("count(*) AS partners")
    )
    buckets_expr = f"IF(sum(partners) < {num_candidates}, collect_list(bucket), array({_GLOBAL_BUCKET})) AS buckets"
    bucketed_queries = materialize(
        join_group_aggregates(
            _explode_prefix_skills(queries, "skills", "needed", skill_frequencies),
            bucket_sizes,
            ["bucket"],
        )
        .groupBy(*queries.columns)
        .agg(*to_columns(buckets_expr))
        .selectExpr(*queries.columns, "explode(buckets) AS bucket")
    )
    return bucketed_queries, bucketed_candidates.union(
        candidates.selectExpr("*", f"{_GLOBAL_BUCKET} AS bucket")
    )


def _explode_prefix_skills(
    rows: DataFrame, skills: str, needed: str, skill_frequencies: DataFrame
) -> DataFrame:
    """Emit one row per skill that could be the rarest shared with a set of similarity >= `needed`.

    A set of `n` skills that shares none of its `i` rarest has similarity at most `(n - i) / n`.
    """
    exploded = rows.selectExpr("*", f"explode({skills}) AS skill")
    prefix_filter = (
        f"(skill, i) -> (array_size(ordered) - i) / array_size(ordered) >= {needed}"
    )
    return (
        join_group_aggregates(exploded, skill_frequencies, ["skill"], "left")
        .groupBy(*rows.columns)
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(nvl(holders, 0), skill))).skill AS ordered"
            )
        )
        .selectExpr(
            *rows.columns, f"explode(filter(ordered, {prefix_filter})) AS bucket"
        )
    )


def _score_in_tiles(
    queries: DataFrame, candidates: DataFrame, count: int, bucket_offers: int
) -> DataFrame:
    """Return each query's top matches per tile (a bucket's query partition x candidate partition)."""

    def count_partitions(rows: DataFrame, side: str, size: int) -> DataFrame:
        return rows.groupBy("bucket").agg(
            *to_columns(f"ceil(count(*) / {size}) AS {side}_parts")
        )

    def assign_tiles(
        rows: DataFrame, key: str, side: str, other_side: str
    ) -> DataFrame:
        return join_group_aggregates(rows, partition_counts, ["bucket"]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({key}), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )

    def score_tile(tile: pa.Table) -> pa.Table:
        return find_nearest_in_tile(tile, count)

    prepare_workers(queries.sparkSession)
    partition_counts = materialize(
        count_partitions(queries, "asker", TILE_SIZE).join(
            count_partitions(candidates, "offer", bucket_offers), "bucket"
        )
    )
    return (
        assign_tiles(queries, "asker", "asker", "offer")
        .unionByName(
            assign_tiles(candidates, "similar_key", "offer", "asker"),
            allowMissingColumns=True,
        )
        .groupBy("bucket", "asker_part", "offer_part")
        .applyInArrow(score_tile, NEIGHBOUR_SCHEMA)
    )


def _scored(pairs: DataFrame) -> DataFrame:
    return (
        pairs.selectExpr("*", "shared / (sizes - shared) AS similarity")
        .filter("similarity >= needed")
        .selectExpr("asker", "similar_key", "similarity")
    )


def _select_top_k(scored: DataFrame, count: int) -> DataFrame:
    """Keep each query's top `count` pairs. `dense_rank` lets tasks prune despite duplicate pairs."""
    rank_expr = "dense_rank() OVER (PARTITION BY asker ORDER BY -similarity, similar_key) position"
    return scored.selectExpr("*", rank_expr).filter(f"position <= {count}").distinct()
