import zlib
from collections import defaultdict
from itertools import pairwise

import pytest

from hiretide.llm import queries
from hiretide.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, get_executed_plan


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in rows:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a[2] <= b[2] for a, b in pairwise(rows))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coord_exprs = [
        f"shiftright(id, {axis * bits}) % {2**bits}" for axis in range(dimensions)
    ]
    path = collect_sorted_rows(
        spark.range(2 ** (dimensions * bits)),
        hilbert_index(coord_exprs, bits),
        *coord_exprs,
    )
    assert [point[0] for point in path] == list(range(len(path)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_filter_on_either_dimension_skips_most_shards(spark):
    df = spark.range(6_000).selectExpr(
        "id AS doc_id", "hash(id) AS x", "md5(string(id)) AS y"
    )
    sharded_df = assign_hilbert_shards(df, ["x", "y"], 64)
    bounds = compute_shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(shard.x.low <= 10**9 <= shard.x.high for shard in bounds) <= 16
    assert sum(shard.y.low <= "5" <= shard.y.high for shard in bounds) <= 16
    assert get_executed_plan(sharded_df).count("Exchange") == 1


def test_skewed_cell_is_split_across_shards_and_partitions(spark):
    sharded_df = assign_hilbert_shards(
        spark.range(4_003).selectExpr("id AS doc_id", "'web' AS x"), ["x"], 7
    )
    assert_balanced_contiguous_shards(sharded_df, 7)
    partition_sizes_df = (
        sharded_df.selectExpr("slot", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 1_000


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (8, "long " * 500_000)]], ids=["empty", "odd"]
)
def test_rows_round_trip_through_shard_files(spark, tmp_path, rows):
    docs = make_corpus(spark, rows, "source")
    conflicting_cols_df = docs.selectExpr("*", "'old' AS shard", "'old' AS slot")
    sharded_df = assign_hilbert_shards(
        conflicting_cols_df, ["source", "length(text)", "rank"], 40
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_contiguous_shards(stored_df, 40)
    assert collect_sorted_rows(
        stored_df.drop("shard", "slot", "curve_index")
    ) == collect_sorted_rows(docs)


def test_sample_documents(spark, sample_dir, sample_docs):
    sharded_df = queries.shard_placement(spark, sample_dir)
    assert_balanced_contiguous_shards(sharded_df, 40)
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in sample_docs]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected


def test_cells_match_global_quantiles(spark):
    df = spark.range(4_000).selectExpr("id AS doc_id", "id * id AS x")
    sharded_df = assign_hilbert_shards(df, ["x"], 4, bits=3)
    assert collect_sorted_rows(sharded_df, "doc_id", "curve_index") == [
        (n, n // 500) for n in range(4_000)
    ]


def test_quantiles_include_nulls_and_duplicate_ids(spark):
    df = spark.range(800).selectExpr(
        "7L AS doc_id", "id", "IF(id < 300, NULL, id) AS x"
    )
    sharded_df = assign_hilbert_shards(df, ["x"], 4, bits=3)
    assert collect_sorted_rows(sharded_df, "id", "curve_index") == [
        (n, max(n // 100, 2)) for n in range(800)
    ]
