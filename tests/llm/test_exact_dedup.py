import hashlib
from collections import Counter, defaultdict

import pytest

from hiretide.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from hiretide.llm.ranges import compute_approx_ranges
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def brute_force_dedup(rows, choose):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(content).hexdigest()
        keep_index = ids.index(keep_id)
        for i, doc_id in enumerate(ids):
            expected[doc_id, keep_id, len(ids), i == keep_index, digest] += 1
    return expected


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_spanning_ranges_and_edge_cases_match_brute_force(
    spark, rng, keep, choose
):
    prefix = generate_text(rng, 30)
    texts = (
        [prefix] * 600 + [f"{prefix} end"] * 300 + [None] * 500 + ["É", "é", "K", "K"]
    )
    texts += [f"{prefix} {generate_text(rng, 1)}" for _ in range(500)] + [
        f"{prefix} END",
        "Éa",
        "ÉA",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, 10), *EDGE_CASE_ROWS, (None, prefix), (-(2**63), prefix)]
    assert Counter(
        collect_sorted_rows(mark_exact_duplicates(make_corpus(spark, rows), keep))
    ) == brute_force_dedup(rows, choose)


def test_long_texts_are_compared_in_full(spark):
    long_prefix = "ä" * 1_000_000
    rows = [(1, long_prefix + "a"), (2, long_prefix + "b"), (3, long_prefix + "A")]
    assert Counter(
        collect_sorted_rows(mark_exact_duplicates(make_corpus(spark, rows)))
    ) == brute_force_dedup(rows, min)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 4)]
    deduped_df = drop_exact_duplicates(make_corpus(spark, EDGE_CASE_ROWS))
    assert deduped_df.columns == make_corpus(spark, []).columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        make_corpus(spark, expected)
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).isEmpty()


def test_range_boundaries_split_hot_key(spark):
    df = spark.range(9_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'hot', string(id)) AS v"
    )
    ranges = compute_approx_ranges(df, "struct(v, doc_id)", "1", count=12)
    sizes = ranges.partition(df).groupBy("range_number").count().collect()
    assert len(sizes) == 12 and max(count for _, count in sizes) < 1_500


@pytest.mark.parametrize("doc_id", ["bigint(NULL)", "IF(id % 2 = 0, 7, id)"])
def test_ranges_are_balanced_with_null_or_duplicate_ids(spark, doc_id):
    df = spark.range(9_000).selectExpr(f"{doc_id} AS doc_id", "string(id) AS v")
    ranges = compute_approx_ranges(df, "struct(v, doc_id)", "1", count=12)
    sizes = ranges.partition(df).groupBy("range_number").count().collect()
    assert len(sizes) == 12 and max(count for _, count in sizes) < 1_500
