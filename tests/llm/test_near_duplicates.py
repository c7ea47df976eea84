import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiretide.llm import private_bits, queries
from hiretide.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from hiretide.llm.parity_sketches import Similarity, build_dense_sketches
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def make_shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_clusters(rows, threshold=Fraction(3, 4), width=5):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        shingles[doc_id] = make_shingles(text, width)
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        if cluster_ids[a] != cluster_ids[b] and len(
            shingles[a] & shingles[b]
        ) >= threshold * len(shingles[a] | shingles[b]):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id]) for doc_id in shingles
    )


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-1000, 10**6), len(texts)), texts))


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.5, 2), (0.9, 1)])
def test_clusters_near_threshold_match_brute_force(spark, rng, threshold, width):
    texts = []
    for num_words in [1, 3, 5, 7, 8, 12, 20, 35, 36, 68, 70, 130, 260, 1030]:
        variants = [generate_text(rng, num_words)]
        for _ in range(14):
            variants.append(
                edited(rng, rng.choice(variants), rng.randint(0, 1 + num_words // 18))
            )
        texts += [*variants, variants[0].upper(), variants[1].replace(" ", "\x0b\n")]
    rows = assign_random_ids(rng, texts)
    expected = brute_force_clusters(rows, Fraction(str(threshold)), width)
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(make_corpus(spark, rows), threshold, width)
        )
        == expected
    )


def test_large_clusters_and_boilerplate_across_tiles_and_shards(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(private_bits, "SHARD_BITS", 2_000)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    words = generate_text(rng, 700).split()
    texts = [edited(rng, original, rng.randint(0, 7)) for _ in range(250)] + [
        original
    ] * 100
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(12, 40))}" for _ in range(100)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 12)]
    rows = assign_random_ids(rng, texts)
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, rows), chunk_shingles=10_000
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows)


def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(spark, rng):
    originals = [generate_text(rng, num_words) for num_words in (9, 66, 130)]
    texts = [
        edited(rng, text, rng.randint(0, 4)) for text in originals for _ in range(50)
    ]
    rows = assign_random_ids(rng, [*texts, generate_text(rng, 40)])
    shingles = {doc_id: frozenset(make_shingles(text)) for doc_id, text in rows}
    min_id_by_set = {
        shingles[doc_id]: doc_id for doc_id in sorted(shingles, reverse=True)
    }
    pairs = [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(min_id_by_set.values()), 2)
    ]
    result = jaccard_join(make_corpus(spark, rows), chunk_shingles=4_000)
    assert collect_sorted_rows(result.members) == [
        (i, len(shingles[i]), min_id_by_set[shingles[i]]) for i in sorted(shingles)
    ]
    assert collect_sorted_rows(result.pairs) == [
        pair for pair in pairs if 4 * pair[2] >= 3 * pair[3]
    ]


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark, rng):
    long_text = generate_text(rng, 60_000)
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
    ]
    texts += [
        long_text,
        f"{long_text} {generate_text(rng, 30_000)}",
        f"{generate_text(rng, 15_000)} {long_text}",
    ]
    groups_df = find_near_duplicate_groups(make_corpus(spark, enumerate(texts)))
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        6,
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 200), st.floats(0, 1), st.integers(0, 2**32))
def test_similar_sets_share_block_key_and_sketches_lower_bound_distance(
    overlap, left_fraction, seed
):
    similarity = Similarity(Fraction(3, 4))
    distance = similarity.max_distance(overlap)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + distance, np.uint64
    )
    num_left_only = int(left_fraction * distance)
    left = hashes[: num_left_only + overlap]
    right = hashes[num_left_only:]
    band = min(len(left), len(right)).bit_length()
    key_sets = []
    for members in (left, right):
        assert band in similarity.bands(len(members))
        keys, num_droppable = similarity.block_keys(members, overlap, band)
        key_sets.append(set(sorted(keys)[num_droppable:]))
    assert key_sets[0] & key_sets[1]
    assert (
        np.bitwise_count(np.bitwise_xor(*build_dense_sketches([left, right]))).sum()
        <= distance
    )


def test_edge_case_rows(spark):
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (9, "same  TEXT"), (9, "Another text"), (2, None)]
    )
    expected = [(-5, 2, -5), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (9, 1, 4)]
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == [
        *expected,
        (2**63 - 1, 1, 2**63 - 1),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 9")
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_sample_documents(spark, sample_dir, sample_docs):
    expected = brute_force_clusters((doc["doc_id"], doc["text"]) for doc in sample_docs)
    assert (
        collect_sorted_rows(queries.near_duplicate_components(spark, sample_dir))
        == expected
    )
