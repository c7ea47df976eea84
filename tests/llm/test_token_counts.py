import json
import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiretide.llm import queries, word_cache
from hiretide.llm.byte_pairs import TextEncoder
from hiretide.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    build_truncation_report,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,!<|a1é٣中\U0001f600",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_one_and_two_byte_characters_match_reference_tokenizer(encoder, library_ids):
    texts = [f"a{chr(code_point)}e {chr(code_point)} s" for code_point in range(0x800)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_encoding(rng, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 20)
    encoder = queries.load_byte_pair_encoder()
    for text in [generate_text(rng, 50) for _ in range(5)]:
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    tokenizer_json = word_cache.read_vocabulary("word_bpe_49k.json")
    text = "Don't  split THIS, please"
    assert json.loads(tokenizer_json)["normalizer"]
    expected = (
        Tokenizer.from_buffer(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TextEncoder(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_histogram_quantiles_and_truncation_match_brute_force(
    spark, rng, encoder, library_ids
):
    word_counts = [*rng.choices(range(12), k=80), 3_000, 9_000, 100_000]
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(rng, n)) for i, n in enumerate(word_counts)),
    ]
    lengths = sorted(len(library_ids(text)) for _, text in rows)
    histogram_df = compute_length_histogram(make_corpus(spark, rows), encoder)

    def count_retained_tokens(limit):
        return sum(min(n, limit) for n in lengths)

    tails = {n: [m for m in lengths if m >= n] for n in lengths}
    assert collect_sorted_rows(histogram_df) == [
        (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            count_retained_tokens(n),
            len(lengths),
            sum(lengths),
        )
        for n, tail in tails.items()
    ]
    quantiles = [0.01, 0.5, 0.99, 1.0]
    limits = [0, 7, 2048, lengths[-1], 10**10]
    expected = [
        (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
        for quantile in quantiles
    ]
    assert (
        collect_sorted_rows(compute_length_quantiles(histogram_df, quantiles))
        == expected
    )
    assert collect_sorted_rows(build_truncation_report(histogram_df, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - count_retained_tokens(limit),
            count_retained_tokens(limit),
        )
        for limit in limits
    ]


def test_empty_table(spark, encoder):
    assert compute_length_histogram(make_corpus(spark, []), encoder).isEmpty()


def test_sample_documents(spark, sample_dir, sample_docs, library_ids):
    lengths = [len(library_ids(doc["text"])) for doc in sample_docs]
    expected = [(n, lengths.count(n)) for n in sorted(set(lengths))]
    histogram_df = queries.token_length_histogram(spark, sample_dir)
    assert collect_sorted_rows(histogram_df, "n_tokens", "documents") == expected
