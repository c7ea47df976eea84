import hashlib
import struct
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hiretide.llm import pieces, queries
from hiretide.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from hiretide.llm.word_cache import read_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

FRAGMENTS = [
    *"  \n\t\x01\xa0　▁.1aeﬁ㍿①¨Ａｶﾞ́​\U0001f9ff",
    "the",
    "ing",
    "<s>",
    "<0x41>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


@cache
def variant(rule=None, dummy_prefix=True, remove_spaces=False):
    """Return a PieceEncoder and a reference processor for the sample model with the given normalizer settings."""
    model = read_vocabulary(queries.PIECE_MODEL_FILE)
    if rule:
        model += SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    flags = {pieces.DUMMY_PREFIX: dummy_prefix, pieces.REMOVE_SPACES: remove_spaces}
    for field, value in (flags | {pieces.ESCAPE_SPACES: True}).items():
        model += bytes([pieces.NORMALIZER << 3 | 2, 2, field << 3, value])
    return PieceEncoder(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "rules",
    [(), (None, False, True), ("nmt_nfkc", True, True), ("nmt_nfkc_cf", True, False)],
)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_ids_and_spans_match_sentencepiece(rules, texts):
    encoder, reference = variant(*rules)
    ids, bounds = encoder.encode([text.encode() for text in texts], add_ends=False)
    for text, actual_ids, actual_bounds in zip(
        texts, ids.to_pylist(), bounds.to_pylist()
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual_ids == expected["ids"]
        assert list(pairwise(actual_bounds)) == list(map(tuple, expected["offsets"]))


def test_spans_refer_to_unnormalized_text():
    encoder, reference = variant("nmt_nfkc", True, True)
    text = "  ﬁrst   ＡＢＣ".encode()
    ids, bounds = (
        column[0].as_py() for column in encoder.encode([text], add_ends=True)
    )
    assert reference.id_to_piece(ids) == ["<s>", "▁first", "▁ABC", "</s>"]
    assert [text[a:b].decode() for a, b in pairwise(bounds)] == [
        "",
        "ﬁrst",
        "   ＡＢＣ",
        "",
    ]


def test_edge_case_rows_and_long_text_round_trip(spark, rng):
    (encoder, reference), rows = variant(), [
        *EDGE_CASE_ROWS,
        (8, generate_text(rng, 100_000, "bb")),
    ]
    encoded_df = encode_pieces(make_corpus(spark, rows), encoder)
    decoded_rows = encoded_df.withColumn(
        "text", decode_pieces(spark, F.col("ids"), encoder)
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text = dict(rows)[row.doc_id] or ""
        assert row.ids == reference.encode(text, add_bos=True, add_eos=True)
        assert row.text == text.replace("▁", " ")
        assert row.bounds == sorted(row.bounds) and len(row.bounds) == len(row.ids) + 1
        assert (row.bounds[0], row.bounds[-1]) == (0, len(text.encode()))


def test_empty_table_and_null_ids(spark):
    encoder, _ = variant()
    assert encode_pieces(make_corpus(spark, []), encoder).isEmpty()
    decoded_col = decode_pieces(
        spark, F.expr("IF(id = 0, NULL, CAST(array() AS ARRAY<INT>))"), encoder
    )
    assert collect_sorted_rows(spark.range(2).select(decoded_col)) == [("",), ("",)]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceEncoder(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())


def test_sample_documents(spark, sample_dir, sample_docs):
    (_, reference), expected = variant(), []
    for doc in sample_docs:
        ids = reference.encode(doc["text"], add_bos=True, add_eos=True)
        contents = struct.pack(f"<{len(ids)}I", *ids), reference.decode(ids).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert (
        collect_sorted_rows(
            queries.piece_round_trip(spark, sample_dir).drop("bounds_hash")
        )
        == expected
    )
