"""Compute exact token statistics from a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths,
so the histogram is small. All totals, quantiles and truncation statistics are derived from it.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hiretide.functions.sql import collection_literal, to_columns
from hiretide.llm.byte_pairs import TextEncoder
from hiretide.llm.frames import map_batches, select_texts
from hiretide.sources.scratch import materialize

# Suffix sums are computed per block of lengths. Lengths are INTs, so there are at most 2^19 blocks.
BLOCK_LENGTHS = 1 << 12


def compute_token_lengths(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each row's `doc_id` and `n_tokens`. A null or empty text has zero tokens."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_tokens(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = broadcast_encoder.value.encode(batch["text"])
        yield {"doc_id": batch["doc_id"], "n_tokens": pc.list_value_length(ids)}

    return map_batches(select_texts(docs), "doc_id BIGINT, n_tokens INT", count_tokens)


def compute_length_histogram(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, with the following columns.

    documents: number of documents of exactly this length.
    documents_at_least, tokens_at_least: document and token counts for this length or longer.
    truncated_tokens: corpus token count if every document is truncated to this length.
    total_documents, total_tokens: corpus totals.

    All rows are counted, including duplicates, regardless of id. Null and empty texts have
    length 0. Other columns are ignored, and empty input returns no rows.
    """
    length_counts = materialize(
        compute_token_lengths(docs, encoder)
        .groupBy(*to_columns("bigint(n_tokens) AS n_tokens"))
        .agg(*to_columns("count(*) AS documents"))
        .selectExpr(
            "*",
            "n_tokens * documents AS tokens",
            f"n_tokens DIV {BLOCK_LENGTHS} AS block",
        )
    )
    block_totals = length_counts.groupBy("block").sum("documents", "tokens").collect()
    block_offsets, num_docs, num_tokens = {}, 0, 0
    for block, block_docs, block_tokens in sorted(block_totals, reverse=True):
        block_offsets[block] = {"documents": num_docs, "tokens": num_tokens}
        num_docs = num_docs + block_docs
        num_tokens = num_tokens + block_tokens

    offset_map = collection_literal(
        block_offsets, "MAP<STRING, STRUCT<documents BIGINT, tokens BIGINT>>"
    )
    suffix_sums = [
        f"{offset_map}[string(block)].{name}"
        f" + sum({name}) OVER (PARTITION BY block ORDER BY n_tokens DESC) AS {name}_at_least"
        for name in ("documents", "tokens")
    ]
    return length_counts.selectExpr("n_tokens", "documents", *suffix_sums).selectExpr(
        "*",
        f"{num_tokens}L - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        f"{num_docs}L AS total_documents",
        f"{num_tokens}L AS total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the nearest-rank document length `n_tokens` for each quantile (`share`) in (0, 1]."""
    if not all(0 < q <= 1 for q in quantiles):
        raise ValueError("a share lies above 0 and is at most 1")
    ratios = [(q, Fraction(q).limit_denominator(1_000_000)) for q in quantiles]
    targets = [
        {"share": q, "part": r.numerator, "whole": r.denominator} for q, r in ratios
    ]
    targets = collection_literal(
        targets, "ARRAY<STRUCT<share DOUBLE, part BIGINT, whole BIGINT>>"
    )
    rank = "(total_documents * part + whole - 1) DIV whole"
    return (
        histogram.selectExpr("*", f"inline({targets})")
        .filter(
            f"{rank} - (total_documents - documents_at_least) BETWEEN 1 AND documents"
        )
        .select("share", "n_tokens")
    )


def build_truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_cut` and `tokens_kept` for each `context_limit`.

    Suffix sums decrease with length, so `max` selects those of the shortest length above the limit.
    """
    limit_expr = (
        f"explode({collection_literal(list(limits), 'ARRAY<BIGINT>')}) AS context_limit"
    )
    over_limit_df = (
        histogram.selectExpr("*", limit_expr)
        .groupBy("context_limit", "total_tokens")
        .agg(
            *to_columns(
                "max(IF(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut",
                "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens",
            )
        )
    )
    return over_limit_df.selectExpr(
        "context_limit",
        "documents_cut",
        "their_tokens - context_limit * documents_cut AS tokens_cut",
        "total_tokens - tokens_cut AS tokens_kept",
    )
