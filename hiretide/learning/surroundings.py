"""Vectorized Arrow UDFs that turn the context words around a mention into hashed features.

A mention is represented by `words`, the Spark `hash` of each word in its text, and `position`, the
index of the mention's first word. Empty words count towards the position but produce no terms.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Features come from context windows of several sizes. Narrow windows capture the wording of the
# mention's sentence, and wide ones capture its section heading.
_UNBOUNDED = np.iinfo(np.int32).max
_CONTEXT_WINDOWS = (
    (-3, 0),
    (-10, 0),
    (-30, 0),
    (-_UNBOUNDED, 0),
    (0, 4),
    (0, _UNBOUNDED),
)
# The seed used by Spark's `hash` and `HashingTF`, and the value of `hash('')`.
_SEED = np.uint32(42)
_EMPTY_WORD_HASH = 142593372


def terms(words_column: str, position_column: str) -> Column:
    """Return `hash(window_index, word)` for each word in each context window of a mention."""

    @F.arrow_udf("ARRAY<INT>")
    def terms_udf(words: pa.Array, positions: pa.Array) -> pa.Array:
        row_ids, term_hashes = _extract_context_terms(words, positions)
        offsets = np.append(
            0, np.bincount(row_ids, minlength=len(words)).cumsum()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, term_hashes[row_ids.argsort(kind="stable")].view(np.int32)
        )

    return terms_udf(words_column, position_column)


def probability(
    words_column: str, position_column: str, model: LogisticRegressionModel
) -> Column:
    """Score the binary `HashingTF` of `terms` with `model`, without building feature vectors."""
    weights = model.coefficients.toArray()
    intercept = model.intercept

    @F.arrow_udf("DOUBLE")
    def probability_udf(words: pa.Array, positions: pa.Array) -> pa.Array:
        row_ids, term_hashes = _extract_context_terms(words, positions)
        feature_ids = _murmur3_hash(term_hashes, _SEED).view(np.int32) % len(weights)
        packed_keys = np.sort(row_ids.astype(np.int64) << 32 | feature_ids)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        margins = (
            np.bincount(
                packed_keys >> 32, weights[packed_keys & 0xFFFFFFFF], len(words)
            )
            + intercept
        )
        return pa.array(1 - 1 / (1 + np.exp(margins)))

    return probability_udf(words_column, position_column)


def _extract_context_terms(
    words: pa.Array, positions: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and term hashes for all context terms in a batch."""
    lengths = words.value_lengths().to_numpy()
    hashes = words.flatten().to_numpy().view(np.uint32)
    is_word = hashes != _EMPTY_WORD_HASH
    word_indices = np.flatnonzero(is_word)
    row_ends = lengths.cumsum()
    mention_indices = word_indices.searchsorted(
        row_ends - lengths + np.minimum(positions.to_numpy(), lengths)
    )
    lengths, hashes = (
        np.diff(word_indices.searchsorted(row_ends), prepend=0),
        hashes[is_word],
    )
    row_ids = np.arange(len(words), dtype=np.int32).repeat(lengths)
    distances = np.arange(len(row_ids), dtype=np.int32) - mention_indices.astype(
        np.int32
    ).repeat(lengths)
    window_masks = [
        (start <= distances) & (distances < end) for start, end in _CONTEXT_WINDOWS
    ]
    seeds = _murmur3_hash(np.arange(len(_CONTEXT_WINDOWS), dtype=np.uint32), _SEED)
    return (
        np.concatenate([row_ids[mask] for mask in window_masks]),
        np.concatenate(
            [
                _murmur3_hash(hashes[mask], seed)
                for mask, seed in zip(window_masks, seeds)
            ]
        ),
    )


def _murmur3_hash(values: np.ndarray, seed: np.uint32) -> np.ndarray:
    """Compute the MurmurHash3 of 32-bit values. Saved models depend on this exact hash."""
    mixed = values * np.uint32(0xCC9E2D51)
    mixed = (mixed << 15 | mixed >> 17) * np.uint32(0x1B873593) ^ seed
    mixed = (
        (mixed << 13 | mixed >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    ) ^ np.uint32(4)
    mixed = (mixed ^ mixed >> 16) * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ mixed >> 13) * np.uint32(0xC2B2AE35)
    return mixed ^ mixed >> 16
