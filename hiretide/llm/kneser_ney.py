"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from hiretide.llm.arrays import hash_columns, hash_windows, lengths_to_offsets

SPACE = ord(" ")
# Roughly the number of letters in Unicode. Unseen letters back off to a uniform distribution.
ALPHABET_SIZE = 1 << 17
# Costs are summed as fixed-point integers, so a score doesn't depend on its position in a batch.
UNITS_PER_BIT = 1 << 16
GRAMS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SortedLookupTable:
    """A lookup table that uses binary search over sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting at 1."""

    levels: list[tuple[SortedLookupTable, SortedLookupTable]]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model from n-gram counts. Each row of `ngrams` holds the symbols of one n-gram."""
        levels = []
        while ngrams.shape[1]:
            keys, first_indices, ngram_ids = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            context_keys, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = SortedLookupTable(
                keys, np.float32((counts - discount) / totals[context_ids])
            )
            backoff_weights = SortedLookupTable(
                context_keys, np.float32(discount * np.bincount(context_ids) / totals)
            )
            levels.insert(0, (discounted_probs, backoff_weights))
            # Lower orders use continuation counts: one for each distinct preceding symbol.
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(levels)

    def probabilities(self, keys: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return P(last symbol | context) for n-grams hashed by `hash_suffixes`."""
        probs = np.float64(1 / ALPHABET_SIZE)
        for (discounted_probs, backoff_weights), (ngram_keys, context_keys) in zip(
            self.levels, keys
        ):
            probs = (
                discounted_probs.get(ngram_keys, 0)
                + backoff_weights.get(context_keys, 1) * probs
            )
        return probs

    def guessing_bits(self) -> float:
        """Return the bits per symbol of a uniform distribution over the observed alphabet."""
        return float(np.log2(len(self.levels[0][0].keys)))


def hash_suffixes(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-gram suffixes and their contexts for each order, starting at 1."""
    return [
        (_hash_ngrams(ngrams[:, -n:]), _hash_ngrams(ngrams[:, -n:-1]))
        for n in range(1, ngrams.shape[1] + 1)
    ]


def text_to_symbols(text: str, order: int) -> np.ndarray:
    """Convert text to code points of lowercase letters and marks, with a space after each word.

    The result is left-padded with `order - 1` spaces. Digits and punctuation say little about the
    language, so they are treated as spaces.
    """
    padding = np.full(order - 1, SPACE, np.uint32)
    if not any(map(str.isalpha, text)):
        return padding
    symbols = _build_symbol_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    in_word = symbols != SPACE
    return np.concatenate([padding, symbols[1:][in_word[1:] | in_word[:-1]]])


def count_ngrams(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their partial counts per chunk. The caller must sum them across chunks."""
    symbols = np.concatenate([text_to_symbols(text, order) for text in texts])
    for _, ngrams, codes in _iter_distinct_ngrams(symbols, order):
        is_valid = ~_crosses_text_boundary(ngrams)
        yield ngrams[is_valid], np.bincount(codes)[is_valid]


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model matrix of bits per symbol, and the number of symbols in each text."""
    sequences = [text_to_symbols(text, order) for text in texts]
    offsets = lengths_to_offsets(list(map(len, sequences)))
    total_costs = np.zeros((len(texts), len(models)), np.int64)
    for start, ngrams, codes in _iter_distinct_ngrams(np.concatenate(sequences), order):
        keys = hash_suffixes(ngrams)
        is_valid = ~_crosses_text_boundary(ngrams)
        chunk_offsets = np.clip(offsets - start, 0, len(codes))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        for model_index, model in enumerate(models):
            costs = (
                np.int64(-np.log2(model.probabilities(keys)) * UNITS_PER_BIT) * is_valid
            )
            total_costs[text_indices, model_index] += np.add.reduceat(
                costs.take(codes), chunk_offsets[text_indices]
            )
    lengths = np.diff(offsets) - (order - 1)
    return total_costs / UNITS_PER_BIT / np.maximum(lengths, 1)[:, None], lengths


def _iter_distinct_ngrams(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (start offset, distinct n-grams, n-gram index per position) for bounded-size chunks."""
    for start in range(0, len(symbols) - order + 1, GRAMS_PER_STEP):
        chunk = symbols[start : start + GRAMS_PER_STEP + order - 1]
        codes, unique_hashes = pd.factorize(
            hash_windows(chunk, order), size_hint=1 << 16
        )
        positions = np.empty(len(unique_hashes), np.int64)
        positions[codes] = np.arange(len(codes))
        yield start, sliding_window_view(chunk, order)[positions], codes


def _crosses_text_boundary(ngrams: np.ndarray) -> np.ndarray:
    """Flag n-grams that end in the next text's padding. Only these end in two spaces."""
    return (ngrams[:, -1] == SPACE) & (ngrams[:, -2] == SPACE)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams.T, len(ngrams))


@cache
def _build_symbol_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    symbols = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, symbols), np.uint32)
