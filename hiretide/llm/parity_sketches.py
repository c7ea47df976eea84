"""Shingle sets and their parity sketches, computed locally within a task.

Each shingle flips the bit indexed by its hash. Shared shingles cancel when two sketches are XORed,
so their Hamming distance is at most the size of the sets' symmetric difference. The bound still
holds when the 2^64-bit sketch is folded, either into a few 64-bit words for a fast Hamming
distance, or into blocks that each hold the XOR of their hashes, for use as join keys.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hiretide.llm.arrays import hash_columns, hash_windows, lengths_to_offsets

# Multiplier on the number of blocks per band that the pigeonhole principle requires. The surplus
# lets a set skip its empty and most frequent blocks.
EXTRA_BLOCKS = 2


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles of `shingle_size` words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()[is_word]]
    shingle_hashes = hash_windows(hashes, shingle_size)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < shingle_size:
            sets.append(hash_windows(hashes[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return sets


def build_dense_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's sketch as a row of uint64 words, folded to about four bits per shingle."""
    num_bits = 64 * math.ceil(sum(map(len, sets)) / len(sets) / 16)
    flip_counts = (
        np.bincount((hashes % num_bits).astype(np.int64), minlength=num_bits)
        for hashes in sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold and the bounds derived from it."""

    threshold: Fraction

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("a threshold lies above 0 and is at most 1")
        return cls(Fraction(threshold).limit_denominator(1_000_000))

    def holds(self, intersection, union):
        """Return whether the given intersection and union sizes meet the threshold."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def max_distance(self, overlap: int) -> int:
        """Return the maximum symmetric difference of matching sets with at most this overlap."""
        return (
            overlap * self.threshold.denominator // self.threshold.numerator - overlap
        )

    def bands(self, size: int) -> range:
        """Return the size bands in which a set of this size can match.

        A band covers all sizes with the same bit length. Two sets join in the smaller set's band.
        """
        return range(
            math.ceil(size * self.threshold).bit_length(), size.bit_length() + 1
        )

    def block_keys(
        self, hashes: np.ndarray, max_overlap: int, band: int
    ) -> tuple[np.ndarray, int]:
        """Return a set's join keys for a band, and how many of them can safely be dropped.

        If at most d blocks differ between matching sets, any d + 1 blocks include an equal one.
        Empty blocks are not selective, so they are used only if there are too few non-empty ones.
        """
        max_size = (1 << band) - 1
        blocks = np.zeros(EXTRA_BLOCKS * (self.max_distance(max_size) + 4), np.uint64)
        np.bitwise_xor.at(blocks, (hashes % len(blocks)).astype(np.int64), hashes)
        num_required = self.max_distance(min(max_overlap, max_size)) + 1
        indices = np.flatnonzero(blocks)
        num_spare = len(indices) - num_required
        if num_spare < 0:
            indices, num_spare = np.arange(len(blocks)), 0
        block_ids = (indices * 64 + band).astype(np.uint64)
        return (
            hash_columns([block_ids, blocks[indices]], len(indices)).view(np.int64),
            num_spare,
        )
