"""SentencePiece text normalization that tracks the source offset of each output byte."""

from dataclasses import dataclass

import numpy as np

from hiretide.llm.arrays import lengths_to_offsets

SPACE = ord(" ")
SPACE_SYMBOL = "▁".encode()


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._has_leaf = units & 0x100 != 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def rewrite(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the rewrite rules using leftmost-longest matching.

        Returns the rewritten bytes and, for each input byte, the number of output bytes it produced
        and whether it is part of a span that became a single space. A replacement is attributed to
        the first byte it replaces.
        """
        lengths, values = self._longest_rules(data)
        sizes = np.ones(len(data), np.int64)
        is_blank = data == SPACE
        applied = []
        consumed = 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= consumed:
                consumed = start + lengths[start]
                value = values[start]
                replacement = self._replacements[
                    value : self._replacements.index(0, value)
                ]
                sizes[start:consumed], is_blank[start:consumed] = 0, replacement == b" "
                sizes[start] = len(replacement)
                applied.append((start, replacement))
        rewritten = np.repeat(data, sizes)
        offsets = lengths_to_offsets(sizes)
        for start, replacement in applied:
            rewritten[offsets[start] : offsets[start + 1]] = list(replacement)
        return rewritten, sizes, is_blank

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match at each position.

        The trie traversal is vectorized over all positions and advances one byte per iteration.
        """
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offset[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            nodes = nodes ^ byte
            is_match = self._label[nodes] == byte
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_terminal = self._has_leaf[nodes]
            nodes = nodes ^ self._offset[nodes]
            lengths[starts[is_terminal]] = depth
            values[starts[is_terminal]] = self._value[nodes[is_terminal]]
            has_more = starts + depth < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return lengths, values


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalization rules. Unlike in pieces, spaces aren't escaped as U+2581."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes and their offsets in `text`, followed by the end offset.

        All bytes of a character or replacement map to the start of its source span.
        """
        data = np.frombuffer(text, np.uint8)
        offsets = np.arange(len(data), dtype=np.int32)
        if not text.isascii():
            offsets[data & 0xC0 == 0x80] = 0
            offsets = np.maximum.accumulate(offsets)
        is_blank = data == SPACE
        prefix_offset = np.int32(0)
        if self.character_map:
            data, sizes, is_blank = self.character_map.rewrite(data)
            offsets = np.repeat(offsets, sizes)
        if self.remove_extra_spaces:
            prefix_offset = np.int32(np.append(is_blank, False).argmin())
            keep_mask = (data != SPACE) | (np.append(SPACE, data)[:-1] != SPACE)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        data, offsets = _symbols_to_spaces(data, offsets)
        offsets = np.append(offsets, np.int32(len(text)))
        if self.remove_extra_spaces:
            size = len(data.tobytes().rstrip(b" "))
            data, offsets = data[:size], offsets[: size + 1]
        if self.add_dummy_prefix and len(data if self.remove_extra_spaces else text):
            data = np.append(np.uint8(SPACE), data)
            offsets = np.append(prefix_offset, offsets)
        return data, offsets


def _symbols_to_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each literal U+2581 with a space, since the model can't distinguish the two."""
    parts = data.tobytes().split(SPACE_SYMBOL)
    if len(parts) == 1:
        return data, offsets
    ends = lengths_to_offsets([len(part) + len(SPACE_SYMBOL) for part in parts[:-1]])[
        1:
    ]
    return np.frombuffer(b" ".join(parts), np.uint8), np.delete(
        offsets, [ends - 2, ends - 1]
    )
