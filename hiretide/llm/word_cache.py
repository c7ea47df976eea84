"""Cache token ids so the tokenizer runs once per distinct word instead of once per occurrence."""

import os
from array import array
from collections.abc import Callable
from itertools import batched, islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from hiretide.errors import MissingInputError
from hiretide.llm.arrays import binary_column, flatten_bytes, list_column

# Limits the cache to about 100 MB of words and token ids per Python worker.
MAX_WORDS = 650_000


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file by absolute path, or by name from `folder` or $TOKENIZER_DIR."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"there is no tokenizer at {path}; is TOKENIZER_DIR set?"
        )
    return path.read_bytes()


class WordCache:
    """Encodes texts split at boundaries no token can span, caching the token ids of each word."""

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return token ids per text in a UTF-8 buffer. `split_mask[i]` marks a split after byte i."""
        is_start = np.concatenate([[True], split_mask, [True]])[: len(data) + 1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = binary_column(data, starts).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self._look_up(distinct_words).take(words.indices)
        return list_column(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        )

    def _look_up(self, words: list[bytes]) -> pa.ListArray:
        if len(self._known) > MAX_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be inserted early.
            self._known = dict(islice(self._known.items(), MAX_WORDS // 2))
        packed_ids = list(map(self._known.get, words))
        for misses in batched(
            [i for i, ids in enumerate(packed_ids) if ids is None], 500
        ):
            for i, ids in zip(
                misses, self._encode_words([words[i].decode() for i in misses])
            ):
                packed_ids[i] = self._known[words[i]] = array("i", ids).tobytes()
        data, offsets = flatten_bytes(pa.array(packed_ids, pa.large_binary()))
        return list_column(data.view(np.int32), offsets // 4)
