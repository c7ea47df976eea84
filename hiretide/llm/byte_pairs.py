"""Encode text with a `tokenizers` definition, producing the same token ids as that library."""

import json
import os
import re
import string
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hiretide.llm.arrays import flatten_bytes
from hiretide.llm.word_cache import WordCache


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


IS_SPACE = _byte_mask(" \t\n\r")
IS_PUNCTUATION = _byte_mask(string.punctuation)
IS_ALPHANUMERIC = _byte_mask(string.ascii_letters + string.digits)
# Latin and Cyrillic letters after an optional space, which the byte-level pattern never splits.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
# Byte-level vocabularies map printable bytes as in Latin-1, and the rest to U+0100 onwards.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + NON_PRINTABLE_BYTES.index(b) if b in NON_PRINTABLE_BYTES else b
    for b in range(256)
]


class TextEncoder:
    """A tokenizer that can be broadcast. It never adds special tokens, truncates or pads."""

    def __init__(self, definition: bytes):
        # A task has one core, so the library's thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition) | {"truncation": None, "padding": None}
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._splits_words = _splits_words(config)
        self._is_boundary = _build_boundary_table(
            [token["content"] for token in config["added_tokens"]]
        )
        self._cache = WordCache(partial(_encode_words, self._tokenizer))
        self.highest_id = max(self._tokenizer.get_vocab().values())

    def __reduce__(self):
        """Pickle only the definition. Each worker builds its own tokenizer and cache."""
        return TextEncoder, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._splits_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        data, offsets = flatten_bytes(texts)
        boundaries = self._is_boundary[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # No two-byte character from U+00C0 on is whitespace, so a space after one starts a word.
        boundaries[1:] |= (data[:-2] >= 0xC3) & (data[2:] == ord(" "))
        return self._cache.encode(data, offsets, boundaries)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """Encode each word. Plain words go directly to the tokenizer's model, which is 3x as fast."""
    tokenize = tokenizer.model.tokenize
    return [
        (
            [
                token.id
                for token in tokenize(
                    word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
                )
            ]
            if PLAIN_WORD.fullmatch(word)
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word in words
    ]


def _build_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pattern always splits."""
    is_boundary = np.outer(IS_ALPHANUMERIC, IS_SPACE | IS_PUNCTUATION) | np.outer(
        IS_PUNCTUATION, IS_SPACE
    )
    for token in map(str.encode, added_tokens):
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()


def _splits_words(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer that encodes each word independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    context_options = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token[option] for token in added_tokens for option in context_options
        )
        and not any(
            PLAIN_WORD.fullmatch(f"{token['content']}a") for token in added_tokens
        )
    )
