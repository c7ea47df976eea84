"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Texts are normalized here to record each byte's source offset, so the library only has to segment
the distinct normalized words. The cumulative piece widths give offsets in the normalized text,
and the recorded alignment maps those offsets back to the source.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hiretide.llm.arrays import flatten_lists, list_column, lengths_to_offsets
from hiretide.llm.frames import map_batches, select_texts
from hiretide.llm.piece_normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from hiretide.llm.word_cache import WordCache
from hiretide.sources.workers import prepare_workers

# Protobuf field numbers in a model file, one line each for ModelProto, SentencePiece, TrainerSpec
# and NormalizerSpec. The last line holds the piece type enum values.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX, BYTE_FALLBACK = 24, 35
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, USER_DEFINED, UNUSED, BYTE = 1, 4, 5, 6

# Appending this to a serialized model clears its character map and disables the dummy prefix and
# extra whitespace removal.
NO_NORMALIZATION = bytes(
    [
        NORMALIZER << 3 | 2,
        6,
        CHARACTER_MAP << 3 | 2,
        0,
        DUMMY_PREFIX << 3,
        0,
        REMOVE_SPACES << 3,
        0,
    ]
)

ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>, bounds ARRAY<INT>"


class PieceEncoder:
    """A SentencePiece model that can be broadcast. It must have byte fallback."""

    def __init__(self, model: bytes):
        fields = list(iter_protobuf_fields(model))
        pieces = [
            dict(iter_protobuf_fields(value))
            for number, value in fields
            if number == PIECE
        ]
        trainer_spec, normalizer_spec = (
            _merged(fields, number) for number in (TRAINER, NORMALIZER)
        )
        piece_types = [piece.get(PIECE_TYPE, NORMAL) for piece in pieces]
        charsmap = normalizer_spec.get(CHARACTER_MAP)
        if not trainer_spec.get(BYTE_FALLBACK):
            raise ValueError("the model has no byte fallback")
        if trainer_spec.get(SPACE_AS_SUFFIX) or not normalizer_spec.get(
            ESCAPE_SPACES, 1
        ):
            raise ValueError(
                "the model must mark a space at the start of the next piece"
            )
        if charsmap and USER_DEFINED in piece_types:
            raise ValueError(
                "user-defined pieces can't be combined with a character map"
            )

        self._model = model
        self._processor = SentencePieceProcessor(model_proto=model)
        segmenter = SentencePieceProcessor(model_proto=model + NO_NORMALIZATION)
        self._cache = WordCache(partial(segmenter.encode, num_threads=1))
        self._normalizer = Normalizer(
            CharacterMap(charsmap) if charsmap else None,
            add_dummy_prefix=bool(normalizer_spec.get(DUMMY_PREFIX, 1)),
            remove_extra_spaces=bool(normalizer_spec.get(REMOVE_SPACES, 1)),
        )
        self._widths = np.equal(piece_types, BYTE).astype(np.int32)
        # Text can be split between two characters if no piece contains the adjacent byte pair.
        self._is_boundary = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        for piece_id in np.flatnonzero(
            np.isin(piece_types, [NORMAL, USER_DEFINED, UNUSED])
        ):
            text = pieces[piece_id][PIECE_TEXT].replace(SPACE_SYMBOL, b" ")
            self._widths[piece_id] = len(text)
            self._is_boundary[[a << 8 | b for a, b in pairwise(text)]] = False

    def __reduce__(self):
        """Pickle only the model bytes. Each worker rebuilds its own lookup tables and cache."""
        return PieceEncoder, (self._model,)

    def encode(
        self, texts: list[bytes], add_ends: bool
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the byte offsets of its piece boundaries."""
        normalized, alignments = zip(*map(self._normalizer.normalize, texts))
        data = np.concatenate(normalized)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = self._is_boundary[data[:-1].astype(np.uint16) << 8 | data[1:]]
        flat_ids, offsets = flatten_lists(
            self._cache.encode(data, text_offsets, is_boundary)
        )
        bos, eos = (
            np.int32([special_id] if add_ends and special_id >= 0 else [])
            for special_id in (self._processor.bos_id(), self._processor.eos_id())
        )
        ids = [np.concatenate([bos, flat_ids[a:b], eos]) for a, b in pairwise(offsets)]
        bounds = [
            alignment[lengths_to_offsets(self._widths[row])]
            for row, alignment in zip(ids, alignments)
        ]
        return _to_list_array(ids), _to_list_array(bounds)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        values, offsets = flatten_lists(ids)
        return [
            self._processor.decode(values[a:b].tolist()) or ""
            for a, b in pairwise(offsets)
        ]


def encode_pieces(
    docs: DataFrame, encoder: PieceEncoder, add_ends: bool = True
) -> DataFrame:
    """Tokenize each row, returning its `doc_id`, SentencePiece `ids` and their `bounds`.

    Piece i covers UTF-8 bytes bounds[i]:bounds[i + 1] of the original text. The span is empty for
    BOS and EOS, and for all but the last piece of a character that is split into several pieces.

    Null or empty text yields only BOS and EOS. Rows are encoded independently: null and duplicate
    document ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        ids, bounds = broadcast_encoder.value.encode(texts, add_ends)
        yield {"doc_id": batch["doc_id"], "ids": ids, "bounds": bounds}

    return map_batches(select_texts(docs), ENCODED_SCHEMA, encode_batch)


def decode_pieces(spark: SparkSession, ids: Column, encoder: PieceEncoder) -> Column:
    """Decode a column of token id arrays to text. Null or empty arrays yield an empty string."""
    broadcast_encoder = prepare_workers(spark).sparkContext.broadcast(encoder)

    @F.arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(broadcast_encoder.value.decode(id_lists), pa.string())

    return decode(ids)


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Only varints are decoded."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def _merged(fields: list[tuple[int, bytes]], field_number: int) -> dict:
    return dict(
        iter_protobuf_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return list_column(np.concatenate(rows), lengths_to_offsets(list(map(len, rows))))
