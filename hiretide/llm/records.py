"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory with the layout below. All numbers are little-endian; sizes are in bytes.

part-NNNNN.rec   records: length (8), length checksum (4), payload, payload checksum (4)
part-NNNNN.idx   per record: byte offset (8) and token offset (8) within the file
manifest/        Parquet, one row per file. Written last, it marks the dataset as complete.

A payload contains the doc_id (8), a non-null flag (1), the token id width (1), and the token ids.
Checksums are masked CRC-32 values (rotated, then offset by a constant), because a plain CRC is
weak over data that contains embedded CRCs.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretide.errors import HiretideError, MissingInputError
from hiretide.llm.arrays import (
    binary_column,
    flatten_lists,
    list_column,
    lengths_to_offsets,
)
from hiretide.llm.byte_pairs import TextEncoder
from hiretide.llm.frames import map_batches, select_texts
from hiretide.llm.ranges import compute_approx_ranges
from hiretide.sources.files import Location
from hiretide.sources.small import create_small_df
from hiretide.sources.workers import resolve_file_system, prepare_workers, replacing

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
PAYLOAD_HEADER = struct.Struct("<q?B")
INDEX_ENTRY = struct.Struct("<qq")
MASK_DELTA = 0xA282EAD8

MANIFEST_SCHEMA = "name STRING, records BIGINT, tokens BIGINT, start BIGINT"
IDS_PER_BATCH = 1 << 20


class DamagedRecordError(HiretideError):
    """Raised when a record file is truncated, fails a checksum, or does not match its index."""


def write_records(
    docs: DataFrame, path: str, encoder: TextEncoder, end_id: int
) -> None:
    """Tokenize each row, append `end_id`, and write records in `doc_id` order to a new directory.

    Each task streams one `doc_id` range to its own files. Range boundaries are computed up front,
    so task retries are idempotent.

    A null or empty text is encoded as just `end_id`. Null ids sort first. Every row produces a
    record, and rows with duplicate ids are ordered by text. Other columns are ignored. Empty input
    produces a dataset with no records.
    """
    spark = prepare_workers(docs.sparkSession)
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    folder = target.absolute()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_width = 2 if max(encoder.highest_id, end_id) < 1 << 16 else 4

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[bytes]:
        ids, offsets = flatten_lists(broadcast_encoder.value.encode(batch["text"]))
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield _serialize(doc_id, np.append(ids[start:stop], end_id), id_width)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            name = f"part-{first_batch['range_number'][0].as_py():05}"
            payloads = chain.from_iterable(
                map(serialize_batch, chain([first_batch], batches))
            )
            num_records, num_tokens = _write_file(
                f"{folder}/{name}", payloads, id_width
            )
            yield pa.record_batch(
                {"name": [name], "records": [num_records], "tokens": [num_tokens]}
            )

    texts = select_texts(docs)
    ranges = compute_approx_ranges(texts, "struct(doc_id)", "octet_length(text) + 64")
    sorted_df = ranges.partition(texts).sortWithinPartitions("doc_id", "text")
    stats_df = sorted_df.mapInArrow(
        write_partition, "name STRING, records BIGINT, tokens BIGINT"
    )
    files = sorted(stats_df.collect())
    token_offsets = lengths_to_offsets([file.tokens for file in files]).tolist()
    manifest = [
        file.asDict() | {"start": start} for file, start in zip(files, token_offsets)
    ]
    create_small_df(spark, manifest, MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's `doc_id`, token `ids` and global token offset `start`.

    Each task reads one file. With `shuffle_seed`, files are randomly assigned to tasks, and each
    task uses the index to read its records in random order. All checksums are verified.

    `ids` is an array or, if `packed`, a binary column of little-endian unsigned 32-bit integers.
    """
    if not Location(spark, f"{path}/manifest/_SUCCESS").exists():
        raise MissingInputError(f"there is no finished dataset at {path}")
    folder = Location(spark, path).absolute()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def read_files(batch: pa.RecordBatch) -> Iterator[dict]:
        for entry in batch.to_pylist():
            yield from _read_file(folder, entry, shuffle_seed, packed)

    partition_key = (
        "name" if shuffle_seed is None else F.xxhash64("name", F.lit(shuffle_seed))
    )
    files = manifest.repartitionByRange(max(manifest.count(), 1), partition_key)
    schema = f"doc_id BIGINT, start BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return map_batches(files, schema, read_files)


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = LENGTH.pack(len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and both checksums, and return its payload."""
    payload = record[LENGTH.size + CHECKSUM.size : -CHECKSUM.size]
    if encode_record(payload) != record:
        raise DamagedRecordError("a record has a wrong length or checksum")
    return payload


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def _write_file(
    location: str, payloads: Iterable[bytes], id_width: int
) -> tuple[int, int]:
    fs, stem = resolve_file_system(location)
    num_records = offset = num_tokens = 0
    with replacing(fs, f"{stem}.idx") as index_file, replacing(
        fs, f"{stem}.rec"
    ) as record_file:
        for payload in payloads:
            index_file.write(INDEX_ENTRY.pack(offset, num_tokens))
            offset += record_file.write(encode_record(payload))
            num_tokens += (len(payload) - PAYLOAD_HEADER.size) // id_width
            num_records += 1
    return num_records, num_tokens


def _read_file(
    folder: str, entry: dict, shuffle_seed: int | None, packed: bool
) -> Iterator[dict]:
    fs, stem = resolve_file_system(f"{folder}/{entry['name']}")
    with fs.open_input_file(f"{stem}.idx") as stream:
        index = stream.read()
    if len(index) != INDEX_ENTRY.size * entry["records"]:
        raise DamagedRecordError(f"{stem}.idx disagrees with the manifest")
    byte_offsets, token_offsets = np.frombuffer(index, "<i8").reshape(-1, 2).T
    lengths = np.diff(token_offsets, append=entry["tokens"])
    read_order = np.arange(entry["records"])
    if shuffle_seed is not None:
        np.random.default_rng([shuffle_seed, entry["start"]]).shuffle(read_order)
    batch_ends = (
        np.flatnonzero(np.diff(np.cumsum(lengths[read_order]) // IDS_PER_BATCH)) + 1
    )

    with fs.open_input_file(f"{stem}.rec") as stream:
        sizes = np.diff(byte_offsets, append=stream.size())
        if byte_offsets[0] != 0 or sizes.min() <= 0:
            raise DamagedRecordError(f"{stem}.rec is shorter than its index")
        for indices in np.split(read_order, batch_ends):
            payloads = (
                decode_record(stream.read_at(sizes[i], byte_offsets[i]))
                for i in indices
            )
            doc_ids, sequences = zip(*map(_deserialize, payloads))
            if list(map(len, sequences)) != lengths[indices].tolist():
                raise DamagedRecordError(f"{stem}.rec disagrees with its index")
            ids = np.concatenate(sequences).astype("<i4")
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + token_offsets[indices],
                "ids": (binary_column if packed else list_column)(
                    ids, lengths_to_offsets(lengths[indices])
                ),
            }


def _serialize(doc_id: int | None, ids: np.ndarray, id_width: int) -> bytes:
    header = PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, id_width)
    return header + ids.astype(f"<u{id_width}").tobytes()


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, id_width = PAYLOAD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{id_width}", offset=PAYLOAD_HEADER.size)
    return doc_id if has_id else None, ids
