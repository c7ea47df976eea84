import struct
import zlib
from itertools import accumulate

import pytest

from hiretide.errors import MissingInputError
from hiretide.llm import queries
from hiretide.llm.records import (
    DamagedRecordError,
    encode_record,
    read_records,
    decode_record,
    write_records,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


@pytest.fixture
def dataset(spark, rng, encoder, tmp_path):
    output_dir = tmp_path / "token records"
    docs = make_corpus(spark, [(i, generate_text(rng, 20)) for i in range(200)])
    write_records(docs, str(output_dir), encoder, end_id=2)
    return output_dir


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_with_both_token_widths(
    spark, rng, encoder, library_ids, tmp_path, end_id
):
    rows = [*EDGE_CASE_ROWS, (4, "Other text"), (8, generate_text(rng, 400_000))]
    write_records(make_corpus(spark, rows), str(tmp_path / "out"), encoder, end_id)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    sequences = [[*library_ids(text), end_id] for _, text in rows]
    starts = accumulate(map(len, sequences), initial=0)
    expected = [
        (start, doc_id, ids) for (doc_id, _), start, ids in zip(rows, starts, sequences)
    ]
    assert (
        collect_sorted_rows(
            read_records(spark, str(tmp_path / "out")), "start", "doc_id", "ids"
        )
        == expected
    )


def test_record_length_prefixes_match_index_offsets(dataset):
    doc_ids = []
    for file in sorted(dataset.glob("*.rec")):
        data, offset = file.read_bytes(), 0
        for index_offset, _ in struct.iter_unpack(
            "<qq", file.with_suffix(".idx").read_bytes()
        ):
            assert index_offset == offset
            length, masked_crc, doc_id = struct.unpack_from("<QIq", data, offset)
            rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
            assert (rotated_crc << 15 | rotated_crc >> 17) % 2**32 == zlib.crc32(
                data[offset : offset + 8]
            )
            doc_ids.append(doc_id)
            offset += length + 16
        assert offset == len(data)
    assert doc_ids == list(range(200))


def test_shuffled_read_is_deterministic_permutation(spark, dataset):
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        read_records(spark, str(dataset), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert (
        shuffled == same_seed_rows
        and len(
            {
                tuple(r.doc_id for r in rows)
                for rows in (unshuffled, shuffled, other_seed_rows)
            }
        )
        == 3
    )
    assert sorted(shuffled) == sorted(other_seed_rows) == unshuffled


def test_detects_corruption_in_any_byte():
    record = encode_record(b"payload")
    assert decode_record(record) == b"payload"
    for i in range(len(record)):
        with pytest.raises(DamagedRecordError):
            decode_record(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])


@pytest.mark.parametrize("suffix", ["rec", "idx"])
def test_truncated_file_raises(spark, dataset, suffix):
    # Truncate the file to simulate corruption.
    file = next(dataset.glob(f"*.{suffix}"))
    file.write_bytes(file.read_bytes()[:-16])
    with pytest.raises(Exception, match="DamagedRecordError"):
        read_records(spark, str(dataset)).collect()


def test_missing_empty_and_existing_datasets(spark, encoder, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(MissingInputError):
        read_records(spark, path)
    write_records(make_corpus(spark, []), path, encoder, end_id=2)
    assert read_records(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_records(make_corpus(spark, []), path, encoder, end_id=2)


def test_sample_documents(spark, sample_dir, sample_docs, library_ids):
    expected, start = [], 0
    for doc in sample_docs:
        ids = [*library_ids(doc["text"]), 2]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(packed)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_records(spark, sample_dir)) == expected
