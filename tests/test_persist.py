import pyarrow.parquet as pq
import pytest

from hiretide import schemas
from hiretide.errors import HiretideError
from hiretide.operators import storage
from hiretide.plans.repair import repair_store
from tests.building import TAXONOMY, make_envelope, make_df, job
from tests.comparing import collect_sorted_rows

EDITED_AND_REVERTED_ENVELOPES = [
    make_envelope(0, "acme", [job(2), job(1, "Before")]),
    make_envelope(1, "acme", [job(1, "After"), job(1, "After")]),
    make_envelope(2, "acme", [job(1, "Before")]),
]


def read_store_rows(store):
    return collect_sorted_rows(store.snapshots.read()), collect_sorted_rows(
        store.payloads.read()
    )


def test_version_mismatches_are_detected_and_repaired(spark, market, tmp_path):
    market.lists(job("doubled"), [0, 0], copies=2).lists(job("unused"), [])
    market.lists(job("landed"), [0], copies=0).lists(job("lost"), [1], copies=0)
    market.lists(job(None), [1])
    mismatches_df = storage.find_version_mismatches(market.snapshots, market.payloads)
    assert collect_sorted_rows(mismatches_df, "problem", "row_error") == [
        ("missing", -1),
        ("missing", -1),
        ("no_id", -1),
        ("repeated", 2),
        ("unused", 0),
    ]
    envelope = make_envelope(5, "acme", [job("landed"), job("landed"), job("new")])
    landing_files_df = make_df(spark, schemas.LANDING_FILES, [envelope])
    repaired = repair_store(
        market.snapshots, market.payloads, landing_files_df, str(tmp_path)
    )
    snapshots_df = repaired.store.snapshots.read()
    payloads_df = repaired.store.payloads.read()
    assert collect_sorted_rows(snapshots_df, "posting_id") == [
        ("doubled",),
        ("doubled",),
        ("landed",),
    ]
    assert collect_sorted_rows(payloads_df, "posting_key") == [
        ("acme:doubled",),
        ("acme:landed",),
        ("acme:unused",),
    ]
    assert collect_sorted_rows(repaired.quarantine.read(), "reason") == [
        ("no id",),
        ("payload lost",),
    ]
    with pytest.raises(HiretideError):
        repair_store(market.snapshots, market.payloads, landing_files_df, str(tmp_path))
