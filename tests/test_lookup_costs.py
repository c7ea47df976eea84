from hiretide.plans.build import get_raw_postings_for_checks
from hiretide.sources import scratch
from tests.measuring import (
    DAYS,
    POSTINGS,
    measure_max_shuffle_records,
    planned_as_large,
    make_constant_history,
)


def test_missing_payload_does_not_trigger_snapshot_shuffle(spark):
    history = make_constant_history(spark)
    history.payloads = history.payloads.filter("posting_key != 'acme:1'")
    history.snapshots = scratch.materialize(history.snapshots)
    with planned_as_large(spark):
        raw_postings = get_raw_postings_for_checks(history)
        assert measure_max_shuffle_records(raw_postings) == 0
        assert raw_postings.count() == DAYS * (POSTINGS - 1)


def test_lookup_table_above_row_threshold_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 9)
    with planned_as_large(spark):
        joined_df = spark.range(0, 50, 1, 2).join(
            scratch.materialize_lookup(spark.range(10)), "id"
        )
        assert measure_max_shuffle_records(joined_df) == 50
