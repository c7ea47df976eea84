from hiretide.streaming.postings import SkillDemand, SnapshotFact
from hiretide.streaming.sinks import PartitionedLog
from tests.measuring import (
    DAYS,
    POSTINGS,
    spy_on_calls,
    measure_max_shuffle_records,
    make_constant_history,
)


def test_listings_are_logged_as_one_row_per_posting_and_week(
    spark, workspace, monkeypatch
):
    history = make_constant_history(spark).parsed_once()
    write_calls = spy_on_calls(monkeypatch, PartitionedLog, "write")
    fact = SnapshotFact(history, workspace.stream("job"))
    fact._update(history.snapshots, 0)
    ((_, _, written_df),) = write_calls
    assert measure_max_shuffle_records(written_df) == 2 * POSTINGS
    assert fact.read().count() == DAYS * POSTINGS


def test_skill_mentions_are_exploded_after_shuffles(spark, workspace, monkeypatch):
    history = make_constant_history(spark).parsed_once()
    write_calls = spy_on_calls(monkeypatch, PartitionedLog, "write")
    SkillDemand(history, workspace.stream("job"))._update(history.snapshots, 0)
    ((_, _, written_df),) = write_calls
    assert measure_max_shuffle_records(written_df) == 2 * POSTINGS
