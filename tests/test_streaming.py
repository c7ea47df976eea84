"""Tests for each streaming job with late and duplicate rows and a replay of its second batch."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hiretide import schemas
from hiretide.operators import marts, storage
from hiretide.sources.small import create_small_df
from hiretide.streaming.alerts import SearchAlerts
from hiretide.streaming.boards import BoardStatus
from hiretide.streaming.ingest import EnvelopePersister, RawPostingLoader
from hiretide.streaming.postings import PostingLifecycle, SkillDemand, SnapshotFact
from hiretide.streaming.sinks import BucketedStateTable, collect_buckets, drain
from tests.building import (
    TAXONOMY,
    to_compact_json,
    day,
    digest,
    make_envelope,
    make_df,
    job,
    make_timestamp,
    make_response,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def run_stream_with_crash_and_restart(make_writer):
    """Fail after a batch's writes but before its commit, then restart from the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("crash on purpose")

        return original_foreach_batch(writer, write_and_crash)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
        with pytest.raises(StreamingQueryException, match="crash on purpose"):
            drain(make_writer())
    drain(make_writer())


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a streaming job over input batches. Each batch has one list of rows per input stream."""

    def run(stream_job, stream_schemas, batches):
        sources = [
            (str(tmp_path / f"inbox{n}"), schema)
            for n, schema in enumerate(stream_schemas)
        ]

        def make_writer():
            streams = (
                spark.readStream.schema(schema).parquet(path)
                for path, schema in sources
            )
            return stream_job.writer(*streams)

        for batch_index, batch in enumerate(batches):
            for (path, schema), rows in zip(sources, batch):
                make_df(spark, schema, rows).write.parquet(path, mode="append")
            if batch_index == 1:
                run_stream_with_crash_and_restart(make_writer)
            else:
                drain(make_writer())

    return run


@pytest.fixture
def snapshots_arrive(market, deliver):
    """Stream the latest day, then a backfill, then a duplicate and a second listing of a role."""
    market.lists(job(1, text="Python and SQL"), [8])
    market.lists(job(1, text="Python"), [0, 1]).lists(job(2, "Recruiter", "SQL"), [1])
    market.lists(job(None), [1])
    market.lists(job(1, text="Python"), [1]).lists(job(3), [1])
    rows = market.snapshot_rows
    batches = [[rows[:1]], [rows[1:5]], [rows[5:]]]
    return lambda stream_job: deliver(stream_job, [schemas.SNAPSHOTS], batches)


def test_lifecycle(spark, workspace, snapshots_arrive):
    lifecycle = PostingLifecycle(spark, workspace.stream("job"))
    snapshots_arrive(lifecycle)
    assert collect_sorted_rows(lifecycle.read()) == [
        (
            "acme:1",
            day(0),
            day(8),
            3,
            2,
            digest(to_compact_json(job(1, text="Python and SQL"))),
            True,
        ),
        (
            "acme:2",
            day(1),
            day(1),
            1,
            1,
            digest(to_compact_json(job(2, "Recruiter", "SQL"))),
            False,
        ),
        ("acme:3", day(1), day(1), 1, 1, digest(to_compact_json(job(3))), False),
    ]


def test_later_snapshot_with_null_id_closes_earlier_postings(
    spark, market, workspace, deliver
):
    market.lists(job(1), [0]).lists(job(None), [1])
    lifecycle = PostingLifecycle(spark, workspace.stream("job"))
    deliver(lifecycle, [schemas.SNAPSHOTS], [[market.snapshot_rows]])
    assert collect_sorted_rows(lifecycle.read(), "posting_key", "is_open") == [
        ("acme:1", False)
    ]


def test_state_table_is_idempotent_and_deletes_only_its_own_versions(spark, tmp_path):
    for batch_ids in ([0], [0, 1, 2, 2, 3, 4, 5]):
        table = BucketedStateTable(spark, str(tmp_path), "id BIGINT")
        for batch_id in batch_ids:
            batch_df = make_df(spark, "id BIGINT, bucket INT", [(batch_id, 7)])
            table.advance(batch_id, [7], batch_df.union)
    assert collect_sorted_rows(table.read(), "id") == [(row_id,) for row_id in range(6)]
    version_names = [
        bucket_dir.parent.name for bucket_dir in tmp_path.glob("tables/rows/*/bucket=7")
    ]
    assert sorted(int(re.search(r"\d+", name)[0]) for name in version_names) == [
        1,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("name", ["lifecycle", "fact", "demand", "alerts"])
def test_single_row_update_accesses_only_affected_partitions(
    spark, market, workspace, deliver, name
):
    for index in range(40):
        market.lists(job(index), [index, index + 1])
    history = market.history(TAXONOMY).parsed_once()
    root = workspace.stream("job")
    match_all_search_df = create_small_df(
        spark, [{"search_id": 1}], schemas.SAVED_SEARCHES
    )
    stream_job = {
        "lifecycle": PostingLifecycle(spark, root),
        "fact": SnapshotFact(history, root),
        "demand": SkillDemand(history, root),
        "alerts": SearchAlerts(history, match_all_search_df, root),
    }[name]
    deliver(stream_job, [schemas.SNAPSHOTS], [[market.snapshot_rows[1:]]])

    # Corrupt every file outside the row's partitions so that reading any of them fails.
    (bucket,) = collect_buckets(market.snapshots.filter("posting_key = 'acme:0'"))
    affected_partitions = {
        f"bucket={bucket}",
        f"snapshot_date={day(0)}",
        f"week_start={day(0)}",
    }
    unrelated_files = [
        file
        for file in Path(root).rglob("*.parquet")
        if affected_partitions.isdisjoint(file.parts)
    ]
    for file in unrelated_files:
        file.write_bytes(b"damaged")
    deliver(stream_job, [schemas.SNAPSHOTS], [[market.snapshot_rows[:1]]])
    assert len(unrelated_files) >= 10 and all(
        file.read_bytes() == b"damaged" for file in unrelated_files
    )


def test_loader_reads_only_batches_with_matching_join_keys(
    spark, market, workspace, deliver
):
    market.lists(job(1), [0, 1]).lists(job(2), [0])
    snapshots = market.snapshot_rows
    payloads = market.payload_rows
    root = workspace.stream("job")
    loader = RawPostingLoader(spark, root)
    stream_schemas = [schemas.SNAPSHOTS, schemas.PAYLOADS]
    deliver(loader, stream_schemas, [(snapshots[2:], payloads[1:])])
    for file in Path(root).glob("[sp]*/rows/batch=0/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    deliver(loader, stream_schemas, [(snapshots[:2], payloads[:1])])
    assert loader.read().count() == 3


def test_snapshot_fact(market, workspace, snapshots_arrive):
    fact = SnapshotFact(market.history(), workspace.stream("job"))
    snapshots_arrive(fact)
    assert_same_rows(
        fact.read(), marts.MART_BUILDERS["fct_posting_snapshot"](market.history())
    )


def test_skill_demand(market, workspace, snapshots_arrive):
    demand = SkillDemand(market.history(TAXONOMY * 2), workspace.stream("job"))
    snapshots_arrive(demand)
    assert collect_sorted_rows(demand.read()) == [
        (day(0), "Python", 2, 3, 1),
        (day(0), "SQL", 1, 1, 1),
        (day(7), "Python", 1, 1, 1),
        (day(7), "SQL", 1, 1, 1),
    ]


def test_search_alerts(spark, market, workspace, snapshots_arrive):
    searches = [
        {"search_id": 1, "skill": "SQL"},
        {"search_id": 2, "search_text": "engineer"},
    ]
    searches_df = create_small_df(spark, searches, schemas.SAVED_SEARCHES)
    alerts = SearchAlerts(
        market.history(TAXONOMY), searches_df, workspace.stream("job")
    )
    snapshots_arrive(alerts)
    assert collect_sorted_rows(alerts.read()) == [
        (1, "acme:1", day(8)),
        (1, "acme:2", day(1)),
        (2, "acme:1", day(8)),
        (2, "acme:3", day(1)),
    ]


def test_snapshots_are_buffered_until_payloads_arrive(
    spark, market, workspace, deliver
):
    market.lists(job(1), [0, 1, 1], copies=2).lists(job(2), [0]).lists(
        job(3), [0], copies=0
    )
    snapshots = market.snapshot_rows
    payloads = market.payload_rows
    loader = RawPostingLoader(spark, workspace.stream("job"))
    batches = [
        (snapshots[:1], payloads[2:]),
        (snapshots[1:2], payloads[:1]),
        (snapshots[2:], payloads[1:2]),
    ]
    deliver(loader, [schemas.SNAPSHOTS, schemas.PAYLOADS], batches)
    assert_same_rows(
        loader.read(), storage.raw_postings(market.snapshots, market.payloads)
    )


def test_late_successful_response_clears_only_earlier_failures(
    spark, workspace, deliver
):
    company_rows = [(token, token, "ashby", None) for token in ("acme", "dead", "new")]
    companies_df = make_df(spark, schemas.COMPANIES, company_rows)
    timeouts = [make_response(n, "acme", [], status=None) for n in (1, 2, 4)]
    batches = [
        [
            [
                make_response(0, "acme", []),
                *timeouts,
                make_response(0, "dead", [], status=404),
            ]
        ],
        [[make_response(3, "acme", []), *timeouts, make_response(0, "unlisted", [])]],
        [[make_response(5, "acme", [], status=500), make_response(3, "acme", [])]],
    ]
    status = BoardStatus(companies_df, workspace.stream("job"))
    deliver(status, [schemas.RESPONSES], batches)
    assert collect_sorted_rows(
        status.read(), "* EXCEPT (last_good_at)", "unix_seconds(last_good_at)"
    ) == [
        ("acme", 6, 2, 3, 2, make_timestamp(3).timestamp()),
        ("dead", 1, 0, 0, 1, None),
    ]


def test_envelopes_are_persisted_on_arrival_and_replaced_on_redelivery(
    spark, workspace
):
    landing = workspace.landing
    store = workspace.store
    persister = EnvelopePersister(store, landing.quarantine, workspace.stream("job"))

    def land_files(*files):
        landing.put(make_df(spark, schemas.LANDING_FILES, files))
        return lambda: persister.writer(landing.stream())

    drain(
        land_files(
            make_envelope(1, "acme", [job(1), job(2)]),
            make_envelope(2, "acme", [job(1)]),
        )()
    )
    run_stream_with_crash_and_restart(
        land_files(
            make_envelope(1, "bolt", [job(1), job(1), job(None)]), ("x/cut.json", "{")
        )
    )
    drain(
        land_files(make_envelope(1, "acme", [job(2)]), make_envelope(2, "acme", []))()
    )
    assert collect_sorted_rows(
        store.snapshots.read(), "snapshot_date", "posting_key"
    ) == [(day(1), key) for key in ("acme:2", "bolt:1", "bolt:1", None)]
    assert collect_sorted_rows(store.payloads.read(), "posting_key") == [
        ("acme:1",),
        ("acme:2",),
        ("bolt:1",),
    ]
    assert collect_sorted_rows(landing.quarantine.read(), "file_path") == [
        ("x/cut.json",)
    ]
