from itertools import groupby

from hiretide.streaming.ingest import RawPostingLoader
from hiretide.streaming.replay import replay
from tests.measuring import DAYS, POSTINGS, make_constant_history


def test_buffered_snapshot_rows_are_clustered_by_version(spark, workspace):
    history = make_constant_history(spark)
    root = workspace.stream("job")
    loader = RawPostingLoader(spark, root)
    replay(loader.writer, history.snapshots, history.payloads, deliveries=1)
    buffered_rows = (
        spark.read.parquet(f"{root}/snapshots/rows").select("posting_key").collect()
    )
    assert len(list(groupby(buffered_rows))) == POSTINGS
    assert loader.read().count() == DAYS * POSTINGS
