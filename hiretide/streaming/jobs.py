"""Build and run streaming jobs by name over a directory of input tables."""

from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import LISTING_FIELDS
from hiretide.sources.inputs import InputReader
from hiretide.streaming.alerts import SEARCHED_FIELDS, SearchAlerts
from hiretide.streaming.boards import BoardStatus
from hiretide.streaming.ingest import RawPostingLoader
from hiretide.streaming.postings import PostingLifecycle, SkillDemand, SnapshotFact
from hiretide.streaming.replay import replay
from hiretide.streaming.sinks import drain
from hiretide.streaming.state import small_splits

# Streaming source tables for each job. Other inputs are read as static tables at job startup.
STREAMING_JOBS = {
    "board-status": ["board_responses"],
    "raw-postings": ["store_snapshots", "store_payloads"],
    "lifecycle": ["store_snapshots"],
    "snapshot-fact": ["store_snapshots"],
    "skill-demand": ["store_snapshots"],
    "search-alerts": ["store_snapshots"],
}
_STATEFUL_JOBS = ("board-status", "lifecycle", "search-alerts")


def catch_up(name: str, inputs: InputReader, root: str) -> DataFrame:
    """Process files added since the job last ran under `root` and return its output table."""
    job = _set_up_job(name, inputs, root, parse_all=False)
    with _split_size_context(name, inputs):
        drain(job.writer(*map(inputs.stream, STREAMING_JOBS[name])))
    return job.read()


def replay_job(name: str, inputs: InputReader, root: str) -> DataFrame:
    """Replay the full input tables through a job in micro-batches and return its output table."""
    job = _set_up_job(name, inputs, root, parse_all=True)
    with _split_size_context(name, inputs):
        replay(job.writer, *map(inputs.read, STREAMING_JOBS[name]))
    return job.read()


def _split_size_context(name: str, inputs: InputReader) -> AbstractContextManager:
    return small_splits(inputs.spark) if name in _STATEFUL_JOBS else nullcontext()


def _set_up_job(name: str, inputs: InputReader, root: str, parse_all: bool):
    """Build the named streaming job.

    If `parse_all` is true, all payloads are parsed up front. Otherwise, each micro-batch
    parses only the payloads it references.
    """

    def history(fields: Collection[str], skills: bool) -> PostingHistory:
        posting_history = PostingHistory.in_store(
            inputs.store(), inputs.read("skills") if skills else None, fields
        )
        return posting_history.parsed_once() if parse_all else posting_history

    match name:
        case "board-status":
            return BoardStatus(inputs.read("companies"), root)
        case "raw-postings":
            return RawPostingLoader(inputs.spark, root)
        case "lifecycle":
            return PostingLifecycle(inputs.spark, root)
        case "snapshot-fact":
            return SnapshotFact(history(LISTING_FIELDS, skills=False), root)
        case "skill-demand":
            return SkillDemand(history((), skills=True), root)
        case "search-alerts":
            saved_searches_df = inputs.read("saved_searches")
            return SearchAlerts(
                history(SEARCHED_FIELDS, skills=True), saved_searches_df, root
            )
    raise ValueError(f"there is no streaming job named {name}")
