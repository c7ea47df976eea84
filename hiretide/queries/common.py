"""Shared helpers for the query modules."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hiretide.functions.sql import to_columns
from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import (
    FACT_TABLES,
    MART_BUILDERS,
    posting_states,
    with_open_state,
)
from hiretide.operators.staging import SHORT_FIELDS
from hiretide.plans.build import get_raw_postings_for_checks, build_fact_by_date
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import new_scratch_folder
from hiretide.sources.workspace import Workspace

# Field selection for queries that only need the title from each payload.
TITLE_ONLY = ()


def load_history(
    spark: SparkSession,
    folder: str,
    fields: Collection[str] = SHORT_FIELDS,
    skills: bool = False,
) -> PostingHistory:
    """Load the posting history from `folder`, tagged with the skill taxonomy if `skills` is set."""
    inputs = InputReader(spark, folder)
    return PostingHistory.in_store(
        inputs.store(), inputs.read("skills") if skills else None, fields
    )


def build_postings(history: PostingHistory) -> DataFrame:
    """Return one row per posting with its open state and the fields loaded in `history`."""
    return with_open_state(posting_states(history), history.latest_date)


def build_warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build the raw postings, taxonomy and mart DataFrames without publishing them."""
    history = load_history(spark, folder, skills=True).parsed_once().folded_once()
    return {
        "raw_postings": get_raw_postings_for_checks(history),
        "skills": history.taxonomy,
        **{
            name: build(history)
            for name, build in MART_BUILDERS.items()
            if name not in FACT_TABLES
        },
        **{name: build_fact_by_date(name, history) for name in FACT_TABLES},
    }


def create_scratch_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in a scratch folder."""
    return Workspace(spark, new_scratch_folder(spark, "workspace"))


def create_workspace_with_store(inputs: InputReader) -> Workspace:
    """Create a scratch workspace and seed its store with the input snapshots and payloads."""
    workspace = create_scratch_workspace(inputs.spark)
    workspace.store.add(inputs.read("store_snapshots"), inputs.read("store_payloads"))
    return workspace


def count_by_key(df: DataFrame, key: str, *count_exprs: str) -> DataFrame:
    """Group by `key` and aggregate with the given SQL count expressions."""
    return df.groupBy(key).agg(*to_columns(*count_exprs))


def join_counts(
    key: str, count_dfs: Sequence[DataFrame], how: str = "full"
) -> DataFrame:
    """Join `count_by_key` results on `key`, filling missing counts with 0."""
    return reduce(lambda left, right: left.join(right, key, how), count_dfs).fillna(0)
