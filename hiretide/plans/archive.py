"""Move the history of companies that are no longer tracked from the store to the archive.

If left in the store, their postings would count as closed forever and fail the company check. The
move has two phases. The first publishes the moved rows to the archive and stages the replacement
data for the store's affected date partitions. The second overwrites those partitions and is
idempotent. If interrupted, rerun this job before any other job writes to the store.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.operators.history import PostingHistory
from hiretide.plans.build import build_marts
from hiretide.session import run_concurrently
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.scratch import materialize, materialize_and_count
from hiretide.sources.small import collect_distinct_dates
from hiretide.sources.warehouse import Release
from hiretide.sources.workspace import Workspace

log = logging.getLogger(__name__)

ARCHIVED_TABLES = ("snapshots", "payloads")


def archive_retired(companies: DataFrame, workspace: Workspace) -> None:
    """Archive the rows of every token not in `companies`, and republish the marts without them.

    A payload is archived only if all snapshot rows of its posting are archived. The union of the
    store and the archive always contains exactly the original rows.
    """
    taxonomy = workspace.warehouse.current().read("skills")
    _finish_move(workspace)
    if release := _begin_move(companies, workspace):
        _finish_move(workspace)
        for name in ARCHIVED_TABLES:
            for path in release.paths(f"staying_{name}"):
                Location(release.spark, path).remove()
    build_marts(PostingHistory.in_store(workspace.store, taxonomy), workspace.warehouse)


def archived(workspace: Workspace, name: str) -> DataFrame:
    """Read the archived `snapshots` or `payloads` table, with the same schema as the store."""
    if not workspace.archive.exists():
        return _stored(workspace, name).read().limit(0)
    return workspace.archive.current().read(name)


def _begin_move(companies: DataFrame, workspace: Workspace) -> Release | None:
    snapshots = workspace.store.snapshots.read()
    tracked_tokens = companies.selectExpr("token AS company_token")
    retired_tokens, retired_count = materialize_and_count(
        snapshots.select("company_token")
        .distinct()
        .join(tracked_tokens, "company_token", "left_anti")
    )
    if not retired_count:
        return None
    retired_postings = (
        snapshots.join(
            retired_tokens.selectExpr("*", "true AS retired"), "company_token", "left"
        )
        .groupBy("posting_key")
        .agg(F.expr("bool_and(retired IS NOT NULL) AS leaves"))
        .filter("leaves")
    )
    retired_keys = {
        "snapshots": retired_tokens,
        "payloads": materialize(retired_postings.select("posting_key")),
    }
    release = workspace.archive.revision()

    def split_table(name: str) -> None:
        table = _stored(workspace, name)
        df = table.read()
        partition_col = table.partitioned_by
        join_key = retired_keys[name].columns
        retired_df = df.join(retired_keys[name], join_key, "left_semi").select(
            df.columns
        )
        affected_dates = collect_distinct_dates(retired_df, partition_col)
        if name in release.entries:
            release.append(name, retired_df)
        else:
            release.write(name, retired_df, partition_col)
        retained_df = df.filter(F.col(partition_col).isin(affected_dates)).join(
            retired_keys[name], join_key, "left_anti"
        )
        release.write(f"staying_{name}", retained_df.select(df.columns))
        release.write(f"dates_of_{name}", retired_df.select(partition_col).distinct())

    run_concurrently(
        release.spark, *(partial(split_table, name) for name in ARCHIVED_TABLES)
    )
    release.publish()
    log.info(
        "archived the history of %d companies at %s",
        retired_count,
        workspace.archive.root,
    )
    return release


def _finish_move(workspace: Workspace) -> None:
    release = workspace.archive.revision()
    if "staying_snapshots" not in release.entries:
        return
    for name in ARCHIVED_TABLES:
        table = _stored(workspace, name)
        affected_dates = collect_distinct_dates(
            release.read(f"dates_of_{name}"), table.partitioned_by
        )
        retained_df = release.read(f"staying_{name}")
        table.replace_dates(
            retained_df, affected_dates, table.is_scattered(retained_df)
        )
    release.entries = {name: release.entries[name] for name in ARCHIVED_TABLES}
    release.publish()


def _stored(workspace: Workspace, name: str) -> ParquetTable:
    return getattr(workspace.store, name)
