"""Alerts for postings that newly match a saved search."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hiretide.functions.sql import to_columns
from hiretide.operators.history import PostingHistory
from hiretide.operators.search import run_searches
from hiretide.schemas import VERSION_KEY
from hiretide.sources.scratch import materialized_briefly
from hiretide.streaming.sinks import (
    PartitionedLog,
    collect_buckets,
    create_batch_writer,
    with_bucket,
)
from hiretide.streaming.state import aggregate_by_key

SEARCHED_FIELDS = ("location_raw", "is_remote", "compensation_summary")
_ALERT_KEY = ["search_id", "posting_key"]


class SearchAlerts:
    """Writes one alert per search and posting, the first time that any row of the posting matches.

    Unchanged postings recur in daily snapshots, so the stream is deduplicated and only new versions
    are searched. `history` supplies the tagged payloads.
    """

    def __init__(self, history: PostingHistory, searches: DataFrame, root: str):
        self._history = history
        self._searches = searches
        self._root = root
        self._alerts = PartitionedLog(
            searches.sparkSession,
            f"{root}/alerts",
            "search_id BIGINT, posting_key STRING, matched_on DATE, bucket INT",
            "bucket",
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        versions = aggregate_by_key(
            self._history.with_snapshots(snapshots).listed(),
            [*VERSION_KEY, "ats", "company_token", "company_name"],
            "min(snapshot_date) AS snapshot_date",
        )
        return create_batch_writer(
            versions.filter("is_new"), self._root, self._alert, "update"
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("bucket", "batch")

    def _alert(self, versions: DataFrame, batch_id: int) -> None:
        with materialized_briefly(versions) as new_versions:
            existing_alerts = self._alerts.read(collect_buckets(new_versions)).filter(
                f"batch < {batch_id}"
            )
            new_alerts = self._matches(new_versions).join(
                existing_alerts, _ALERT_KEY, "left_anti"
            )
            self._alerts.write(batch_id, with_bucket(new_alerts))

    def _matches(self, versions: DataFrame) -> DataFrame:
        unified = self._history.with_snapshots(versions).narrowed().unified()
        postings = unified.selectExpr(
            "posting_key",
            "snapshot_date",
            "company_name AS company",
            "title",
            "job_family AS family",
            "seniority_band AS seniority",
            "location_raw AS location",
            "is_remote AS remote",
            "compensation_summary AS pay",
            "matches.skill AS skills",
        )
        grouped_matches = run_searches(postings, self._searches).groupBy(*_ALERT_KEY)
        return grouped_matches.agg(*to_columns("min(snapshot_date) AS matched_on"))
