"""Streaming fetch status per board, used to detect boards that are offline or have moved."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hiretide.functions.sql import to_columns
from hiretide.operators.boards import BOARD, judge_responses
from hiretide.operators.grouping import join_group_aggregates
from hiretide.streaming.sinks import (
    BatchLog,
    BucketedStateTable,
    collect_buckets,
    create_batch_writer,
    with_bucket,
)
from hiretide.streaming.state import aggregate_by_key

_ATTEMPT_COUNTS_SCHEMA = "token STRING, fetched_at TIMESTAMP, attempts BIGINT, good_attempts BIGINT, timeouts BIGINT"
_STATUS_SCHEMA = (
    "token STRING, attempts BIGINT, good_attempts BIGINT, timeouts BIGINT, "
    "last_good_at TIMESTAMP, failures_since BIGINT"
)
_SUM_AGGS = [
    f"sum({name}) AS {name}" for name in ("attempts", "good_attempts", "timeouts")
]
_LAST_SUCCESS_AGG = "max(IF(good_attempts > 0, fetched_at, NULL)) AS last_good_at"


class BoardStatus:
    """Counts each tracked board's fetch attempts, and its failures since the last success.

    All attempts up to a board's last success are compacted into one row of counts. Only later
    failures keep their timestamps, because a late-arriving success may fall between them.
    """

    def __init__(self, companies: DataFrame, root: str):
        spark = companies.sparkSession
        self._companies, self._root = companies, root
        self._attempts = BatchLog(spark, f"{root}/attempts", _ATTEMPT_COUNTS_SCHEMA)
        self._tallies = BucketedStateTable(
            spark, f"{root}/tallies", _ATTEMPT_COUNTS_SCHEMA
        )
        self._status = BucketedStateTable(spark, f"{root}/status", _STATUS_SCHEMA)

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        classified = judge_responses(responses).selectExpr(
            "*", "failure IS NULL AS good"
        )
        attempts = aggregate_by_key(
            classified, [*BOARD, "snapshot_date", "fetched_at", "status", "good"]
        )
        return create_batch_writer(
            attempts.filter("is_new"), self._root, self._update, "update"
        )

    def read(self) -> DataFrame:
        return self._status.read().drop("bucket")

    def _update(self, attempts: DataFrame, batch_id: int) -> None:
        tracked_attempts = attempts.join(
            self._companies, BOARD, "left_semi"
        ).selectExpr(
            "token",
            "fetched_at",
            "1L AS attempts",
            "bigint(good) AS good_attempts",
            "bigint(status IS NULL) AS timeouts",
        )
        new_attempts = self._attempts.write(batch_id, tracked_attempts)
        buckets = collect_buckets(new_attempts, "token")
        self._tallies.advance(
            batch_id,
            buckets,
            lambda existing: _compact_attempt_counts(
                existing.drop("bucket").union(new_attempts)
            ),
        )
        self._status.advance(
            batch_id, buckets, lambda _: _status(self._tallies.read(buckets))
        )


def _compact_attempt_counts(counts: DataFrame) -> DataFrame:
    last_success = counts.groupBy("token").agg(*to_columns(_LAST_SUCCESS_AGG))
    return (
        join_group_aggregates(counts, last_success, ["token"])
        .selectExpr(
            "* EXCEPT (fetched_at)", "greatest(fetched_at, last_good_at) AS fetched_at"
        )
        .groupBy("token", "fetched_at")
        .agg(*to_columns(*_SUM_AGGS))
        .transform(with_bucket, "token")
    )


def _status(counts: DataFrame) -> DataFrame:
    failures_agg = "sum(IF(good_attempts = 0, attempts, 0)) AS failures_since"
    return with_bucket(
        counts.groupBy("token").agg(
            *to_columns(*_SUM_AGGS, _LAST_SUCCESS_AGG, failures_agg)
        ),
        "token",
    )
