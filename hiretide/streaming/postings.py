"""Posting tables that are incrementally updated from a stream of snapshot rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hiretide import schemas
from hiretide.functions.sql import to_columns
from hiretide.operators import marts
from hiretide.operators.grouping import pack_days_by_week, expand_to_daily_rows
from hiretide.operators.history import PostingHistory
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.scratch import materialized_briefly
from hiretide.streaming.sinks import (
    PartitionedLog,
    BucketedStateTable,
    collect_buckets,
    create_batch_writer,
    with_bucket,
)
from hiretide.streaming.state import aggregate_by_key


class PostingLifecycle:
    """Tracks each posting's first and last seen dates, version count and open status.

    The streaming state holds one row per version with its active dates, so each entry grows by at
    most one element per calendar day. A batch rewrites only the buckets containing its postings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._table = BucketedStateTable(
            spark,
            f"{root}/lifecycle",
            "posting_key STRING, dates ARRAY<DATE>, versions BIGINT, "
            "latest STRUCT<snapshot_date: DATE, fetched_at: TIMESTAMP, payload_hash: STRING>",
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        # Jobs without an id aren't postings but advance the latest date. They share one state row.
        versions = aggregate_by_key(
            snapshots.withColumn(
                "payload_hash", F.expr("nvl2(posting_key, payload_hash, '')")
            ),
            schemas.VERSION_KEY,
            "collect_set(snapshot_date) AS dates",
            "max(struct(snapshot_date, fetched_at, payload_hash)) AS latest",
        )
        updates = versions.selectExpr(
            "posting_key", "dates", "bigint(is_new) AS versions", "latest"
        )
        return create_batch_writer(updates, self._root, self._upsert, "update")

    def read(self) -> DataFrame:
        postings = self._table.read()
        latest_date = postings.selectExpr("max(latest.snapshot_date)").scalar()
        summary = postings.filter("posting_key IS NOT NULL").selectExpr(
            "posting_key",
            "array_min(dates) AS first_seen_date",
            "latest.snapshot_date AS last_seen_date",
            "bigint(array_size(dates)) AS snapshots_observed",
            "versions",
            "latest.payload_hash AS latest_hash",
        )
        return summary.withColumn("is_open", F.col("last_seen_date") == latest_date)

    def _upsert(self, versions: DataFrame, batch_id: int) -> None:
        daily_versions = versions.selectExpr("*", "posexplode(dates) AS (i, day)")
        postings = daily_versions.groupBy("posting_key").agg(
            *to_columns(
                "collect_set(day) AS dates",
                "sum(IF(i = 0, versions, 0)) AS versions",
                "max(latest) AS latest",
            )
        )
        with materialized_briefly(postings) as updates:
            self._table.advance(
                batch_id, collect_buckets(updates), partial(self._merged, updates)
            )

    @staticmethod
    def _merged(updates: DataFrame, existing: DataFrame) -> DataFrame:
        join_condition = F.expr("old.posting_key <=> new.posting_key")
        return with_bucket(
            existing.alias("old")
            .join(updates.alias("new"), join_condition, "full")
            .selectExpr(
                "nvl(old.posting_key, new.posting_key) AS posting_key",
                "coalesce(array_union(old.dates, new.dates), old.dates, new.dates) AS dates",
                "nvl(old.versions, 0) + nvl(new.versions, 0) AS versions",
                "greatest(old.latest, new.latest) AS latest",
            )
        )


class SnapshotFact:
    """Maintains `fct_posting_snapshot`, updating weights as more listings of a role arrive.

    Unweighted listings are logged, and weights are recomputed for the dates each batch affects.
    `history` supplies the payloads; its own snapshots aren't used.
    """

    def __init__(self, history: PostingHistory, root: str):
        spark = history.snapshots.sparkSession
        self._history, self._root = history, root
        self._listings = PartitionedLog(
            spark, f"{root}/listings", schemas.LISTINGS, "snapshot_date"
        )
        self._fact = ParquetTable(
            spark, f"{root}/fact", schemas.SNAPSHOT_FACT, "snapshot_date"
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        return create_batch_writer(snapshots, self._root, self._update)

    def read(self) -> DataFrame:
        return self._fact.read()

    def _update(self, snapshots: DataFrame, batch_id: int) -> None:
        new_listings = marts.build_listings(
            _build_weekly_postings(self._history, snapshots)
        )
        daily_listings = expand_to_daily_rows(new_listings, "posting_key").selectExpr(
            *schemas.LISTING_COLUMNS
        )
        dates = self._listings.write(batch_id, daily_listings, rebalance=False)
        weekly_listings = pack_days_by_week(
            self._listings.read(dates), marts.LISTING_ATTRIBUTES
        )
        with materialized_briefly(weekly_listings) as listings:
            self._fact.replace_dates(
                marts.fct_posting_snapshot(listings), dates, rebalance=False
            )


class SkillDemand:
    """Counts distinct postings, posting-days and companies per week and skill.

    Each batch logs one row per week, version and skill with a weekday bitmask, and only the
    affected weeks are re-aggregated. `history` supplies the tagged payloads.
    """

    _MENTION = ["week_start", "skill", "posting_key", "company_token"]

    def __init__(self, history: PostingHistory, root: str):
        spark = history.snapshots.sparkSession
        self._history, self._root = history, root
        self._mentions = PartitionedLog(
            spark,
            f"{root}/mentions",
            "week_start DATE, skill STRING, posting_key STRING, company_token STRING, days INT",
            "week_start",
        )
        self._demand = ParquetTable(
            spark,
            f"{root}/demand",
            "week_start DATE, skill STRING, postings BIGINT, posting_days BIGINT, companies BIGINT",
            "week_start",
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        return create_batch_writer(snapshots, self._root, self._update)

    def read(self) -> DataFrame:
        return self._demand.read()

    def _update(self, snapshots: DataFrame, batch_id: int) -> None:
        weekday_mask = " + ".join(
            f"IF(counts[{weekday}] > 0, {1 << weekday}, 0)" for weekday in range(7)
        )
        new_mentions = (
            _build_weekly_postings(self._history, snapshots)
            .hint("rebalance", "week")
            .selectExpr(
                "*", "week AS week_start", f"{weekday_mask} AS days", "inline(matches)"
            )
            .selectExpr(*self._MENTION, "days")
        )
        weeks = self._mentions.write(batch_id, new_mentions, rebalance=False)
        mentions = self._mentions.read(weeks)
        # Co-locate each posting's skills in this shuffle so that the repeated key compresses well.
        posting_counts = (
            mentions.repartition("week_start", "posting_key")
            .groupBy("week_start", "skill", "posting_key")
            .agg(*to_columns("bit_count(bit_or(days)) AS days"))
            .groupBy("week_start", "skill")
            .agg(*to_columns("count(*) AS postings", "sum(days) AS posting_days"))
        )
        company_counts = mentions.groupBy("week_start", "skill").agg(
            *to_columns("count(DISTINCT company_token) AS companies")
        )
        self._demand.replace_dates(
            posting_counts.join(company_counts, ["week_start", "skill"]), weeks
        )


def _build_weekly_postings(history: PostingHistory, snapshots: DataFrame) -> DataFrame:
    """Return a batch's unified postings, aggregated by week."""
    batch = history.with_snapshots(
        snapshots.filter("snapshot_date IS NOT NULL")
    ).narrowed()
    return batch.expand(
        pack_days_by_week(
            batch.listed(), [*schemas.VERSION_KEY, "ats", "company_token"]
        )
    )
