"""Streaming ingestion into the snapshot store and the raw postings table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hiretide import schemas
from hiretide.functions.sql import to_columns
from hiretide.operators import envelopes, storage
from hiretide.operators.grouping import join_group_aggregates
from hiretide.schemas import PAYLOAD_COLUMNS, SNAPSHOT_COLUMNS, VERSION_KEY
from hiretide.session import run_concurrently
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.scratch import materialized_briefly
from hiretide.sources.store import SnapshotStore
from hiretide.streaming.sinks import (
    BatchLog,
    PartitionedLog,
    create_batch_writer,
    with_bucket,
)


class EnvelopePersister:
    """Persists envelope files as they land, in any order.

    A batch may contain only some of a day's boards, so every file's rows are logged without their
    payloads. Each affected date partition is rewritten from the latest version of each of its files.
    """

    def __init__(self, store: SnapshotStore, quarantine: ParquetTable, root: str):
        self._store = store
        self._quarantine = quarantine
        self._root = root
        self._arrivals = PartitionedLog(
            quarantine.spark,
            f"{root}/arrivals",
            f"file_path STRING, is_job BOOLEAN, {schemas.SNAPSHOTS}",
            "snapshot_date",
        )

    def writer(self, files: DataFrame) -> DataStreamWriter:
        unpacked = envelopes.unpack(envelopes.parse_envelopes(files))
        return create_batch_writer(unpacked, self._root, self._persist)

    def _persist(self, unpacked: DataFrame, batch_id: int) -> None:
        with materialized_briefly(unpacked) as batch_df:
            dates = self._record(batch_df, batch_id)
        logged_rows = self._arrivals.read(dates)
        latest_batches = logged_rows.groupBy("file_path").agg(
            *to_columns("max(batch) AS batch")
        )
        latest_rows = join_group_aggregates(
            logged_rows, latest_batches, ["file_path", "batch"], "left_semi"
        )
        snapshots = envelopes.observations(latest_rows).selectExpr(*SNAPSHOT_COLUMNS)
        self._store.snapshots.replace_dates(snapshots, dates)

    def _record(self, unpacked: DataFrame, batch_id: int) -> list[date]:
        """Write quarantined files, new payloads and the arrival log; return the affected dates."""
        valid_rows = unpacked.filter("problem IS NULL")
        payloads = self._store.payloads
        new_versions = envelopes.unseen_versions(
            envelopes.observations(valid_rows), payloads.read()
        )
        log_rows = valid_rows.selectExpr("file_path", "is_job", *SNAPSHOT_COLUMNS)
        *_, dates = run_concurrently(
            unpacked.sparkSession,
            lambda: self._quarantine.append_unseen(envelopes.invalid_files(unpacked)),
            lambda: payloads.append(new_versions),
            lambda: self._arrivals.write(batch_id, log_rows),
        )
        return dates


class RawPostingLoader:
    """Joins a snapshot stream to a payload stream, with no limit on the delay between matching rows.

    Every row must be retained for future matches. A stream-stream join would hold the full history
    in the state store and could not split a hot key. Instead, both sides are stored in Parquet, and
    each batch appends exactly the joined rows with at least one side in that batch. A join key
    index identifies the earlier batches that contain matches, so only those are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._snapshots = BatchLog(spark, f"{root}/snapshots", schemas.SNAPSHOTS)
        self._payloads = BatchLog(spark, f"{root}/payloads", schemas.PAYLOADS)
        self._index = PartitionedLog(
            spark,
            f"{root}/index",
            "payload_hash STRING, posting_key STRING, is_snapshot BOOLEAN, bucket INT",
            "bucket",
        )
        self._raw = BatchLog(spark, f"{root}/raw_postings", schemas.RAW_POSTINGS)

    def writer(self, snapshots: DataFrame, payloads: DataFrame) -> DataStreamWriter:
        combined = snapshots.selectExpr("*", "true AS is_snapshot").unionByName(
            payloads.selectExpr("*", "false AS is_snapshot"), allowMissingColumns=True
        )
        return create_batch_writer(
            combined.filter("posting_key IS NOT NULL"), self._root, self._load
        )

    def read(self) -> DataFrame:
        return self._raw.read().drop("batch")

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshots = batch_df.filter("is_snapshot").selectExpr(*SNAPSHOT_COLUMNS)
        # Cluster rows by version key to improve compression in the log and in downstream joins.
        snapshots = snapshots.hint("rebalance", *VERSION_KEY).sortWithinPartitions(
            *VERSION_KEY
        )
        payloads = batch_df.filter("NOT is_snapshot").selectExpr(*PAYLOAD_COLUMNS)
        new_snapshots, new_payloads = run_concurrently(
            batch_df.sparkSession,
            lambda: self._snapshots.write(batch_id, snapshots),
            lambda: self._payloads.write(batch_id, payloads),
        )
        batch_keys = new_snapshots.selectExpr(
            *VERSION_KEY, "true AS is_snapshot"
        ).union(new_payloads.selectExpr(*VERSION_KEY, "false"))
        index = self._index.read(
            self._index.write(batch_id, with_bucket(batch_keys.distinct()))
        )
        batch_entries = index.filter(f"batch = {batch_id}")
        lookup_keys = batch_entries.selectExpr(
            *VERSION_KEY, "NOT is_snapshot AS is_snapshot"
        )
        matched_entries = index.join(lookup_keys, lookup_keys.columns, "left_semi")
        matched_batches = (
            matched_entries.select("is_snapshot", "batch").distinct().collect()
        )
        prior_snapshot_batches = [
            batch
            for is_snapshot, batch in matched_batches
            if is_snapshot and batch < batch_id
        ]
        payload_batches = [
            batch for is_snapshot, batch in matched_batches if not is_snapshot
        ]
        joined = storage.raw_postings(
            new_snapshots, self._payloads.read(payload_batches)
        ).union(
            storage.raw_postings(
                self._snapshots.read(prior_snapshot_batches), new_payloads
            )
        )
        self._raw.write(batch_id, joined)
