"""Read and write the landing folder, which holds one JSON envelope per board and day."""

import re
from collections.abc import Collection, Iterator
from datetime import date
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.sources.files import Location
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import create_small_df
from hiretide.sources.workers import resolve_file_system, prepare_workers, replacing

_SKIPPED_SCHEMA = (
    "snapshot_date DATE, ats STRING, token STRING, fetched_at TIMESTAMP, reason STRING"
)
_QUARANTINE_SCHEMA = "file_path STRING, reason STRING, file_text STRING"
_NO_FOLDER_MARKER = "@"


class LandingFolder:
    """Exposes envelope files as rows of `file_path` (`<date>/<ats>__<token>.json`) and `file_text`.

    Each task writes its own files under `envelopes` and renames them into place, so re-ingesting a
    board replaces its file atomically and there is no serial commit step. `skipped` records boards
    that produced no envelope, and `quarantine` holds unreadable files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/envelopes"
        self.skipped = ParquetTable(spark, f"{root}/skipped", _SKIPPED_SCHEMA)
        self.quarantine = get_quarantine_table(spark, f"{root}/quarantine")
        # Spark's file source ignores overwritten files, so streams read this arrival log instead.
        self._arrivals = ParquetTable(spark, f"{root}/arrivals", "file_path STRING")

    def put(self, files_df: DataFrame) -> None:
        """Write the files, overwriting any with the same path."""
        folder = Location(prepare_workers(self.spark), self.path).absolute()
        write_batches = partial(_write_files, folder=folder)
        written_df = files_df.select("file_path", "file_text").mapInArrow(
            write_batches, self._arrivals.schema
        )
        self._arrivals.append(written_df)

    def files(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all files, or only those for `dates`, without listing other date folders."""
        folders = (
            [self.path] if dates is None else [f"{self.path}/{day}" for day in dates]
        )
        folders = [
            folder for folder in folders if Location(self.spark, folder).exists()
        ]
        if not folders:
            return create_small_df(self.spark, [], schemas.LANDING_FILES)
        # Paths are percent-encoded twice: once on disk and again in the file URI.
        disk_path_expr = _unescape_expr("substring_index(_metadata.file_path, '/', -2)")
        return self.spark.read.text(
            folders, wholetext=True, recursiveFileLookup=True
        ).selectExpr(
            _unescape_expr(
                f"regexp_replace({disk_path_expr}, '^{_NO_FOLDER_MARKER}/', '')"
            )
            + " AS file_path",
            "left(value, length(value) - 1) AS file_text",
        )

    def stream(self, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Stream files as they land. Overwritten files are emitted again.

        `max_files_per_trigger` counts arrival log files (one per write task), not envelopes.
        """
        folder = Location(prepare_workers(self.spark), self.path).absolute()
        reader = self.spark.readStream.schema(self._arrivals.schema)
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        arrivals_df = reader.parquet(f"{self._arrivals.path}/*.parquet")
        return arrivals_df.mapInArrow(
            partial(_read_files, folder=folder), schemas.LANDING_FILES
        )


def get_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table that stores invalid envelope files with their text and rejection reason."""
    return ParquetTable(spark, path, _QUARANTINE_SCHEMA)


def read_plain_files(spark: SparkSession, root: str) -> DataFrame:
    """Read envelopes that an external program wrote directly to `<root>/<date>/<name>.json`."""
    files_df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path_expr = _unescape_expr("substring_index(_metadata.file_path, '/', -2)")
    return files_df.selectExpr(f"{path_expr} AS file_path", "value AS file_text")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write one file per row, adding a trailing newline because Spark skips empty files."""
    fs, root = resolve_file_system(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with replacing(
                fs, f"{root}/{_escape_file_path(row['file_path'])}"
            ) as stream:
                stream.write(f"{row['file_text']}\n".encode())
        yield batch.select(["file_path"])


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(folder)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with fs.open_input_file(f"{root}/{_escape_file_path(path)}") as stream:
                text = stream.read().decode().removesuffix("\n")
            yield pa.record_batch({"file_path": [path], "file_text": [text]})


def _escape_file_path(file_path: str) -> str:
    """Percent-encode a path as `<folder>/<name>` to prevent hidden files and path traversal."""
    folder, _, name = file_path.rpartition("/")
    escaped = f"{quote(folder, safe='') or _NO_FOLDER_MARKER}/{quote(name, safe='')}"
    return re.sub(r"(?<![^/])[._]", lambda match: f"%{ord(match[0]):X}", escaped)


def _unescape_expr(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
