"""Builders for small test inputs. All companies, jobs and texts here are synthetic."""

import hashlib
import json
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from hiretide import schemas
from hiretide.operators.history import PostingHistory
from hiretide.operators.staging import ALL_FIELDS
from hiretide.sources.small import create_small_df

TAXONOMY = [
    ("Python", "language", r"\bpython\b", "high"),
    ("SQL", "language", r"\bsql\b", "high"),
    ("Spark", "engine", r"\b(py)?spark\b", "medium"),
]


def day(day_offset: int) -> date:
    """Return the date `day_offset` days after the base date. Day 0 is a Monday."""
    return date(2025, 1, 6) + timedelta(days=day_offset)


def make_timestamp(day_offset: int, hour: int = 6) -> datetime:
    return datetime.combine(day(day_offset), time(hour), UTC)


def to_compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def digest(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples."""
    columns = create_small_df(spark, [], schema).columns
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def job(job_id, title="Data Engineer", text="We use Python.", **fields) -> dict:
    """Build a job payload in the Ashby ATS format."""
    return {"id": job_id, "title": title, "descriptionPlain": text, **fields}


def make_envelope(
    day_offset: int, token: str, jobs: list, **overrides
) -> tuple[str, str]:
    """Build a (file path, JSON content) row for the landing folder."""
    content = {
        "company_name": token.title(),
        "company_token": token,
        "ats": "ashby",
        "segment": "retail",
        "snapshot_date": str(day(day_offset)),
        "fetched_at": make_timestamp(day_offset).isoformat(),
        "jobs": jobs,
    }
    return f"{day(day_offset)}/ashby__{token}.json", json.dumps(content | overrides)


def make_response(
    day_offset: int, token: str, jobs: list, hour=6, status=200, ats="ashby"
) -> tuple:
    """Build a fetch log row."""
    return (
        day(day_offset),
        make_timestamp(day_offset, hour),
        ats,
        token,
        status,
        json.dumps({"jobs": jobs}),
    )


class MarketBuilder:
    """Builds a test store's snapshots and payloads, one listing at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.snapshot_rows, self.payload_rows = [], []

    def lists(
        self,
        posting: dict,
        day_offsets,
        token="acme",
        ats="ashby",
        hour=6,
        copies=1,
        **company,
    ):
        """Add snapshots of a job on the given days, storing its payload `copies` times."""
        payload = to_compact_json(posting)
        job_id = posting.get("id")
        key = None if job_id is None else f"{token}:{job_id}"
        name = company.get("name", token.title())
        segment = company.get("segment", "retail")
        for day_offset in day_offsets:
            self.snapshot_rows.append(
                (
                    day(day_offset),
                    make_timestamp(day_offset, hour),
                    ats,
                    name,
                    token,
                    segment,
                )
                + (key and str(job_id), key, digest(payload))
            )
        payload_row = key, digest(payload), day(0), payload
        if key and payload_row not in self.payload_rows:
            self.payload_rows += [payload_row] * copies
        return self

    @property
    def snapshots(self) -> DataFrame:
        return make_df(self.spark, schemas.SNAPSHOTS, self.snapshot_rows)

    @property
    def payloads(self) -> DataFrame:
        return make_df(self.spark, schemas.PAYLOADS, self.payload_rows)

    def history(self, taxonomy=None, fields=ALL_FIELDS) -> PostingHistory:
        skills = (
            None
            if taxonomy is None
            else make_df(self.spark, schemas.TAXONOMY, taxonomy)
        )
        return PostingHistory(self.snapshots, self.payloads, skills, fields)
