"""Queries for the staged postings and the four marts."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.functions.sql import quoted
from hiretide.operators import marts, staging
from hiretide.queries.common import load_history
from hiretide.schemas import STAGED_COLUMNS, UNIFIED_COLUMNS
from hiretide.sources.inputs import InputReader


def stg_greenhouse_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily Greenhouse postings in the common staging schema."""
    return _stage_vendor_postings(spark, sf_dir, "greenhouse")


def stg_ashby_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily Ashby postings in the common staging schema."""
    return _stage_vendor_postings(spark, sf_dir, "ashby")


def unified_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return supported vendors' daily postings with role key, seniority, leadership and family."""
    return (
        load_history(spark, sf_dir, staging.ALL_FIELDS)
        .unified()
        .selectExpr(*UNIFIED_COLUMNS)
    )


def html_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert every HTML description in the store to plain text."""
    return staging.extract_html_descriptions(
        InputReader(spark, sf_dir).read_for_parsing("store_payloads")
    )


def title_seniority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct title with its seniority band."""
    return _read_distinct_titles(spark, sf_dir).selectExpr("title", "seniority_band")


def title_leadership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct title with its people-leadership flag."""
    return _read_distinct_titles(spark, sf_dir).selectExpr(
        "title", "is_people_leadership"
    )


def title_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct title with its job family."""
    return _read_distinct_titles(spark, sf_dir).selectExpr("title", "job_family")


def dim_posting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per posting ever observed, with its latest attributes and lifecycle."""
    return marts.dim_posting(load_history(spark, sf_dir))


def dim_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's hiring profile as of the latest snapshot date."""
    return marts.dim_company(load_history(spark, sf_dir))


def fct_posting_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per titled posting and day, weighted so that each role counts once."""
    history = load_history(spark, sf_dir, marts.LISTING_FIELDS).parsed_once()
    return marts.fct_posting_snapshot(marts.build_listings(history.unified()))


def fct_posting_skill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per posting, day and skill mentioned in the description."""
    history = load_history(spark, sf_dir, ["is_remote"], skills=True)
    return marts.fct_posting_skill(history.unified())


def _stage_vendor_postings(spark: SparkSession, sf_dir: str, vendor: str) -> DataFrame:
    history = load_history(spark, sf_dir, staging.ALL_FIELDS)
    vendor_history = history.with_snapshots(
        history.snapshots.filter(f"ats = {quoted(vendor)}")
    )
    return vendor_history.narrowed().unified().selectExpr(*STAGED_COLUMNS)


def _read_distinct_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging.get_distinct_titles(
        InputReader(spark, sf_dir).read_for_parsing("store_payloads")
    )
