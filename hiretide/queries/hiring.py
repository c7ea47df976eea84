"""Queries for hiring trends and the lifecycle of postings and roles."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import demand, lifecycle, marts, summaries
from hiretide.plans.analyses import distinct_postings, update_sketches
from hiretide.queries.common import (
    TITLE_ONLY,
    create_scratch_workspace,
    build_postings,
    load_history,
)
from hiretide.sources.inputs import InputReader


def role_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily listings and roles per job family."""
    history = load_history(spark, sf_dir, marts.LISTING_FIELDS)
    return demand.role_demand(marts.build_listings(history.counted()))


def role_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listings and locations per role and day."""
    history = load_history(spark, sf_dir, ["location_raw", "is_remote"])
    return demand.compute_role_fanout(history.counted())


def company_hiring_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each company's daily open roles with its recent average and the market."""
    return demand.company_momentum(load_history(spark, sf_dir, TITLE_ONLY).counted())


def weekly_hiring_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weekly hiring by job family and seniority, including all subtotals."""
    history = load_history(spark, sf_dir, marts.LISTING_FIELDS)
    return demand.weekly_totals(marts.build_listings(history.counted()))


def pay_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize published pay by currency, job family and seniority."""
    history = load_history(spark, sf_dir, ["compensation_summary"])
    return demand.pay_bands(marts.posting_states(history))


def time_to_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how long closed postings stayed open, per job family."""
    return lifecycle.time_to_fill(
        build_postings(load_history(spark, sf_dir, TITLE_ONLY))
    )


def posting_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute survival curves per job family: the share of postings still open after N days."""
    return lifecycle.survival_curves(
        build_postings(load_history(spark, sf_dir, TITLE_ONLY))
    )


def posting_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each edit to an open posting, with the fields that changed."""
    return lifecycle.posting_edits(
        load_history(spark, sf_dir, lifecycle.WATCHED_FIELDS)
    )


def role_reposts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find postings that are reposts of a recently closed role."""
    history = load_history(spark, sf_dir, ["location_raw"])
    return lifecycle.role_reposts(marts.posting_states(history))


def repost_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how long each posting's role has been advertised across reposts."""
    history = load_history(spark, sf_dir, ["location_raw"])
    return lifecycle.repost_chains(marts.posting_states(history))


def role_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group postings that belong to the same role across title changes."""
    return lifecycle.build_role_lineage(load_history(spark, sf_dir, TITLE_ONLY))


def approx_distinct_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct postings and versions per segment and period from stored daily sketches."""
    sketches = create_scratch_workspace(spark).sketches
    update_sketches(InputReader(spark, sf_dir).read("store_snapshots"), sketches)
    return distinct_postings(sketches)


def approx_posting_age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate age quantiles of listed postings per week and job family."""
    return summaries.compute_age_quantiles(
        load_history(spark, sf_dir, ["published_at"]).counted()
    )


def approx_frequent_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequently listed titles across the market."""
    return summaries.find_frequent_titles(load_history(spark, sf_dir, TITLE_ONLY))
