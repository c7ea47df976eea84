"""Queries for the public report and posting search."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import marts, reports, search
from hiretide.operators.skill_lists import (
    build_all_skill_lists,
    count_skills_from_history,
)
from hiretide.plans.build import build_marts
from hiretide.plans.report import FEED_SCHEMA, PANEL_SCHEMA, export_feed, export_report
from hiretide.queries.common import (
    TITLE_ONLY,
    create_scratch_workspace,
    build_postings,
    load_history,
)
from hiretide.sources.editions import VersionedFolder
from hiretide.sources.exports import read_json_lines
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import new_scratch_folder


def build_report_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the marts, export the report data and return its three bar chart panels."""
    workspace = create_scratch_workspace(spark)
    build_marts(load_history(spark, sf_dir, skills=True), workspace.warehouse)
    export_report(workspace.warehouse, workspace.site)
    panels = read_json_lines(spark, f"{workspace.site.current()}/panels", PANEL_SCHEMA)
    return panels.drop("is_safe")


def export_feed_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feed as JSON Lines and return the parsed rows with a safe-to-embed flag."""
    output_folder = VersionedFolder(spark, new_scratch_folder(spark, "feed"))
    export_feed(open_posting_feed(spark, sf_dir), output_folder)
    return read_json_lines(spark, output_folder.current(), FEED_SCHEMA)


def posting_skill_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's sorted skill lists, both all-time and as last seen."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    return build_all_skill_lists(history).drop("last_seen_date")


def open_posting_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all open postings with their skills across all snapshot dates."""
    return reports.build_feed_from_history(load_history(spark, sf_dir, skills=True))


def current_posting_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all open postings with their current skills, deduplicated."""
    return reports.build_feed_from_history(
        load_history(spark, sf_dir, skills=True), "current"
    )


def market_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute headline metrics for the job market."""
    history = load_history(spark, sf_dir).parsed_once()
    latest_snapshot = history.latest_day()
    return reports.build_market_summary(
        marts.dim_posting(latest_snapshot),
        marts.dim_company(latest_snapshot),
        marts.build_listings(history.counted()),
    )


def family_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count open postings per job family, in descending order."""
    latest_snapshot = load_history(spark, sf_dir, TITLE_ONLY).latest_day()
    return reports.family_counts(build_postings(latest_snapshot.narrowed()))


def seniority_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seniority bands of open postings, ordered by career level."""
    latest_snapshot = load_history(spark, sf_dir, TITLE_ONLY).latest_day()
    return reports.seniority_levels(build_postings(latest_snapshot.narrowed()))


def skill_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute demand per skill, both all-time and on the latest snapshot date."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    return reports.compute_skill_counts(
        count_skills_from_history(history), history.latest_date
    )


def top_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 16 most requested skills across all snapshot dates."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    return reports.get_top_skills(count_skills_from_history(history))


def current_top_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 16 skills by number of open postings."""
    latest_snapshot = load_history(spark, sf_dir, TITLE_ONLY, skills=True).latest_day()
    return reports.get_top_skills(
        count_skills_from_history(latest_snapshot.narrowed()),
        latest_snapshot.latest_date,
    )


def top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 12 companies by number of open postings."""
    return reports.top_companies(marts.dim_company(load_history(spark, sf_dir)))


def posting_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all open postings that match each saved search."""
    searches = InputReader(spark, sf_dir).read("saved_searches")
    matches = search.run_searches(open_posting_feed(spark, sf_dir), searches)
    return matches.selectExpr(
        "search_id", "posting_key", "company", "title", "location"
    )


def search_result_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page of results for each saved search, with the total match count."""
    searches = InputReader(spark, sf_dir).read("saved_searches")
    return search.get_first_pages(open_posting_feed(spark, sf_dir), searches)
