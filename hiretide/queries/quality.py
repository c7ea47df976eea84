"""Warehouse data quality checks. A check passes when it returns no rows."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import marts, quality
from hiretide.plans.build import build_if_checks_pass
from hiretide.queries.common import (
    create_scratch_workspace,
    load_history,
    build_warehouse_tables,
)
from hiretide.sources.inputs import InputReader


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the marts, publish them only if all checks pass, and return one row per check."""
    history = load_history(spark, sf_dir, skills=True)
    gate_result = build_if_checks_pass(
        history, create_scratch_workspace(spark).warehouse
    )
    return gate_result.report.selectExpr("*", f"{gate_result.passed} AS published")


def check_required_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return quality.missing_values(build_warehouse_tables(spark, sf_dir))


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate primary keys."""
    history = load_history(spark, sf_dir)
    return quality.repeated_keys(
        {
            "dim_company": marts.dim_company(history),
            "dim_posting": marts.dim_posting(history),
            "skills": InputReader(spark, sf_dir).read("skills"),
        }
    )


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find categorical values that are not in their column's accepted list."""
    return quality.unknown_labels(build_warehouse_tables(spark, sf_dir))


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return quality.broken_links(build_warehouse_tables(spark, sf_dir))


def check_posting_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicates at the snapshot fact table's (posting, day) grain."""
    listings = marts.build_listings(load_history(spark, sf_dir).unified())
    return quality.repeated_grain(listings, quality.GRAINS["fct_posting_snapshot"])


def check_skill_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicates at the skill fact table's (posting, day, skill) grain."""
    skill_fact = marts.fct_posting_skill(
        load_history(spark, sf_dir, skills=True).unified()
    )
    return quality.repeated_grain(skill_fact, quality.GRAINS["fct_posting_skill"])
