"""Analyses that read only the published marts, avoiding re-parsing and re-tagging payloads."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.sql import date_literal
from hiretide.operators import demand, lifecycle, reports, skill_mix, summaries
from hiretide.operators.similarity import similar_postings
from hiretide.operators.skill_lists import with_skill_lists, count_skills_from_fact
from hiretide.operators.skill_shifts import explain_shifts
from hiretide.sources.parquet import ParquetTable
from hiretide.sources.small import collect_distinct_dates
from hiretide.sources.warehouse import Warehouse

# Derived input table: the posting dimension enriched with each posting's skill lists.
POSTINGS_WITH_SKILLS = "postings_with_skills"

# Maps each analysis name to its function and input tables.
ANALYSES: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "company_hiring_momentum": (demand.company_momentum, ["fct_posting_snapshot"]),
    "explain_skill_shifts": (
        explain_shifts,
        ["fct_posting_snapshot", "fct_posting_skill"],
    ),
    "family_counts": (reports.family_counts, ["dim_posting"]),
    "pay_bands": (demand.pay_bands, ["dim_posting"]),
    "posting_survival": (lifecycle.survival_curves, ["dim_posting"]),
    "repost_chains": (lifecycle.repost_chains, ["dim_posting"]),
    "role_demand": (demand.role_demand, ["fct_posting_snapshot"]),
    "role_reposts": (lifecycle.role_reposts, ["dim_posting"]),
    "seniority_levels": (reports.seniority_levels, ["dim_posting"]),
    "similar_postings": (similar_postings, [POSTINGS_WITH_SKILLS]),
    "skill_cooccurrence": (skill_mix.cooccurrence, [POSTINGS_WITH_SKILLS]),
    "time_to_fill": (lifecycle.time_to_fill, ["dim_posting"]),
    "top_companies": (reports.top_companies, ["dim_company"]),
    "weekly_hiring_totals": (demand.weekly_totals, ["fct_posting_snapshot"]),
}


def analyse(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one of `ANALYSES` on the current release. Fails if nothing has been published."""
    release, (analysis_fn, input_tables) = warehouse.current(), ANALYSES[name]

    def read_table(table_name: str) -> DataFrame:
        if table_name == POSTINGS_WITH_SKILLS:
            return with_skill_lists(
                read_table("dim_posting"),
                count_skills_from_fact(read_table("fct_posting_skill")),
            )
        return release.read(table_name)

    return analysis_fn(*map(read_table, input_tables))


def update_sketches(
    snapshots: DataFrame, table: ParquetTable, snapshot_date: date | None = None
) -> None:
    """Overwrite the sketches for `snapshot_date`, or for every date in `snapshots` if omitted."""
    df = (
        snapshots.filter(F.col("snapshot_date") == snapshot_date)
        if snapshot_date
        else snapshots
    )
    table.replace_dates(
        summaries.build_daily_sketches(df),
        [snapshot_date] if snapshot_date else collect_distinct_dates(df),
    )


def distinct_postings(
    table: ParquetTable, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Estimate distinct counts per segment from stored sketches, by week and overall (`all`)."""
    lower_bound, upper_bound = (
        date_literal(bound) if bound else "snapshot_date"
        for bound in (start_date, end_date)
    )
    sketches = table.read().filter(
        f"snapshot_date BETWEEN {lower_bound} AND {upper_bound}"
    )
    return summaries.estimate_distinct_per_period(sketches)
