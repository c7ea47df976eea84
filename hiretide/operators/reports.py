"""Datasets for the public report: the open postings feed, summary metrics and rankings."""

from datetime import date

from pyspark.sql import DataFrame

from hiretide.functions.dates import utc_date
from hiretide.functions.numbers import percentage
from hiretide.functions.sql import collection_literal, date_literal, to_columns, quoted
from hiretide.functions.titles import JOB_FAMILIES, SENIORITY_BANDS
from hiretide.operators.grouping import top_n
from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import posting_states, with_lifecycle
from hiretide.operators.skill_lists import (
    SkillScope,
    with_skill_lists,
    count_skills_from_history,
)

TOP_SKILLS = 16
TOP_COMPANIES = 12


def build_open_feed(
    dim_posting: DataFrame, skill_counts: DataFrame, scope: SkillScope = "history"
) -> DataFrame:
    """Return all open postings with their skills, using the report's column names."""
    skills_column = {"history": "skills_history", "current": "skill_set"}[scope]
    return with_skill_lists(dim_posting.filter("is_open"), skill_counts).selectExpr(
        "posting_key",
        "company_name AS company",
        "title",
        "job_family AS family",
        "seniority_band AS seniority",
        "nvl(location_raw, '') AS location",
        "is_remote AS remote",
        "nvl(compensation_summary, '') AS pay",
        "job_url AS url",
        utc_date("published_at") + " AS published",
        "days_since_published AS age",
        f"{skills_column} AS skills",
    )


def build_feed_from_history(
    history: PostingHistory, scope: SkillScope = "history"
) -> DataFrame:
    """Like `build_open_feed`, but without a warehouse. Only open postings are parsed and tagged."""
    latest = history.latest_day().narrowed(["posting_key"]).parsed_once()
    scoped_history = (
        latest.with_snapshots(history.snapshots) if scope == "history" else latest
    )
    postings = with_lifecycle(posting_states(latest), history.latest_date)
    return build_open_feed(postings, count_skills_from_history(scoped_history), scope)


def build_market_summary(
    dim_posting: DataFrame, dim_company: DataFrame, snapshot_fact: DataFrame
) -> DataFrame:
    """Return one row of summary metrics. `snapshot_fact` may be weighted or unweighted."""
    aggregates = [
        dim_posting.filter("is_open").selectExpr(
            "count(*) AS postings",
            "count(DISTINCT requisition_key) AS roles",
            f"int({percentage('count_if(is_remote)', 'count(*)', 0)}) AS pct_remote",
            f"int({percentage('count_if(has_disclosed_pay)', 'count(*)', 0)}) AS pct_pay",
        ),
        dim_company.selectExpr("count(*) AS companies"),
        snapshot_fact.selectExpr(
            "max(snapshot_date) AS as_of", "count(DISTINCT snapshot_date) AS snapshots"
        ),
    ]
    combined = (
        aggregates[0].unionByName(aggregates[1], True).unionByName(aggregates[2], True)
    )
    metrics = [
        "postings",
        "roles",
        "companies",
        "as_of",
        "snapshots",
        "pct_remote",
        "pct_pay",
    ]
    return combined.selectExpr(*(f"max({metric}) AS {metric}" for metric in metrics))


def family_counts(dim_posting: DataFrame) -> DataFrame:
    """Count open postings per job family, in descending order, with bar lengths."""
    counts = _count_open_postings_by(dim_posting, "job_family", "family")
    ranked = top_n(counts, len(JOB_FAMILIES), "postings", "family")
    return _with_bar_pct(ranked.selectExpr("family", "position", "postings"))


def seniority_levels(dim_posting: DataFrame) -> DataFrame:
    """Return the seniority bands that have open postings, in career order."""
    band_index = f"array_position({collection_literal(list(SENIORITY_BANDS), 'ARRAY<STRING>')}, seniority)"
    counts = _count_open_postings_by(dim_posting, "seniority_band", "seniority")
    ranked = top_n(counts, len(SENIORITY_BANDS), f"(-{band_index})")
    return ranked.selectExpr("seniority", "position", "postings")


def compute_skill_counts(
    skill_counts: DataFrame, latest_date: date | None
) -> DataFrame:
    """Aggregate total posting-days (`postings`) and `open_postings` on `latest_date` per skill."""
    return skill_counts.groupBy("skill").agg(
        *to_columns(
            "sum(fact_rows) AS postings",
            f"count_if(last_date = {date_literal(latest_date)}) AS open_postings",
        )
    )


def get_top_skills(
    skill_counts: DataFrame, latest_date: date | None = None, count: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills by posting-days, or by open postings if `latest_date` is given."""
    measure = "open_postings" if latest_date else "postings"
    demand = compute_skill_counts(skill_counts, latest_date).selectExpr(
        "skill", f"{measure} AS postings"
    )
    return top_n(demand.filter("postings > 0"), count, "postings", "skill")


def top_companies(dim_company: DataFrame, count: int = TOP_COMPANIES) -> DataFrame:
    """Return the companies with the most open postings."""
    ranked = top_n(
        dim_company, count, "open_postings", "company_name", "company_token", "segment"
    )
    return ranked.selectExpr(
        "position",
        "company_token",
        "company_name AS company",
        "open_postings AS postings",
        "pct_with_pay_disclosed AS pay",
        "pct_remote AS remote",
    )


def build_bar_panel(ranking: DataFrame, panel: str, label: str) -> DataFrame:
    """Format a small ranking as bar chart rows, each sized as a percentage of the longest bar."""
    columns = [f"{quoted(panel)} AS panel", "position", f"{label} AS label", "postings"]
    return _with_bar_pct(ranking.selectExpr(*columns))


def _with_bar_pct(ranking: DataFrame) -> DataFrame:
    """Add `bar_pct` to a small ranking that has already been limited by `top_n`."""
    return (
        ranking.selectExpr(
            "greatest(max(postings), 1) AS longest", "collect_list(struct(*)) bars"
        )
        .selectExpr("inline(bars)", "longest")
        .selectExpr(*ranking.columns, percentage("postings", "longest") + " AS bar_pct")
    )


def _count_open_postings_by(
    dim_posting: DataFrame, column: str, alias: str
) -> DataFrame:
    labels = dim_posting.filter("is_open").selectExpr(f"{column} AS {alias}")
    return labels.groupBy(alias).agg(*to_columns("count(*) AS postings"))
