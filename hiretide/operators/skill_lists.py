"""Build sorted skill lists for each posting.

Skill reports start from *skill counts*: one row per posting and skill, with the number of
`fact_rows` and their `last_date`. The counts can be computed from the published skill fact, or
directly from the history without expanding it to one row per day and skill.
"""

from typing import Literal

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns
from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import posting_states

# `history` counts a skill once per fact row on any date, `current` once if it is still listed.
SkillScope = Literal["history", "current"]


def count_skills_from_fact(skill_fact: DataFrame) -> DataFrame:
    """Compute per-posting skill counts from `fct_posting_skill`."""
    return skill_fact.groupBy("posting_key", "skill").agg(
        *to_columns("count(*) AS fact_rows", "max(snapshot_date) AS last_date")
    )


def count_skills_from_history(history: PostingHistory) -> DataFrame:
    """Compute per-posting skill counts from a history, which must have a taxonomy."""
    return _tallies(history, "explode")


def with_skill_lists(postings: DataFrame, skill_counts: DataFrame) -> DataFrame:
    """Add two sorted skill lists to postings, which must have a `last_seen_date` column.

    `skills_history` repeats a skill once per fact row. `skill_set` has the last day's distinct skills.
    """
    joined = postings.join(
        _collect_counts_per_posting(skill_counts), "posting_key", "left"
    )
    return joined.selectExpr("* EXCEPT (tallies)", *_SKILL_LIST_EXPRS)


def build_all_skill_lists(history: PostingHistory) -> DataFrame:
    """Return the skill lists of every posting in a history, with no attribute but `last_seen_date`."""
    # A version without skills yields a null-skill row, which preserves its last date.
    return (
        _collect_counts_per_posting(_tallies(history, "explode_outer"))
        .selectExpr(
            "posting_key",
            "array_max(tallies.last_date) AS last_seen_date",
            "filter(tallies, tally -> tally.skill IS NOT NULL) AS tallies",
        )
        .selectExpr("* EXCEPT (tallies)", *_SKILL_LIST_EXPRS)
    )


def postings_with_skills(history: PostingHistory) -> DataFrame:
    """Return every posting with its role, labels, dates and `skill_set`."""
    parsed = history.parsed_once()
    skill_sets = build_all_skill_lists(parsed).selectExpr("posting_key", "skill_set")
    return posting_states(parsed).join(skill_sets, "posting_key")


_SKILL_LIST_EXPRS = [
    """flatten(transform(
        nvl(tallies, array()), tally -> array_repeat(tally.skill, int(tally.fact_rows))
    )) AS skills_history""",
    "filter(nvl(tallies, array()), tally -> tally.last_date = last_seen_date).skill AS skill_set",
]


def _tallies(history: PostingHistory, explode_fn: str) -> DataFrame:
    return (
        history.per_version("count(*) AS fact_rows", "max(snapshot_date) AS last_date")
        .selectExpr(
            "posting_key",
            f"{explode_fn}(matches.skill) AS skill",
            "fact_rows",
            "last_date",
        )
        .groupBy("posting_key", "skill")
        .agg(*to_columns("sum(fact_rows) AS fact_rows", "max(last_date) AS last_date"))
    )


def _collect_counts_per_posting(skill_counts: DataFrame) -> DataFrame:
    """Collect each posting's counts into an array. With one row per skill, the taxonomy bounds it."""
    return skill_counts.groupBy("posting_key").agg(
        *to_columns(
            "sort_array(collect_list(struct(skill, fact_rows, last_date))) AS tallies"
        )
    )
