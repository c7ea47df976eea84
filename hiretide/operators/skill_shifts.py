"""Decompose week-over-week changes in a skill's share of roles into job mix and demand effects."""

from itertools import pairwise

from pyspark.sql import DataFrame

from hiretide.functions.dates import week_start
from hiretide.functions.sql import collection_literal, to_columns
from hiretide.sources.scratch import materialize, materialize_lookup
from hiretide.sources.small import collect_distinct_dates

_ROLE_KEY = ["company_token", "requisition_key"]
_WEEK_EXPR = week_start("snapshot_date") + " AS week"


def explain_shifts(snapshot_fact: DataFrame, skill_fact: DataFrame) -> DataFrame:
    """Return current and previous role counts and shares, and `share_expected`, per week and skill.

    Only companies with roles in both weeks are compared, so a new or failed job board does not
    affect the result. `share_expected` is the share if every job family still requested the skill
    at its previous rate. New families are assumed to request it at the previous overall rate.
    """
    weekly_listings = materialize(
        _aggregate_listings_by_week(snapshot_fact.dropna(subset=_ROLE_KEY)), "zstd"
    )
    role_counts = _count_distinct_roles(
        _assign_week_comparisons(weekly_listings), skill_fact
    ).selectExpr(
        "job_family",
        "skill",
        "stack(2, as_later, 0L, roles, as_earlier, roles, 0L) AS (week_start, before, after)",
    )
    sums = to_columns("sum(before) AS before", "sum(after) AS after")
    family_counts = (
        role_counts.filter("week_start IS NOT NULL")
        .groupBy("week_start", "job_family", "skill")
        .agg(*sums)
    )
    family_window = "OVER (PARTITION BY week_start, job_family)"
    week_window = "OVER (PARTITION BY week_start)"
    # After aggregation, rows per week are bounded by taxonomy size times the number of job families.
    with_totals = family_counts.selectExpr(
        "*",
        f"max(before) {family_window} AS family_before",
        f"max(after) {family_window} AS family_after",
        f"sum(IF(skill IS NULL, before, 0)) {week_window} AS all_before",
        f"sum(IF(skill IS NULL, after, 0)) {week_window} AS all_after",
        f"sum(IF(skill IS NULL AND before = 0, after, 0)) {week_window} AS in_new_families",
    )
    expected_roles_expr = (
        "nvl(sum(family_after * try_divide(before, family_before)), 0) AS carried"
    )
    return (
        with_totals.filter("skill IS NOT NULL")
        .groupBy("week_start", "skill", "all_before", "all_after", "in_new_families")
        .agg(*sums, *to_columns(expected_roles_expr))
        .selectExpr(
            "week_start",
            "skill",
            "before AS roles_before",
            "after AS roles_after",
            "before / all_before AS share_before",
            "after / all_after AS share_after",
            "(carried + in_new_families * share_before) / all_after AS share_expected",
        )
    )


def _assign_week_comparisons(weekly_listings: DataFrame) -> DataFrame:
    """Label listings with the comparisons they belong to, as the later week, the earlier or both.

    `as_later` and `as_earlier` identify a comparison by its later week, and are null if the company
    has no listings in the other week. Listings that belong to no comparison are dropped.
    """
    company_weeks = materialize_lookup(
        weekly_listings.select("company_token", "week")
        .distinct()
        .groupBy("company_token")
        .agg(*to_columns("collect_set(week) AS weeks"))
    )
    week_pairs = list(
        pairwise(
            collect_distinct_dates(
                company_weeks.selectExpr("explode(weeks) AS week"), "week"
            )
        )
    )
    previous_week, next_week = (
        collection_literal(week_map, "MAP<STRING, DATE>") + "[string(week)]"
        for week_map in (
            {str(later): earlier for earlier, later in week_pairs},
            {str(earlier): later for earlier, later in week_pairs},
        )
    )
    return (
        weekly_listings.join(company_weeks, "company_token")
        .selectExpr(
            "* EXCEPT (weeks)",
            f"IF(array_contains(weeks, {previous_week}), week, NULL) AS as_later",
            f"IF(array_contains(weeks, {next_week}), {next_week}, NULL) AS as_earlier",
        )
        .dropna(how="all", subset=["as_later", "as_earlier"])
    )


def _count_distinct_roles(
    weekly_listings: DataFrame, skill_fact: DataFrame
) -> DataFrame:
    """Count distinct `roles` per comparison pair, family and skill. A null skill holds the total.

    Skills are shuffled as bitmasks, 64 per `block`. Bit 0 is reserved and set for every role.
    """
    # The taxonomy bounds this window. Common skills come first, so most postings need one block.
    skill_id_expr = "row_number() OVER (ORDER BY count DESC, skill) AS number"
    skill_frequencies = skill_fact.filter("skill IS NOT NULL").groupBy("skill").count()
    skill_ids = materialize_lookup(skill_frequencies.selectExpr("skill", skill_id_expr))
    weekly_skills = _aggregate_skills_by_week(skill_fact.join(skill_ids, "skill"))
    skill_mask = " | ".join(
        f"IF(getbit(days, {day}) = 1, by_day[{day}], 0L)" for day in range(7)
    )
    group_keys = ["as_later", "as_earlier", "job_family"]
    blocks_expr = (
        f"stack(2, 0, 1L, nvl(block, 0), nvl({skill_mask}, 0L)) AS (block, bits)"
    )
    return (
        weekly_listings.join(weekly_skills, ["posting_key", "week"], "left")
        .selectExpr(*group_keys, *_ROLE_KEY, blocks_expr)
        .groupBy(*group_keys, *_ROLE_KEY, "block")
        .agg(*to_columns("bit_or(bits) AS bits"))
        .selectExpr(*group_keys, "block", "bits", "explode(sequence(0, 63)) AS place")
        .filter("getbit(bits, place) = 1")
        .groupBy(*group_keys, *to_columns("64 * block + place AS number"))
        .agg(*to_columns("count(*) AS roles"))
        .join(skill_ids, "number", "left")
    )


def _aggregate_listings_by_week(snapshot_fact: DataFrame) -> DataFrame:
    """Aggregate daily listings by week before any join, keeping the weekdays as a bitmask."""
    return snapshot_fact.groupBy(
        "posting_key", *_ROLE_KEY, "job_family", *to_columns(_WEEK_EXPR)
    ).agg(*to_columns("bit_or(shiftleft(1, weekday(snapshot_date))) AS days"))


def _aggregate_skills_by_week(indexed_skills: DataFrame) -> DataFrame:
    """Build one skill bitmask per weekday for each posting, week and block of skills."""
    daily_masks = ", ".join(
        f"bit_or(IF(weekday = {day}, shiftleft(1L, number % 64), 0L))"
        for day in range(7)
    )
    return (
        indexed_skills.selectExpr("*", _WEEK_EXPR, "weekday(snapshot_date) AS weekday")
        .groupBy("posting_key", "week", *to_columns("int(number DIV 64) AS block"))
        .agg(*to_columns(f"array({daily_masks}) AS by_day"))
    )
