"""Tests for reports and analyses on a dataset small enough to verify by hand."""

import pytest

from hiretide import schemas
from hiretide.operators import (
    demand,
    labels,
    lifecycle,
    marts,
    reports,
    skill_mix,
    storage,
    summaries,
)
from hiretide.operators.skill_lists import (
    postings_with_skills,
    count_skills_from_history,
)
from hiretide.operators.skill_shifts import explain_shifts
from hiretide.sources.scratch import materialize
from tests.building import (
    TAXONOMY,
    MarketBuilder,
    to_compact_json,
    day,
    digest,
    make_df,
    job,
    make_timestamp,
)
from tests.comparing import collect_sorted_rows

DATA = "data engineering"
PEOPLE = "people"
SALES = "sales"


def make_compensation_fields(pay_band):
    return {"compensation": {"compensationTierSummary": pay_band}}


FIRST_JOB = job(
    1,
    text="Python, SQL",
    location="Oslo",
    isRemote=True,
    **make_compensation_fields("$100K-$120K"),
)


@pytest.fixture(scope="module")
def history(spark):
    """Build a history spanning two weeks (days 0 and 1, then day 7), with eight postings open on day 7."""
    market = MarketBuilder(spark).lists(FIRST_JOB, [0, 1, 7])
    market.lists(
        job(
            2, text="Python", location="Rome", **make_compensation_fields("$90K-$131K")
        ),
        [0, 1],
    )
    market.lists(job(3, "Recruiter", "SQL", publishedAt="2025-01-01"), [0])
    market.lists(job(4, text="Nothing", location="Oslo"), [1])
    market.lists(
        job(1, "Senior Recruiter", "Spark", publishedAt="2025-01-06"), [0, 1, 7], "bolt"
    )
    for posting_id in range(6):
        market.lists(job(posting_id, "Sales Intern", "Nothing"), [7], "crow")
    return market.history(TAXONOMY).parsed_once()


@pytest.fixture(scope="module")
def built(history):
    return {
        name: materialize(build_mart(history))
        for name, build_mart in marts.MART_BUILDERS.items()
    }


def test_market_summary_rounds_half_up(built):
    tables = built["dim_posting"], built["dim_company"], built["fct_posting_snapshot"]
    assert collect_sorted_rows(reports.build_market_summary(*tables)) == [
        (8, 3, 3, day(7), 3, 13, 13)
    ]


def test_rankings_break_ties_by_name_including_at_top_n_cutoff(built, history):
    expected_families = [(DATA, 2, 1, 16.7), (PEOPLE, 3, 1, 16.7), (SALES, 1, 6, 100)]
    assert (
        collect_sorted_rows(reports.family_counts(built["dim_posting"]))
        == expected_families
    )
    expected_levels = [("intern", 1, 6), ("senior", 2, 1), ("unspecified", 3, 1)]
    assert (
        collect_sorted_rows(reports.seniority_levels(built["dim_posting"]))
        == expected_levels
    )
    expected_companies = [
        (1, "crow", "Crow", 6, 0, 0),
        (2, "acme", "Acme", 1, 100, 100),
    ]
    assert (
        collect_sorted_rows(reports.top_companies(built["dim_company"], 2))
        == expected_companies
    )

    skill_counts = count_skills_from_history(history)
    expected_counts = [("Python", 5, 1), ("SQL", 4, 1), ("Spark", 3, 1)]
    assert (
        collect_sorted_rows(reports.compute_skill_counts(skill_counts, day(7)))
        == expected_counts
    )
    assert collect_sorted_rows(reports.get_top_skills(skill_counts, count=2)) == [
        (1, "Python", 5),
        (2, "SQL", 4),
    ]
    assert collect_sorted_rows(reports.get_top_skills(skill_counts, day(7), 2)) == [
        (1, "Python", 1),
        (2, "SQL", 1),
    ]


def test_demand_counts_role_with_multiple_postings_once(built, history):
    date_filter = f"snapshot_date = '{day(1)}'"
    roles = demand.role_demand(built["fct_posting_snapshot"]).filter(date_filter)
    assert collect_sorted_rows(roles) == [
        (day(1), DATA, 3, 1, 0.5),
        (day(1), PEOPLE, 1, 1, 0.5),
    ]
    fanout = demand.compute_role_fanout(history.counted()).filter(date_filter)
    assert [row[3:] for row in collect_sorted_rows(fanout)] == [
        ("data engineer", 3, 2, True),
        ("senior recruiter", 1, 0, False),
    ]
    weekly_totals = demand.weekly_totals(built["fct_posting_snapshot"])
    assert collect_sorted_rows(
        weekly_totals.filter("job_family = 'all' AND seniority_band = 'all'")
    ) == [
        (day(0), "all", "all", 8, 5, 5, 3, 2, 2 / 8, 4 / 8),
        (day(7), "all", "all", 8, 3, 8, 3, 3, 1 / 8, 1 / 8),
    ]


def test_momentum_uses_company_trailing_average_and_ranks_ties_equally(built):
    momentum = demand.company_momentum(built["fct_posting_snapshot"])
    assert collect_sorted_rows(momentum.filter("company_token != 'crow'")) == [
        ("acme", day(0), 2, 2, 1, 1),
        ("acme", day(1), 1, 1.5, 1 / 1.5, 1),
        ("acme", day(7), 1, 4 / 3, 0.75, 1),
        ("bolt", day(0), 1, 1, 1, 2),
        ("bolt", day(1), 1, 1, 1, 1),
        ("bolt", day(7), 1, 1, 1, 1),
    ]


def test_median_of_two_values_is_their_mean(built):
    expected_bands = [("$", DATA, "unspecified", 2, 90, 131, 110.25)]
    assert collect_sorted_rows(demand.pay_bands(built["dim_posting"])) == expected_bands
    expected_time_to_fill = [(DATA, 2, 0.5, 0.5), (PEOPLE, 1, 0, 0)]
    assert (
        collect_sorted_rows(lifecycle.time_to_fill(built["dim_posting"]))
        == expected_time_to_fill
    )


def test_age_quantiles_and_frequent_titles(history):
    expected_ages = [(day(0), PEOPLE, 3, 1, 5, 5), (day(7), PEOPLE, 1, 7, 7, 7)]
    assert (
        collect_sorted_rows(summaries.compute_age_quantiles(history.counted()))
        == expected_ages
    )
    expected_titles = [
        ("data engineer", 6),
        ("sales intern", 6),
        ("senior recruiter", 3),
    ]
    assert (
        collect_sorted_rows(summaries.find_frequent_titles(history, one_in=15))
        == expected_titles
    )
    assert summaries.find_frequent_titles(history, one_in=16).count() == 4


def test_family_profile_measures_skill_lift_over_market(history):
    profiles = skill_mix.build_family_profiles(
        postings_with_skills(history.latest_day()), count=1
    )
    assert collect_sorted_rows(profiles) == [
        (DATA, 1, "Python", 1, 1, 8),
        (PEOPLE, 1, "Spark", 1, 1, 8),
    ]


def test_skill_shifts_use_companies_present_in_both_weeks(built):
    shifts = collect_sorted_rows(
        explain_shifts(built["fct_posting_snapshot"], built["fct_posting_skill"])
    )
    assert shifts == [
        (day(7), "Python", 1, 1, 1 / 3, 1 / 2, 1 / 2),
        (day(7), "SQL", 2, 1, 2 / 3, 1 / 2, 3 / 4),
        (day(7), "Spark", 1, 1, 1 / 3, 1 / 2, 1 / 4),
    ]


def test_taxonomy_audit_uses_latest_review_and_sampling_skips_reviewed_versions(
    spark, history
):
    version_key = "acme:1", digest(to_compact_json(FIRST_JOB))
    old = (1, *version_key, make_timestamp(0), ["SQL"], None)
    new = (2, *version_key, make_timestamp(1), ["Python"], ["Go"])
    reviews = make_df(spark, schemas.SKILL_REVIEWS, [old, new])
    assert collect_sorted_rows(
        labels.audit_taxonomy(history.payloads, history.taxonomy, reviews)
    ) == [
        ("Go", False, 0, 0, 1, None, 0),
        ("Python", True, 1, 0, 0, 1, 1),
        ("SQL", True, 0, 1, 0, 0, None),
        ("Spark", True, 0, 0, 0, None, None),
    ]
    sample = labels.sample_for_labelling(
        marts.posting_states(history.latest_day()), reviews
    )
    expected_key = min((f"crow:{posting_id}" for posting_id in range(6)), key=digest)
    assert collect_sorted_rows(sample, "posting_key", "family_roles") == [
        ("bolt:1", 1),
        (expected_key, 1),
    ]


def test_store_growth_and_field_drift(market):
    market.lists({"id": 1}, [0, 1]).lists({"id": "é", "team": None}, [1])
    assert collect_sorted_rows(
        storage.compute_store_growth(market.snapshots, market.payloads)
    ) == [
        (day(0), 1, 2, 8 + 23, 8, 8 + 23),
        (day(1), 2, 0, 0, 8 + 23, 8 + 23),
    ]
    assert collect_sorted_rows(
        storage.compute_field_drift(market.snapshots, market.payloads)
    ) == [
        ("ashby", "id", "number", 1, day(0), day(1), 0.5),
        ("ashby", "id", "string", 1, day(1), day(1), 0.5),
        ("ashby", "team", "null", 1, day(1), day(1), 0.5),
    ]
