from hiretide.operators import marts, reports
from hiretide.operators.skill_lists import (
    build_all_skill_lists,
    count_skills_from_fact,
    count_skills_from_history,
)
from tests.building import TAXONOMY, day, digest, job
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_payloads_are_parsed_with_vendor_specific_json_paths(market):
    payload = {
        "id": 1,
        "title": " Data Analyst II",
        "location": {"name": "Remote - US"},
        "departments": [{"name": "Data"}, {"name": "Ignored"}],
        "first_published": "1970-01-01T00:00:00-01:00",
        "content": "&lt;p&gt;Python and &lt;b&gt;SQL&lt;/b&gt;&lt;/p&gt;",
        "department": "Finance",
        "descriptionPlain": "\u00a0Plain\n",
        "compensation": {"compensationTierSummary": ""},
    }
    for ats in ("greenhouse", "ashby", "inhouse"):
        market.lists(payload, [0], ats=ats)
    actual = collect_sorted_rows(
        market.history().unified(),
        *"ats location_raw department unix_seconds(published_at) compensation_summary".split(),
        *"is_remote description_text requisition_key".split(),
    )
    requisition_key = digest("acme|data analyst ii")
    assert actual == [
        (
            "ashby",
            '{"name":"Remote - US"}',
            "Finance",
            None,
            "",
            False,
            "Plain\n",
            requisition_key,
        ),
        (
            "greenhouse",
            "Remote - US",
            "Data",
            3600,
            None,
            True,
            "Python and SQL",
            requisition_key,
        ),
    ]


def test_malformed_field_does_not_affect_other_fields(market):
    malformed_fields = dict(
        title=1e-07, location="Paris", departments=[], updated_at="2025", content=" "
    )
    market.lists({"id": 1, **malformed_fields}, [0], ats="greenhouse")
    market.lists(
        {"id": 2, "location": {"name": None}, "departments": ["x"]},
        [0],
        ats="greenhouse",
    )
    columns = (
        "title location_raw department updated_at is_remote description_text".split()
    )
    assert collect_sorted_rows(market.history().unified(), *columns) == [
        ("1e-07", None, None, None, False, None),
        (None, None, None, None, False, None),
    ]


def test_remote_flag_accepts_only_boolean_or_lowercase_true(market):
    for posting_id, flag in enumerate([True, "true", "True", 1, False, None]):
        market.lists(job(posting_id, isRemote=flag, location="Remote"), [0])
    remote_postings = market.history().unified().filter("is_remote")
    assert collect_sorted_rows(remote_postings, "posting_id") == [("0",), ("1",)]


def test_lifecycle_counts_distinct_dates_and_includes_gaps_in_duration(market):
    market.lists(job("always"), [0, 1, 1, 2, 9], copies=2)
    market.lists(job("edited"), [0, 2, 9]).lists(job("edited", "Recruiter"), [1])
    market.lists(job("once"), [0])
    market.lists(job("gap"), [0]).lists(job("gap", None), [2])
    columns = "posting_id title snapshots_observed is_open days_observed_open".split()
    assert collect_sorted_rows(marts.dim_posting(market.history()), *columns) == [
        ("always", "Data Engineer", 4, True, None),
        ("edited", "Data Engineer", 4, True, None),
        ("gap", None, 2, False, 2),
        ("once", "Data Engineer", 1, False, 0),
    ]


def test_posting_attributes_come_from_latest_fetch_with_stored_payload(market):
    market.lists(job(1, "Morning"), [0], hour=6).lists(job(1, "Noon"), [0], hour=12)
    market.lists(job(1, "Lost"), [0, 1], hour=18, copies=0)
    market.lists(job(2), [2], ats="inhouse")
    actual = collect_sorted_rows(
        marts.dim_posting(market.history()), "title", "last_seen_date", "is_open"
    )
    assert actual == [("Noon", day(0), True)]


def test_postings_with_same_normalized_title_count_as_one_requisition(market):
    titles = ["Data Engineer", "DATA ENGINEER", " data engineer ", "Recruiter", None]
    for posting_id, title in enumerate(titles):
        market.lists(job(posting_id, title, isRemote=posting_id == 0), [1])
    market.lists(job(1), [0], token="gone")
    history = market.history()
    fact_df = marts.fct_posting_snapshot(marts.build_listings(history.unified()))
    weights = collect_sorted_rows(
        fact_df.filter("company_token = 'acme'"), "requisition_weight"
    )
    assert weights == [(1 / 3,)] * 3 + [(1,)]
    columns = "company_token open_postings open_requisitions pct_remote postings_per_requisition"
    assert collect_sorted_rows(marts.dim_company(history), *columns.split()) == [
        ("acme", 5, 2, 20.0, 2.5)
    ]


def test_historical_and_latest_skill_lists(market):
    market.lists(job(1, text="Python"), [0, 1])
    market.lists(job(1, text="SQL"), [2]).lists(job(1, text="PySpark"), [2], hour=9)
    market.lists(job(2, text="SQL"), [0]).lists(job(2, "Python Lead", text=None), [2])
    history = market.history(TAXONOMY)
    assert collect_sorted_rows(
        build_all_skill_lists(history), "skills_history", "skill_set"
    ) == [
        (["Python", "Python", "SQL", "Spark"], ["SQL", "Spark"]),
        (["SQL"], []),
    ]
    skill_counts = count_skills_from_history(history)
    assert_same_rows(
        skill_counts, count_skills_from_fact(marts.fct_posting_skill(history.unified()))
    )
    current_feed = reports.build_open_feed(
        marts.dim_posting(history), skill_counts, "current"
    )
    assert collect_sorted_rows(current_feed, "posting_key", "skills") == [
        ("acme:1", ["SQL", "Spark"]),
        ("acme:2", []),
    ]
