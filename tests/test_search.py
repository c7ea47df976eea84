import pytest

from hiretide import schemas
from hiretide.operators import search
from hiretide.sources.small import create_small_df
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def feed(spark):
    return make_df(
        spark,
        "posting_key STRING, company STRING, title STRING, family STRING, seniority STRING, "
        "location STRING, remote BOOLEAN, pay STRING, age BIGINT, skills ARRAY<STRING>",
        [
            (
                "1",
                "Zed",
                "Data Engineer",
                "research",
                "mid",
                "Oslo",
                True,
                "",
                10,
                ["SQL"] * 9,
            ),
            ("2", "éa", "100% Sales", "sales", "senior", "", False, "$1K", 9, []),
            ("3", "b", None, "other", "unspecified", "Oslo", True, "", None, ["Go"]),
            ("4", "A", "Analyst", "analytics", "mid", "", False, "", -1, ["SQL"]),
            ("5", "a", "Analyst", "analytics", "mid", "", False, "", 9, []),
        ],
    )


def make_saved_searches(spark, *searches):
    rows = [
        {"search_id": search_id, **filters}
        for search_id, filters in enumerate(searches)
    ]
    return create_small_df(spark, rows, schemas.SAVED_SEARCHES)


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_search_filters_match_expected_postings(spark, feed, join):
    cases = [
        ({"search_text": " \t", "family": "", "remote_only": False}, "12345"),
        ({"search_text": "\nENGINEER zed o "}, "1"),
        ({"search_text": "b oslo"}, "3"),
        ({"search_text": "%"}, "2"),
        ({"search_text": ".*"}, ""),
        ({"search_text": "' OR true --"}, ""),
        ({"family": "Sales"}, ""),
        ({"skill": "SQL", "seniority": "mid"}, "14"),
        ({"data_only": True}, "145"),
        ({"data_only": True, "remote_only": True}, "1"),
        ({"pay_only": True}, "2"),
    ]
    searches_df = make_saved_searches(spark, *(filters for filters, _ in cases))
    matches_df = search.run_searches(feed, searches_df.hint(join))
    expected = [
        (search_id, key) for search_id, (_, keys) in enumerate(cases) for key in keys
    ]
    assert collect_sorted_rows(matches_df, "search_id", "posting_key") == expected


def test_pages_use_dictionary_collation_and_size_limits(spark, feed):
    cases = [
        ({"sort_by": "nonsense"}, "5432"),
        ({"sort_ascending": False}, "1234"),
        ({"sort_by": "age"}, "4521"),
        ({"sort_by": "age", "sort_ascending": False}, "3152"),
        ({"sort_by": "title", "sort_ascending": False}, "3145"),
    ]
    pages_df = search.get_first_pages(
        feed, make_saved_searches(spark, *(case[0] for case in cases)), rows=4
    )
    actual = collect_sorted_rows(
        pages_df,
        "search_id",
        "position",
        "posting_key",
        "total_matches",
        "size(skills)",
    )
    assert "".join(row[2] for row in actual) == "".join(keys for _, keys in cases)
    assert {row[3] for row in actual} == {5}
    assert max(row[4] for row in actual) == search.PAGE_SKILLS


def test_empty_saved_searches_return_no_rows(spark, feed):
    assert search.get_first_pages(feed, make_saved_searches(spark)).isEmpty()
