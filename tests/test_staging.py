"""Tests for parsing fields with unexpected types or formats. The malformed jobs are synthetic."""

from datetime import UTC, datetime

from hiretide.functions.dates import parse_iso_timestamp
from tests.building import to_compact_json, job
from tests.comparing import collect_sorted_rows


def test_json_encoded_strings_are_not_parsed_as_nested_fields(market):
    location_json = to_compact_json({"name": "Remote"})
    departments = [{"name": "Sales"}]
    market.lists(
        job(1, location=location_json, departments=departments), [0], ats="greenhouse"
    )
    oslo_job = job(
        2, location={"name": "Oslo"}, departments=to_compact_json(departments)
    )
    market.lists(oslo_job, [0], ats="greenhouse")
    market.lists(
        job(
            3,
            location=location_json,
            compensation='\n{"compensationTierSummary":"$1K"}',
        ),
        [0],
    )
    columns = (
        "posting_id",
        "location_raw",
        "is_remote",
        "department",
        "compensation_summary",
    )
    assert collect_sorted_rows(market.history().unified(), *columns) == [
        ("1", None, False, "Sales", None),
        ("2", "Oslo", False, None, None),
        ("3", location_json, False, None, None),
    ]


def test_object_in_text_field_is_read_as_compact_json(market):
    nested_object = {"name": '🚀 "a"\n', "path": "\\uD83D\\uDE80"}
    plain_text = "\\uD83D\\uDE80"
    market.lists(
        job(1, [nested_object], team=nested_object, department=plain_text), [0]
    )
    actual = collect_sorted_rows(
        market.history().unified(), "title", "team", "department"
    )
    assert actual == [
        (to_compact_json([nested_object]), to_compact_json(nested_object), plain_text)
    ]


def test_parses_basic_and_reduced_precision_iso_timestamps(evaluate):
    ten_am_epoch = datetime(2025, 1, 6, 10, tzinfo=UTC).timestamp()
    cases = {
        "20250106T100000Z": ten_am_epoch,
        "2025-01-06T10Z": ten_am_epoch,
        "20250106T1230+0230": ten_am_epoch,
        "2025-01-06T09:00:00,5-01": ten_am_epoch + 0.5,
        "2025-01-06T10:00:00.123456789": ten_am_epoch + 0.123456,
        "20250106": ten_am_epoch - 36_000,
        **dict.fromkeys(
            ["2025-0106", "20250230", "1736157600", "2025-01-06T25Z", "2025-01"]
        ),
    }
    assert evaluate(f"double({parse_iso_timestamp('x')})", cases) == list(
        cases.values()
    )
