"""Compare query results with their reference SQL definitions on the sample tables."""

import pytest

from hiretide.operators.marts import MART_BUILDERS
from hiretide.queries import discover_queries
from hiretide.queries.definitions import list_definitions
from tests.comparing import DefinitionRunner, collect_sorted_rows, table_to_tuples

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    return DefinitionRunner(folder)


@pytest.fixture(scope="module")
def changed(folder, sql):
    """Return a definition runner over the store after the landed days are persisted."""
    return DefinitionRunner(
        folder,
        store_snapshots=sql["persisted_snapshots"],
        store_payloads=sql["persisted_payloads"],
    )


def test_sketch_estimates_are_within_five_percent_of_exact_counts(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    approx_rows = collect_sorted_rows(
        QUERIES["approx_distinct_postings"](spark, input_dir)
    )
    exact_rows = sorted(
        table_to_tuples(DefinitionRunner(input_dir)["distinct_postings"])
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)
