"""Helpers for comparing Spark results against the reference SQL definitions, run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hiretide.queries.definitions import definition, resolve_dependencies
from hiretide.sources.inputs import INPUT_SCHEMAS


class DefinitionRunner:
    """Runs SQL definitions over a directory of input tables, any of which can be overridden."""

    def __init__(self, folder: Path | str, **overrides: pa.Table):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        self._built = set()
        for name in INPUT_SCHEMAS:
            if name in overrides:
                self._database.register(name, overrides[name])
            else:
                self._database.execute(
                    f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
                )

    def __getitem__(self, name: str) -> pa.Table:
        return self.run(f"-- uses: {name}\nFROM {name}")

    def run(self, sql: str) -> pa.Table:
        for name in resolve_dependencies(sql):
            if name not in self._built:
                self._database.execute(f"CREATE TABLE {name} AS\n{definition(name)}")
                self._built.add(name)
        return pa.table(self._database.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal column names, types and rows, ignoring row order and with float tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_is_approx_equal, found, wanted)
        ), f"\n{found}\n{wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*columns),
        key=lambda row: (repr([row[i] for i in non_float_indices]), repr(row)),
    )


def _is_approx_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
