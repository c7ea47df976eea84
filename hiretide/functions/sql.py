"""Safe embedding of Python values in Spark SQL expressions."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(value: str) -> str:
    """Return a SQL string literal. `${` is also escaped to prevent Spark's variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def date_literal(value: date | None) -> str:
    """Return a SQL date literal, or a DATE-typed null for None."""
    return f"DATE'{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def collection_literal(value: list | dict, data_type: str) -> str:
    """Return an array or map expression of the given type, which Catalyst constant-folds to a literal."""
    return f"from_json({quoted(json.dumps(value, default=str))}, {quoted(data_type)})"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Build an IN predicate over string literals."""
    return f"{value} IN ({', '.join(map(quoted, allowed_values))})"


def matches(value: str, regex: str) -> str:
    """Build a predicate that is true if a Java regex matches anywhere in `value`."""
    return f"({value} RLIKE {quoted(regex)})"


def regex_replace(value: str, regex: str, replacement: str) -> str:
    """Replace every match of a Java regex in `value`."""
    return f"regexp_replace({value}, {quoted(regex)}, {quoted(replacement)})"


def true_indexes(conditions: Mapping[int, str]) -> str:
    """Return an array of the indexes whose condition is true."""
    index_exprs = [
        "-1",
        *(f"IF({condition}, {index}, -1)" for index, condition in conditions.items()),
    ]
    return f"array_remove(array({', '.join(index_exprs)}), -1)"


def once(expression: str) -> str:
    """Wrap an expensive expression so that downstream filters don't re-evaluate it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression.
    Catalyst can't do this with a generator's output.
    """
    return f"explode(array({expression}))"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `agg`, which has no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]
