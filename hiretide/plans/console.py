"""Run read-only SQL against a warehouse without registering anything in a shared catalog.

This only guards against accidental writes; access control is left to the storage system.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from hiretide.errors import InvalidQueryError, UnsafeQueryError
from hiretide.functions.sql import quoted
from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import MART_BUILDERS
from hiretide.operators.profiles import describe_tables
from hiretide.operators.staging import ALL_FIELDS
from hiretide.operators.storage import raw_postings
from hiretide.operators.vendors import VENDORS
from hiretide.plans.build import get_raw_postings_for_checks
from hiretide.schemas import STAGED_COLUMNS, UNIFIED_COLUMNS
from hiretide.sources.exports import write_csv
from hiretide.sources.workspace import Workspace

log = logging.getLogger(__name__)

_METADATA_STATEMENT_PATTERN = re.compile(
    r"(?i)(?:\s|--[^\r\n\\]*\n)*(?:DESC|DESCRIBE|EXPLAIN|SHOW)\b"
)
# Also match string literals, so that names inside them are not rewritten.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|(`?)\b(\w+)\1\.(`?)(\w+)\3"""
)


@dataclass(frozen=True)
class StatementResult:
    """The outcome of a SQL statement. `rows` is set only when the outcome is `ok`."""

    outcome: Literal["ok", "refused", "error"]
    rows: DataFrame | None = None


class SqlConsole:
    """SQL access to a workspace's current tables, by plain or layer-qualified name."""

    def __init__(self, workspace: Workspace):
        release = workspace.warehouse.current()
        history = PostingHistory.in_store(workspace.store, fields=ALL_FIELDS)
        raw_df = raw_postings(history.snapshots, history.payloads)
        unified_df = history.unified().selectExpr(*UNIFIED_COLUMNS)
        staged_df = unified_df.selectExpr(*STAGED_COLUMNS)
        self._spark = release.spark
        self._history = history
        self.layers = {
            "raw": {
                "raw_postings": raw_df,
                "postings": raw_df,
                "skills": release.read("skills"),
            },
            "staging": {"unified_postings": unified_df}
            | {
                f"stg_{v.name}_postings": staged_df.filter(f"ats = {quoted(v.name)}")
                for v in VENDORS
            },
            "marts": {
                n: release.read(n)
                for n in (*MART_BUILDERS, "check_report")
                if n in release.entries
            },
        }
        self.tables = {
            name: df for layer in self.layers.values() for name, df in layer.items()
        }

    def describe_tables(self) -> DataFrame:
        """Return one row per column of the raw postings, taxonomy and marts, with exact counts."""
        table_names = ("raw_postings", "skills", *MART_BUILDERS)
        tables = self.tables | {
            "raw_postings": get_raw_postings_for_checks(self._history)
        }
        return describe_tables(
            {name: tables[name] for name in table_names if name in tables}
        )

    def list_tables(self) -> DataFrame:
        """Return the `table_name` and `row_count` of each table in `describe_tables`."""
        return (
            self.describe_tables()
            .filter("position = 1")
            .select("table_name", "row_count")
        )

    def run(self, sql: str) -> DataFrame:
        """Run one statement with `run_query`, after stripping layer qualifiers from table names."""

        def strip_layer_qualifier(match: re.Match) -> str:
            layer, name = match.group(2, 4)
            is_table = layer and name.lower() in self.layers.get(layer.lower(), ())
            return name if is_table else match[0]

        return run_query(
            self._spark,
            _QUALIFIED_NAME_PATTERN.sub(strip_layer_qualifier, sql),
            self.tables,
        )

    def answers(self, statements: Iterable[str]) -> Iterator[StatementResult]:
        """Yield each statement's result in order. Log rejected or invalid ones and continue."""
        for sql in statements:
            try:
                yield StatementResult("ok", self.run(sql))
            except UnsafeQueryError as error:
                log.error("%s", error)
                yield StatementResult(
                    "error" if isinstance(error, InvalidQueryError) else "refused"
                )


def run_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query or a metadata statement (DESCRIBE, EXPLAIN or SHOW) and return the result.

    It can reference the catalog and `tables`. Any other statement is rejected before execution.
    """
    statement = sql.strip().rstrip(";")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        if not _is_read_only(spark, statement):
            raise UnsafeQueryError(f"not a read-only statement: {statement}")
        return spark.sql(statement)
    except AnalysisException as error:
        raise InvalidQueryError(f"the statement is invalid: {error}") from error
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def export_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Write the full result of `run_query` as CSV and return its DataFrame."""
    result = run_query(spark, sql, tables)
    write_csv(result, path)
    return result


def _is_read_only(spark: SparkSession, statement: str) -> bool:
    """Check the statement with Spark's parser, because `spark.sql` executes commands eagerly."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(statement)
    try:
        parser.parseQuery(statement)
    except ParseException:
        return bool(_METADATA_STATEMENT_PATTERN.match(statement))
    return True
