import json

import pytest

from hiretide.errors import UnsafeQueryError
from hiretide.plans.console import run_query
from tests.comparing import collect_sorted_rows

CSV_EDGE_CASES = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    '"a" b',
    "\\",
    '\\"',
    r"\\b",
    "a\nb",
    "a\r\nb",
]
CSV_EDGE_CASES += [
    "a\rb",
    "\r",
    "\n",
    "#x",
    "null",
    "\t",
    "é🚀\u2028",
    "\ufeffx",
    "</script>",
]


def test_query_supports_comments_order_by_and_trailing_semicolon(spark):
    sql = "WITH big AS (SELECT id FROM numbers WHERE id > 0)\nSELECT * FROM big ORDER BY id DESC"
    for suffix in (";\n", " -- newest first"):
        result = run_query(spark, sql + suffix, {"numbers": spark.range(3)})
        assert [row.id for row in result.collect()] == [2, 1]
    assert not spark.catalog.tableExists("numbers")


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE guarded",
        "INSERT INTO guarded VALUES (2)",
        "WITH n AS (SELECT 2) INSERT OVERWRITE guarded SELECT * FROM n",
        "FROM range(2) INSERT INTO guarded SELECT id",
        "SELECT 1; DROP TABLE guarded",
        "EXECUTE IMMEDIATE 'DROP TABLE guarded'",
        "SELEKT 1",
        "SELECT nothing FROM guarded",
        "",
    ],
)
def test_rejects_write_statements_and_invalid_sql(spark, sql):
    spark.sql("CREATE TABLE IF NOT EXISTS guarded USING parquet AS SELECT 1L AS id")
    with pytest.raises(UnsafeQueryError):
        run_query(spark, sql, {})
    assert collect_sorted_rows(spark.table("guarded")) == [(1,)]
