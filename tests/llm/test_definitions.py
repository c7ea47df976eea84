"""Compare query results with their reference SQL, run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from hiretide.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("query", [queries.exact_copies, queries.nearest_embeddings])
def test_query_matches_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = pa.table(conn.sql(queries.get_reference_sql(query.__name__)))
    assert_same_rows(query(spark, sample_dir), expected)
