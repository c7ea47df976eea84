"""Profile table schemas and row counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from hiretide.functions.sql import collection_literal, quoted


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with the data type and the table's exact row count."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    columns = collection_literal(
        [
            {"position": position, "column_name": column, "data_type": data_type}
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ],
        "ARRAY<STRUCT<position: INT, column_name: STRING, data_type: STRING>>",
    )
    return df.selectExpr("count(*) AS row_count").selectExpr(
        f"{quoted(name)} AS table_name",
        f"inline({columns})",
        "row_count",
        f"{len(df.columns)} AS column_count",
    )
