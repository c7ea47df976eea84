"""Small test corpora. All words, languages and texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ke", "po", "la"],
    "bb": ["sch", "ter", "ung", "ber", "ich", "ens", "örd", "ßel"],
    "cc": ["да", "но", "ви", "ку", "ре", "мо", "ст", "ля"],
    "dd": ["xy", "qw", "zv", "jf", "yq", "wz", "fx", "vj"],
}

# Names that the operators use for internal columns and lambda variables.
CLASHING_COLUMNS = """
    original row content kept run rank weight size private hashes label key step point sought
    range_number payload copies document rate word feature verdict found ids count a.b
""".split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Same text"),
    (4, "Same text"),
    (None, "a row without an id"),
    (-5, "\U0001f600 naïve ▁ \x00 <s> <|endoftext|>"),
    (2**63 - 1, "12345 !!!"),
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition (doc_id, text, ...) DataFrame with columns to test name collisions."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_columns)),
    ]
    schema = pa.schema(fields)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    clashing_exprs = [f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *clashing_exprs)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
