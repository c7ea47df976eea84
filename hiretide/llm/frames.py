"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiretide.functions.sql import collection_literal, quoted
from hiretide.operators.grouping import top_n_per_group
from hiretide.sources.scratch import materialize_and_count
from hiretide.sources.small import collect_at_most
from hiretide.sources.workers import prepare_workers

SANITIZED_TEXT = "nvl(make_valid_utf8(text), '')"

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000
MAX_LABELS = 1_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with '' and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{SANITIZED_TEXT} AS text"
    )


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def deterministic_uniform(salt: str, key_expr: str = "doc_id") -> str:
    """Build a SQL expression that hashes a salted key uniformly to [0, 1), stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({quoted(salt)}, {key_expr}), 11) / {2**53}D)"


def map_batches(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Iterable[dict]]
) -> DataFrame:
    """Apply `func` to each Arrow batch. It yields dicts of columns; missing columns become null."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                num_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(num_rows, field.type) for field in arrow_schema
                }
                yield pa.RecordBatch.from_pydict(null_columns | columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter rows with a semi or anti join on `doc_id`.

    The ids are counted first. A small set is broadcast to avoid shuffling the text; a larger one
    uses a shuffle join.
    """
    ids, num_ids = materialize_and_count(ids.select("doc_id"))
    ids = F.broadcast(ids) if num_ids <= MAX_BROADCAST_IDS else ids
    return df.join(ids, df["doc_id"] == ids["doc_id"], how)


def sample_per_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample at most `rows_per_label` rows for each non-null `label`, by a hash of `doc_id`.

    Large classes are first downsampled to about twice that size, so no task sorts a whole class.
    """
    labelled = df.where("label IS NOT NULL")
    label_counts = collect_at_most(
        labelled.groupBy("label").count(), MAX_LABELS, "labels"
    )
    fractions = {
        label: (2 * rows_per_label + 50) / count for label, count in label_counts
    }
    uniform_expr = deterministic_uniform("labelled sample")
    downsampled = labelled.where(
        f"{uniform_expr} < {collection_literal(fractions, 'MAP<STRING, DOUBLE>')}[label]"
    )
    return top_n_per_group(downsampled, ["label"], uniform_expr, rows_per_label).drop(
        "position"
    )
