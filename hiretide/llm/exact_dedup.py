"""Sort-based exact deduplication that compares full texts, so hash collisions cannot merge them.

The corpus is range-partitioned on sampled splitters. Spark's external sort makes equal texts
adjacent within a range, where each is compared in full with the previous row. The range key ends
with the id, so a heavily duplicated text is spread over many ranges, which avoids skew. A second
pass merges these partial groups by sorting and comparing only the first row of each. Only Spark
built-in functions are used.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.llm.ranges import compute_approx_ranges
from hiretide.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

# To stay small, a splitter stores only this many leading bytes plus a hash of the full text.
SPLITTER_BYTES = 32
ROW_OVERHEAD_BYTES = 64


def fold_ascii(text: str) -> str:
    """Build a SQL expression that lowercases only A-Z, using the much faster `lower` on pure ASCII."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translate_expr})"


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalize: Callable[[str], str] = fold_ascii,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text) per row.

    Among texts that are equal after `normalize`, the row with the smallest or largest id is kept.
    Exactly one row per group is `kept`, even if entire rows are duplicated, and those duplicates
    count towards `group_size`. A null text equals an empty one. A row with a null id is kept only
    if all ids in its group are null. Other columns are ignored, and empty input returns no rows.
    """
    marked = _mark_duplicates(docs, keep, normalize, payload="sha2(content, 256)")
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "payload AS text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalize: Callable[[str], str] = fold_ascii,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns unchanged."""
    return (
        _mark_duplicates(docs, keep, normalize, payload="original")
        .filter("kept")
        .select("payload.*")
    )


def _mark_duplicates(
    docs: DataFrame, keep: KeepPolicy, normalize: Callable[[str], str], payload: str
) -> DataFrame:
    rank_expr = {"smallest": "doc_id", "largest": "~doc_id"}[keep]
    normalized = docs.selectExpr(
        "doc_id",
        f"struct(isnull(doc_id) AS nameless, {rank_expr} AS rank) AS precedence",
        f"""CAST({normalize("nvl(text, '')")} AS BINARY) AS content""",
        f"nvl(octet_length(text), 0) + {ROW_OVERHEAD_BYTES} AS weight",
        "struct(*) AS original",
    )
    prefix_expr = f"substr(content, 1, {SPLITTER_BYTES}) AS lead"
    ranges = compute_approx_ranges(
        normalized,
        f"struct({prefix_expr}, xxhash64(content) AS hash, precedence)",
        "weight",
    )
    may_span_ranges = F.xxhash64("content").isin(
        [splitter["hash"] for splitter in ranges.splitters]
    )
    partial_groups = materialize(
        _with_duplicate_runs(ranges.partition(normalized), "range_number", "1L")
        .withColumn("payload", F.expr(payload))
        .withColumn(
            "content", F.when(F.col("kept") & may_span_ranges, F.col("content"))
        )
        .drop("weight", "original")
    )
    # A range has at most one split group at each end, so this table is as small as the splitters.
    boundary_rows = partial_groups.filter("content IS NOT NULL").selectExpr(
        "doc_id",
        "precedence",
        "content",
        "struct(range_number, run) AS piece",
        "group_size AS n",
    )
    merged_groups = _with_duplicate_runs(
        boundary_rows, "xxhash64(content)", "n"
    ).selectExpr("piece.*", "struct(keep_id, group_size, kept) AS whole")
    return partial_groups.join(
        F.broadcast(merged_groups), ["range_number", "run"], "left"
    ).selectExpr(
        "doc_id",
        "nvl(whole.keep_id, keep_id) AS keep_id",
        "nvl(whole.group_size, group_size) AS group_size",
        "kept AND nvl(whole.kept, true) AS kept",
        "payload",
    )


def _with_duplicate_runs(
    df: DataFrame, partition_expr: str, count_expr: str
) -> DataFrame:
    """Number each `run` of rows with equal content, and add `keep_id`, `group_size` and `kept`."""
    ordered_window = f"PARTITION BY {partition_expr} ORDER BY content, precedence"
    run_window = f"PARTITION BY {partition_expr}, run"
    return (
        df.selectExpr(
            "*", f"NOT content <=> lag(content) OVER ({ordered_window}) AS kept"
        )
        .selectExpr("*", f"count_if(kept) OVER ({ordered_window}) AS run")
        .selectExpr(
            "*",
            f"max(IF(kept, doc_id, NULL)) OVER ({run_window}) AS keep_id",
            f"sum({count_expr}) OVER ({run_window}) AS group_size",
        )
    )
