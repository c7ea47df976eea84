"""Deterministic range partitioning with precomputed split points.

`repartitionByRange` resamples in every job and doesn't expose its bounds. With fixed split points,
a row's range is a plain expression that gives the same result across jobs and retries.
"""

import json
import math
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from hiretide.functions.sql import collection_literal, to_columns
from hiretide.llm.frames import deterministic_uniform, let
from hiretide.sources.scratch import materialized_briefly

RANGE_BYTES = 64 << 20
SAMPLES_PER_RANGE = 32
# Caps the sample size and number of split points. Beyond it, ranges grow and sorts spill to disk.
MAX_RANGES = 1 << 16


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions rows by ascending split points of `key`, a struct expression. Nulls sort first."""

    key: str
    key_type: str
    splitters: list[dict]

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def number(self) -> str:
        """Return a SQL expression for a row's zero-based range number.

        It uses binary search to count the split points at or below the row's key.
        """
        if not self.splitters:
            return "0"
        splitters = collection_literal(self.splitters, f"ARRAY<{self.key_type}>")
        steps = [
            str(1 << bit) for bit in reversed(range(len(self.splitters).bit_length()))
        ]
        step_expr = (
            f"IF(get({splitters}, passed + step - 1) <= sought, passed + step, passed)"
        )
        search_expr = (
            f"aggregate(array({', '.join(steps)}), 0, (passed, step) -> {step_expr})"
        )
        return let("sought", self.key, search_expr)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add a `range_number` column and repartition to one partition per range."""
        numbered = df.selectExpr("*", f"{self.number()} AS range_number")
        return numbered.repartitionById(len(self), "range_number")


def compute_approx_ranges(
    df: DataFrame, key: str, weight: str, count: int | None = None
) -> RangePartitioner:
    """Compute at most `count` ranges of roughly equal total weight. `df` must have a `doc_id`.

    If `count` is omitted, the weight is treated as bytes and the count is chosen to keep ranges
    small and all cores busy. Rows with equal keys share a range, so the key should end in an id.

    Rows are sampled by id, or by key if the id is null. Each id contributes at most one sample, so
    the sample size stays bounded even with heavily duplicated ids.
    """
    total_weight = df.selectExpr(f"sum({weight})").first()[0] or 1
    if count is None:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        count = min(
            max(shuffle_partitions, math.ceil(total_weight / RANGE_BYTES)), MAX_RANGES
        )
    sample_rate = SAMPLES_PER_RANGE * count / total_weight
    sample_id = f"nvl(doc_id, xxhash64({key}))"
    sample = (
        df.filter(
            f"{deterministic_uniform('splitters', sample_id)} < {sample_rate}D * ({weight})"
        )
        .selectExpr(f"{sample_id} AS lot", f"{key} AS key")
        .groupBy("lot")
        .agg(*to_columns("min(key) AS key"))
    )
    is_range_start = (
        f"i > 0 AND i * {count}L DIV size(keys) > (i - 1) * {count}L DIV size(keys)"
    )
    splitters_df = sample.selectExpr(
        "sort_array(collect_list(key)) AS keys"
    ).selectExpr(f"to_json(filter(keys, (key, i) -> {is_range_start}))")
    return RangePartitioner(
        key,
        sample.schema["key"].dataType.simpleString(),
        json.loads(splitters_df.first()[0]),
    )


def compute_exact_ranges(df: DataFrame, key: str, count: int) -> RangePartitioner:
    """Compute `count` ranges split at exact quantiles, or one per row if there are fewer rows.

    Distinct keys are counted, then ranked within approximate ranges, which only distribute the work
    and don't affect the result. A key that spans several quantiles is a split point for each.
    """
    key_counts = (
        df.selectExpr(f"{key} AS key")
        .groupBy("key")
        .agg(*to_columns("count(*) AS copies"))
    )
    with materialized_briefly(key_counts) as keys:
        partitioner = compute_approx_ranges(
            keys.selectExpr("key", "bigint(NULL) AS doc_id"), "key", "64"
        )
        numbered = keys.selectExpr(f"{partitioner.number()} AS n", "copies")
        range_sizes = dict(numbered.groupBy("n").sum("copies").collect())
        *offsets, total_rows = accumulate(
            (range_sizes.get(n, 0) for n in range(len(partitioner))), initial=0
        )
        running_count = "sum(copies) OVER (PARTITION BY range_number ORDER BY key)"
        last_rank = f"{collection_literal(offsets, 'ARRAY<BIGINT>')}[range_number] + {running_count} - 1 AS last_rank"
        rank_to_range = f"* {min(count, total_rows)}L DIV {max(total_rows, 1)}"
        num_splits = f"int(last_rank {rank_to_range} - greatest(last_rank - copies, 0) {rank_to_range})"
        ((splitters_json,),) = (
            partitioner.partition(keys)
            .selectExpr("*", last_rank)
            .selectExpr(f"explode(array_repeat(key, {num_splits})) AS key")
            .selectExpr("to_json(sort_array(collect_list(key)))")
            .collect()
        )
    return replace(partitioner, key=key, splitters=json.loads(splitters_json))
