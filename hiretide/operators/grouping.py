"""Skew-resistant grouping, join and ranking helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.dates import week_start
from hiretide.functions.sql import to_columns
from hiretide.sources.scratch import materialize, materialize_and_count

# Above this many hashes, broadcast a Bloom filter of a third as many 64-bit words instead.
BROADCAST_HASHES = 3_000_000
# Packed rows with a higher duplicate count are split into chunks and expanded by several tasks.
REPEATS_PER_PIECE = 1 << 16


def join_group_aggregates(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, allowing Spark to split skewed partitions.

    This replaces a window over the keys, which would send a whole group to one task. Adaptive
    execution only splits a skewed join when both sides come directly from a shuffle. The extra hash
    key forces another shuffle of the small aggregate, and is also the cheapest key to sort on.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        agg_df.selectExpr("*", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def prefilter_by_key_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to rows whose key hash matches one of `keys`. False positives are possible.

    The broadcast size is bounded regardless of the number of keys, so wide rows are never shuffled.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    hashes, count = materialize_and_count(
        keys.selectExpr(f"{key_hash} AS wanted").distinct()
    )
    if count <= BROADCAST_HASHES:
        return rows.join(
            hashes.hint("broadcast"), F.expr(f"{key_hash} = wanted"), "left_semi"
        )

    def word_index(hash_expr: str) -> str:
        return f"shiftrightunsigned({hash_expr}, 18) % {BROADCAST_HASHES // 3}"

    def bitmask(hash_expr: str) -> str:
        positions = (
            f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)
        )
        return " | ".join(f"shiftleft(1L, {position})" for position in positions)

    by_word = hashes.groupBy(*to_columns(word_index("wanted") + " AS wanted_word"))
    bloom_filter = materialize(
        by_word.agg(*to_columns(f"bit_or({bitmask('wanted')}) AS wanted_bits"))
    )
    might_contain = f"{word_index(key_hash)} = wanted_word AND ({bitmask(key_hash)}) & ~wanted_bits = 0"
    return rows.join(bloom_filter.hint("broadcast"), F.expr(might_contain), "left_semi")


def pack_days_by_week(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: str,
    weekday: str = "weekday(snapshot_date)",
) -> DataFrame:
    """Aggregate daily rows to one row per key and week, with a count for each weekday.

    A join placed between this and `unfold_days` processes fewer rows and avoids skew from duplicates.
    """
    counts = ", ".join(f"count_if({weekday} = {day_index})" for day_index in range(7))
    return (
        rows.selectExpr("*", week_start("snapshot_date") + " AS week")
        .groupBy(*keys, "week")
        .agg(*to_columns(f"array({counts}) AS counts", *aggregates))
    )


def unfold_days(folded: DataFrame) -> DataFrame:
    """Unpack `pack_days_by_week` output to one row per key and date, with its `posting_count`."""
    return (
        folded.selectExpr("*", "posexplode(counts) AS (weekday, posting_count)")
        .filter("posting_count > 0")
        .selectExpr(
            "* EXCEPT (week, weekday, counts)",
            "date_add(week, weekday) AS snapshot_date",
        )
    )


def expand_to_daily_rows(folded: DataFrame, *order: str) -> DataFrame:
    """Expand `pack_days_by_week` output to daily rows for a date-partitioned write.

    Duplicates are restored, each with a `posting_count` of 1. Rows are rebalanced by week and sorted
    by `order` while still packed, so each task holds few dates and daily rows are never shuffled.
    """
    offsets = f"sequence(0L, array_max(counts) - 1, {REPEATS_PER_PIECE}L)"
    repeats = (
        f"array_repeat(1, int(least(posting_count - skipped, {REPEATS_PER_PIECE})))"
    )
    return (
        folded.selectExpr("*", f"explode({offsets}) AS skipped")
        .hint("rebalance", "week", "skipped")
        .sortWithinPartitions("week", *order)
        .transform(unfold_days)
        .selectExpr(
            "* EXCEPT (skipped, posting_count)", f"explode({repeats}) AS posting_count"
        )
    )


def cumulative_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: str,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group and distinct value, for computing exact quantiles.

    `rank_from` and `rank_to` give the value's range of ascending ranks within its group, and
    `group_rows` is the group size. Only distinct values are sorted.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    histogram = rows.groupBy(*keys, value).agg(
        *to_columns(f"sum({weight}) AS value_rows", *aggregates)
    )
    return histogram.selectExpr(
        "*",
        f"sum(value_rows) OVER ({partition_by} ORDER BY {value}) AS rank_to",
        f"sum(value_rows) OVER ({partition_by}) AS group_rows",
    ).selectExpr("*", "rank_to - value_rows + 1 AS rank_from")


def value_at_rank(value: str, rank: str) -> str:
    """Build a SQL aggregate over `cumulative_histogram` for the value at a 1-based rank."""
    return f"min(IF({rank} BETWEEN rank_from AND rank_to, {value}, NULL))"


def histogram_median(value: str) -> str:
    """Build a SQL aggregate over `cumulative_histogram` for the exact median."""
    lower = value_at_rank(value, "(group_rows + 1) DIV 2")
    upper = value_at_rank(value, "group_rows DIV 2 + 1")
    return f"({lower} + {upper}) / 2D"


def top_n(rows: DataFrame, count: int, largest: str, *tie_breakers: str) -> DataFrame:
    """Return the top rows by `largest`, with a 1-based `position`. Each task keeps `count` rows."""
    sort_keys = [
        f"-{largest}",
        *(key for name in tie_breakers for key in (f"isnull({name})", name)),
    ]
    top_rows = rows.orderBy(*to_columns(*sort_keys)).limit(count)
    sort_struct = f"struct({', '.join(sort_keys)}, struct(*) AS row)"
    return (
        top_rows.selectExpr(f"sort_array(collect_list({sort_struct})).row AS ranking")
        .selectExpr("posexplode(ranking) AS (index, row)")
        .selectExpr("index + 1 AS position", "row.*")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the first `count` rows of each group by `order`, with a 1-based `position`.

    For counts up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000) Spark applies the limit
    in every task before the shuffle, so a large group is never sent whole to a single task.
    """
    position = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS position"
    return (
        rows.drop("position").selectExpr("*", position).filter(f"position <= {count}")
    )
