"""Skill co-occurrence analysis over rows with a sorted `skill_set`.

Identical sets are first aggregated into one weighted row, so duplicate descriptions add no further
cost. Set size is bounded by the taxonomy.
"""

from functools import reduce

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import top_n_per_group
from hiretide.sources.scratch import materialize, materialize_and_count

SKILLS_PER_PROFILE = 10
MAX_STACK_SIZE = 5
# A frequent stack (itemset) needs this minimum count, and support >= 1 / STACK_SUPPORT_DIVISOR.
STACK_MIN_ROLES = 3
STACK_SUPPORT_DIVISOR = 200


def build_family_profiles(
    postings: DataFrame, count: int = SKILLS_PER_PROFILE
) -> DataFrame:
    """Return each job family's most requested skills, with their lift over the whole market."""
    # A null skill is appended to every posting, so its counts are the totals.
    counts = (
        postings.selectExpr(
            "job_family", "explode(array_append(skill_set, NULL)) AS skill"
        )
        .groupBy("job_family", "skill")
        .agg(*to_columns("count(*) AS postings"))
        .selectExpr("*", "sum(postings) OVER (PARTITION BY skill) AS in_market")
    )
    shares = counts.selectExpr(
        "*",
        "postings / max(postings) OVER (PARTITION BY job_family) AS share",
        "in_market / max(in_market) OVER (PARTITION BY job_family) AS market_share",
    ).filter("skill IS NOT NULL")
    return top_n_per_group(
        shares, ["job_family"], "postings DESC, skill", count
    ).selectExpr(
        "job_family",
        "position",
        "skill",
        "postings",
        "share",
        "share / market_share AS lift",
    )


def cooccurrence(postings: DataFrame) -> DataFrame:
    """Return the posting count, lift and Jaccard index for each pair of co-occurring skills."""
    sets = materialize(_count_skill_sets(postings))
    singletons = _extend_stacks(_init_stacks(sets))
    skill_counts = _count_stack_support(singletons).selectExpr(
        "stack[0] AS skill", "weight"
    )
    pair_counts = _count_stack_support(_extend_stacks(singletons)).selectExpr(
        "stack[0] AS skill_a", "stack[1] AS skill_b", "weight AS postings"
    )
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "with_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "with_b"), "skill_b")
        .withColumn("total", sets.selectExpr("sum(weight)").scalar())
        .selectExpr(
            "skill_a",
            "skill_b",
            "postings",
            "double(postings) * total / (double(with_a) * with_b) AS lift",
            "postings / (with_a + with_b - postings) AS jaccard",
        )
    )


def get_role_skill_sets(postings: DataFrame) -> DataFrame:
    """Return the `skill_set` of each role's most recently seen posting."""
    return (
        postings.filter("requisition_key IS NOT NULL")
        .groupBy("requisition_key")
        .agg(
            *to_columns(
                "min_by(skill_set, struct(-unix_date(last_seen_date), posting_key)) skill_set"
            )
        )
    )


def mine_frequent_stacks(roles: DataFrame, max_size: int = MAX_STACK_SIZE) -> DataFrame:
    """Find all frequent itemsets (stacks) of two to `max_size` skills.

    Each pass extends only the frequent stacks by one skill, as in Apriori. MLlib's FP-growth has no
    length limit, so it would never finish on a long list of tools repeated across many roles.
    """
    sets = materialize(_count_skill_sets(roles))
    total = sets.selectExpr("nvl(sum(weight), 0)").collect()[0][0]
    is_frequent = (
        f"weight >= {STACK_MIN_ROLES} AND weight * {STACK_SUPPORT_DIVISOR} >= {total}L"
    )
    prefixes = _extend_stacks(_init_stacks(sets))
    results = []
    for _ in range(2, max_size + 1):
        candidates = _extend_stacks(prefixes)
        frequent, count = materialize_and_count(
            _count_stack_support(candidates).filter(is_frequent)
        )
        results.append(frequent)
        if not count:
            break
        prefixes = candidates.join(frequent, "stack", "left_semi")
    return reduce(DataFrame.union, results).selectExpr(
        "stack AS skills",
        "array_size(stack) AS stack_size",
        "weight AS roles",
        f"try_divide(weight, {total}L) AS support",
    )


def _count_skill_sets(df: DataFrame) -> DataFrame:
    return df.groupBy("skill_set").agg(*to_columns("count(*) AS weight"))


def _init_stacks(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS stack", "skill_set AS rest", "weight"
    )


def _extend_stacks(stacks: DataFrame) -> DataFrame:
    """Extend each stack by one later skill from its set, so each subset is generated exactly once."""
    return stacks.selectExpr("*", "posexplode(rest) AS (i, skill)").selectExpr(
        "array_append(stack, skill) AS stack",
        "slice(rest, i + 2, array_size(rest)) rest",
        "weight",
    )


def _count_stack_support(stacks: DataFrame) -> DataFrame:
    return stacks.groupBy("stack").agg(*to_columns("sum(weight) AS weight"))
