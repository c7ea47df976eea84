"""Community detection on the skill co-occurrence graph.

The modularity gain of every candidate move and merge is computed with a join on the edge table.
Candidates are applied in batches, and the batch is shrunk if it fails to improve modularity.
Applying a single candidate always improves it.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import join_group_aggregates
from hiretide.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
)

_MIN_MODULARITY_GAIN = 1e-9


@dataclass(frozen=True)
class _CommunityPartition:
    """An assignment of skills to communities, with its modularity.

    `ties` holds the total edge weight from each skill to each adjacent community (`target`).
    """

    members: DataFrame
    ties: DataFrame
    modularity: float


def detect_skill_communities(pairs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Group co-occurring skills into communities until no move or merge increases modularity.

    The search starts from the taxonomy's categories, so the result is never worse than those.
    Each community is named after its lexicographically smallest skill.
    """
    symmetric_edges = (
        "stack(2, skill_a, skill_b, skill_b, skill_a) AS (skill, neighbour)"
    )
    edges = materialize(pairs.selectExpr(symmetric_edges, "postings AS weight"))
    total_weight = edges.selectExpr("sum(weight)").first()[0] or 1
    categories = taxonomy.groupBy("skill").agg(
        *to_columns("xxhash64(min(category)) AS community")
    )
    strengths = edges.groupBy("skill").agg(*to_columns("sum(weight) AS strength"))
    partition = _evaluate_partition(
        strengths.join(categories, "skill", "left").fillna(0), edges, total_weight
    )

    for iteration in count():
        candidates, num_candidates = materialize_and_count(
            _find_best_moves(partition, total_weight)
        )
        if not num_candidates:
            candidates, num_candidates = materialize_and_count(
                _find_best_merges(partition, total_weight)
            )
        if not num_candidates:
            break
        partition = _improve_partition(
            partition, candidates, num_candidates, iteration, edges, total_weight
        )

    community_names = partition.members.groupBy("community").agg(
        *to_columns("min(skill) AS name")
    )
    return join_group_aggregates(
        partition.members, community_names, ["community"]
    ).selectExpr(
        "skill",
        "name AS community",
        "strength",
        f"{partition.modularity}D AS modularity",
    )


def _evaluate_partition(
    members: DataFrame, edges: DataFrame, total_weight: int
) -> _CommunityPartition:
    members = materialize(members)
    community_edges = materialize(
        edges.join(
            members.selectExpr("skill AS neighbour", "community AS target"), "neighbour"
        )
        .groupBy("skill", "target")
        .agg(*to_columns("sum(weight) AS weight"))
        .join(members, "skill")
    )
    communities = community_edges.groupBy("community").agg(
        *to_columns(
            "sum(IF(target = community, weight, 0)) AS inside", "sum(weight) AS size"
        )
    )
    sum_squares_expr = "nvl(sum(CAST(size AS DECIMAL(19)) * size), 0)"
    internal_weight, sum_squares = communities.selectExpr(
        "nvl(sum(inside), 0)", sum_squares_expr
    ).first()
    return _CommunityPartition(
        members,
        community_edges,
        (internal_weight * total_weight - int(sum_squares)) / total_weight**2,
    )


def _improve_partition(
    partition: _CommunityPartition,
    candidates: DataFrame,
    num_candidates: int,
    iteration: int,
    edges: DataFrame,
    total_weight: int,
) -> _CommunityPartition:
    """Apply a sample of the candidates, reassigning skills or whole communities to their `target`."""
    join_key, num_buckets = candidates.columns[0], 1
    while True:
        batch = candidates.filter(
            f"pmod(xxhash64({join_key}, {iteration}), {num_buckets}) = 0"
        )
        if num_buckets >= num_candidates:
            batch = candidates.orderBy(*to_columns("-gain", join_key)).limit(1)
        members = partition.members.join(batch, join_key, "left").selectExpr(
            "skill", "strength", "nvl(target, community) AS community"
        )
        new_partition = _evaluate_partition(members, edges, total_weight)
        if (
            new_partition.modularity > partition.modularity
            or num_buckets >= num_candidates
        ):
            delete_materialized(partition.members, partition.ties, candidates)
            return new_partition
        delete_materialized(new_partition.members, new_partition.ties)
        num_buckets *= 3


def _find_best_moves(partition: _CommunityPartition, total_weight: int) -> DataFrame:
    """Find each skill's best move, if it increases modularity.

    Moving to a new singleton community is not considered: some adjacent one is always better.
    """
    other_strength = "(target_size - IF(target = community, strength, 0))"
    target_score = f"weight - strength * ({other_strength} / {total_weight})"
    current_score = f"sum(IF(target = community, weight, 0)) - strength * ((size - strength) / {total_weight})"
    return (
        _with_community_strengths(partition.ties, partition)
        .groupBy("skill", "strength", "size")
        .agg(
            *to_columns(
                f"max(struct({target_score} AS pull, target)) AS best",
                f"{current_score} AS at_home",
            )
        )
        .selectExpr(
            "skill",
            "best.target",
            f"2 * (best.pull - at_home) / {total_weight} AS gain",
        )
        .filter(f"gain > {_MIN_MODULARITY_GAIN}")
    )


def _find_best_merges(partition: _CommunityPartition, total_weight: int) -> DataFrame:
    """Find each community's best merge, only into a lower ID so that two cannot swap labels."""
    inter_community_edges = (
        partition.ties.filter("target < community")
        .groupBy("community", "target")
        .agg(*to_columns("sum(weight) AS weight"))
    )
    gain = f"2 * (weight - size * (target_size / {total_weight})) / {total_weight}"
    return (
        _with_community_strengths(inter_community_edges, partition)
        .groupBy("community")
        .agg(*to_columns(f"max(struct({gain} AS gain, target)) AS best"))
        .selectExpr("community", "best.*")
        .filter(f"gain > {_MIN_MODULARITY_GAIN}")
    )


def _with_community_strengths(
    df: DataFrame, partition: _CommunityPartition
) -> DataFrame:
    """Add the total strength of each row's `community` (`size`) and `target` (`target_size`)."""
    strengths = partition.members.groupBy("community").agg(
        *to_columns("sum(strength) AS size")
    )
    return df.join(strengths, "community").join(
        strengths.toDF("target", "target_size"), "target"
    )
