"""Cluster companies into peer groups by the job family distribution of their roles."""

from pyspark.sql import DataFrame, Row

from hiretide.functions.sql import collection_literal, to_columns, quoted
from hiretide.functions.titles import JOB_FAMILIES
from hiretide.sources.scratch import materialize

NUM_CLUSTERS = 6


def build_company_profiles(postings: DataFrame) -> DataFrame:
    """Return each company's role count (`roles`) and share of roles per job family (`profile`)."""
    roles = postings.filter("requisition_key IS NOT NULL").selectExpr(
        "company_token", "requisition_key", "job_family"
    )
    share_exprs = ", ".join(
        f"avg(int(job_family = {quoted(family)}))" for family in JOB_FAMILIES
    )
    return (
        roles.distinct()
        .groupBy("company_token")
        .agg(*to_columns("count(*) AS roles", f"array({share_exprs}) AS profile"))
    )


def cluster_companies(
    postings: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each company's k-means `cluster`, numbered by size, and its distance to the centroid.

    Each iteration runs one aggregation and collects only per-cluster statistics to the driver.
    Iteration stops when the centroids repeat. The result is independent of input partitioning.
    """
    profiles = materialize(build_company_profiles(postings))
    centroids = _init_centroids(profiles, num_clusters)
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        assignments = profiles.selectExpr(
            "*", _squared_distances(centroids) + " AS squares"
        ).selectExpr(
            *profiles.columns,
            "int(array_position(squares, array_min(squares))) AS nearest",
        )
        cluster_stats = _collect_cluster_stats(assignments)
        centroids = [row.centre for row in cluster_stats]

    sorted_stats = sorted(cluster_stats, key=lambda row: (-row.members, row.least))
    cluster_ids = collection_literal(
        [row.nearest for row in sorted_stats], "ARRAY<INT>"
    )
    squared_distances = _squared_distances([row.centre for row in sorted_stats])
    return assignments.selectExpr(
        "*", f"int(array_position({cluster_ids}, nearest) - 1) AS cluster"
    ).selectExpr(
        "company_token",
        "roles",
        "cluster",
        f"sqrt(get({squared_distances}, cluster)) AS distance",
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Pick distinct initial centroids with k-means++, using a company hash for determinism."""
    centroids = []
    for seed in range(num_clusters):
        # Weighted sampling: a row has the smallest (exponential variate / weight) with probability
        # proportional to its weight.
        variate = f"-ln((shiftrightunsigned(xxhash64(company_token, {seed}), 11) + 1) / {2**53}D)"
        weight = f"array_min({_squared_distances(centroids)})" if centroids else "1D"
        (centroid,) = (
            profiles.selectExpr("*", f"{weight} AS weight")
            .filter("weight > 0")
            .selectExpr(
                f"min(struct({variate} / weight, company_token, profile)).profile"
            )
            .first()
        )
        if centroid is None:
            break
        centroids.append(centroid)
    return centroids


def _collect_cluster_stats(assignments: DataFrame) -> list[Row]:
    """Collect the size and centroid of each `nearest` cluster.

    Sums use decimals because, unlike doubles, they give the same result in any order.
    """
    mean_exprs = ", ".join(
        f"double(sum(CAST(profile[{index}] AS DECIMAL(19, 18)))) / count(*)"
        for index in range(len(JOB_FAMILIES))
    )
    cluster_stats = assignments.groupBy("nearest").agg(
        *to_columns(
            "count(*) AS members",
            "min(company_token) AS least",
            f"array({mean_exprs}) AS centre",
        )
    )
    return sorted(cluster_stats.collect())


def _squared_distances(centroids: list[list[float]]) -> str:
    """Build a SQL expression for the squared distance from `profile` to each centroid."""
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    squared_distance = f"aggregate({squared_diffs}, 0D, (total, term) -> total + term)"
    return f"transform({collection_literal(centroids, 'ARRAY<ARRAY<DOUBLE>>')}, centre -> {squared_distance})"
