"""Tests for company clustering, including determinism across partition counts."""

import random

import pytest

from hiretide.functions.titles import JOB_FAMILIES
from hiretide.learning.company_clusters import cluster_companies
from tests.building import make_df

ROLES_SCHEMA = "company_token STRING, requisition_key STRING, job_family STRING"


def test_clustering_is_distributed_and_independent_of_partition_count(spark):
    rng = random.Random(3)
    roles = [(f"c{n % 120}", f"r{n}", rng.choice(JOB_FAMILIES[:4])) for n in range(840)]
    results = []
    for num_partitions in (2, 7):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        clustered_df = cluster_companies(
            make_df(session, ROLES_SCHEMA, roles).repartition(num_partitions)
        )
        rows = clustered_df.selectExpr("*", "spark_partition_id() AS task").collect()
        assert len(rows) == 120
        assert len({row.task for row in rows}) > 1
        results.append(sorted(row[:4] for row in rows))
    assert results[0] == results[1]


@pytest.mark.parametrize("companies", [0, 1, 9])
def test_fewer_distinct_profiles_than_clusters(spark, companies):
    roles = [(f"c{n}", f"r{n}", JOB_FAMILIES[n % 2]) for n in range(companies)]
    rows = sorted(cluster_companies(make_df(spark, ROLES_SCHEMA, roles)).collect())
    assert rows == [(f"c{n}", 1, n % 2, 0.0) for n in range(companies)]
