"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from hiretide.errors import MissingInputError, SizeLimitError
from hiretide.operators import marts
from hiretide.operators.history import PostingHistory
from hiretide.plans.build import build_marts
from hiretide.queries import discover_queries
from hiretide.sources import scratch
from hiretide.sources.small import collect_at_most
from tests.building import TAXONOMY, day, job


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scaled_down(spark):
    """Lower Spark's thresholds so that tables of a few megabytes are planned as large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "name",
    [
        "dim_posting",
        "fct_posting_skill",
        "landed_observations",
        "posting_search",
        "posting_edits",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, data_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, str(data_dir / "sf0.001")))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_tagging_does_not_shuffle_text_columns(spark, data_dir, plan_of):
    snapshots_df, payloads_df, skills_df = (
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        for name in ("store_snapshots", "store_payloads", "skills")
    )
    fact_df = marts.fct_posting_skill(
        PostingHistory(snapshots_df, payloads_df, skills_df).unified()
    )
    plan = plan_of(fact_df, "formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(exchanges) == 2
    assert not re.search("payload#|description|content", " ".join(exchanges))


def test_dim_company_prunes_to_latest_date_partition(market, workspace, plan_of):
    market.lists(job(1), [0, 1, 2])
    store = workspace.store.add(market.snapshots, market.payloads)
    plan = plan_of(marts.dim_company(PostingHistory.in_store(store)), "formatted")
    assert re.search(rf"PartitionFilters: .*= {day(2)}", plan)


def test_latest_day_parses_only_referenced_payloads(market):
    market.lists(job(1), [0]).lists(job(2), [0, 1])
    assert market.history().latest_day().narrowed().versions.count() == 1


def test_skewed_requisition_key_triggers_skew_join(spark, plan_of, scaled_down):
    listings_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "md5(string(id)) AS posting_key",
        "string(IF(id % 3 = 0, -1, id DIV 4)) AS requisition_key",
        "DATE'2025-01-06' AS snapshot_date",
    )
    fact_df = marts.fct_posting_snapshot(listings_df)
    totals_df = fact_df.selectExpr("min(requisition_weight)", "max(posting_key)")
    assert totals_df.collect()[0][0] == 1 / 100_000
    assert "skew=true" in plan_of(totals_df)


def test_skewed_version_is_handled_by_skew_join_or_aggregation(
    spark, plan_of, scaled_down
):
    def make_version_exprs(id_expr):
        return (
            f"'acme:' || {id_expr} AS posting_key",
            f"md5(string({id_expr})) AS payload_hash",
        )

    snapshots_df = spark.range(0, 300_000, 1, 16).selectExpr(
        *make_version_exprs("IF(id % 3 = 0, 0, id DIV 100 + 1)"),
        "DATE'2025-01-06' AS snapshot_date",
        "'ashby' AS ats",
        "'acme' AS company_token",
        "md5(string(id)) AS company_name",
    )
    history = PostingHistory(
        snapshots_df,
        spark.range(3001).selectExpr(*make_version_exprs("id"), "'{}' AS payload"),
    )
    totals_df = history.unified().selectExpr("count(*)", "max(company_name)")
    assert totals_df.collect()[0][0] == 300_000
    assert "skew=true" in plan_of(totals_df)
    aggregated_df = history.counted().selectExpr(
        "count(*)", "max(posting_count)", "sum(posting_count)"
    )
    assert tuple(aggregated_df.first()) == (3001, 100_000, 300_000)


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    path = scratch.new_scratch_folder(spark, "trial")
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != scratch.new_scratch_folder(spark, "trial")


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingInputError):
        scratch.new_scratch_folder(spark, "trial")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(SizeLimitError):
        collect_at_most(spark.range(4), 3, "numbers")
