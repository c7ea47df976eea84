from hiretide.operators import grouping, marts
from tests.building import day, job
from tests.comparing import assert_same_rows
from tests.measuring import measure_max_shuffle_records, planned_as_large


def test_prefilter_with_many_keys_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_HASHES", 300)
    df = spark.range(0, 5000, 1, 2).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("nvl(key, 0) % 10 = 0")
    with planned_as_large(spark):
        filtered_df = grouping.prefilter_by_key_hash(df, keys_df)
        assert measure_max_shuffle_records(filtered_df) == 0
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 700


def test_prefilter_false_positives_do_not_change_mart_output(market, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_HASHES", 3)
    for job_id in range(40):
        market.lists(job(job_id), [0]).lists(job(job_id, "Edited Title"), [1])
    history = market.history().until(day(0))
    prefiltered_history = history.narrowed()
    assert prefiltered_history.to_parse.count() > 40
    assert_same_rows(marts.dim_posting(prefiltered_history), marts.dim_posting(history))
