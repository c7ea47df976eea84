import pytest

from hiretide.sources.inputs import InputReader
from hiretide.streaming import jobs, state
from tests.measuring import make_constant_history

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("run", "step"), [(jobs.catch_up, "drain"), (jobs.replay_job, "replay")]
)
def test_lifecycle_job_limits_input_split_size(spark, tmp_path, monkeypatch, run, step):
    make_constant_history(spark).snapshots.write.parquet(
        f"{tmp_path}/store_snapshots.parquet"
    )
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
    inputs = InputReader(spark, str(tmp_path))
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    partition_counts = []
    monkeypatch.setattr(state, "SPLIT_BYTES", total_bytes // 4)
    monkeypatch.setattr(
        jobs,
        step,
        lambda *_: partition_counts.append(
            inputs.read("store_snapshots").rdd.getNumPartitions()
        ),
    )
    run("lifecycle", inputs, f"{tmp_path}/job")
    assert min(partition_counts) >= 4
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


@pytest.mark.parametrize(
    ("chosen", "used"), [("1m", 1 << 20), ("1GB", 16 << 20), ("77", 77)]
)
def test_small_splits_never_increases_max_partition_bytes(spark, chosen, used):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    try:
        with state.small_splits(spark):
            assert int(spark.conf.get(MAX_PARTITION_BYTES_KEY)) == used
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, original_max_bytes)
