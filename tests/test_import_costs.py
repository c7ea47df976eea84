from hiretide.plans import importing
from hiretide.sources.parquet import ParquetTable
from tests.building import job
from tests.measuring import spy_on_calls


def test_importing_daily_files_does_not_shuffle_partitioned_tables(
    market, workspace, tmp_path, monkeypatch
):
    market.lists(job(1), [0, 1])
    source = importing.daily_files(market.spark, str(tmp_path / "source"))
    source.add(market.snapshots, market.payloads)
    rebalance_calls = spy_on_calls(monkeypatch, ParquetTable, "_rebalanced")
    assert importing.import_store(source, workspace).load.coverage.row_count == 2
    assert [table for table, _ in rebalance_calls if table.partitioned_by] == []
