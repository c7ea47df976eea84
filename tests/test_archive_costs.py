from hiretide import schemas
from hiretide.plans import archive
from hiretide.sources.parquet import ParquetTable
from tests.building import make_df, job
from tests.comparing import collect_sorted_rows
from tests.measuring import spy_on_calls


def test_retained_rows_are_copied_back_without_shuffle(market, workspace, monkeypatch):
    market.lists(job(1), [0, 1]).lists(job(1), [0, 1], token="gone")
    store = workspace.store.add(market.snapshots, market.payloads)
    tracked_companies = make_df(
        market.spark, schemas.COMPANIES, [("acme", "Acme", "ashby", None)]
    )
    archive._begin_move(tracked_companies, workspace)
    rebalance_calls = spy_on_calls(monkeypatch, ParquetTable, "_rebalanced")
    archive._finish_move(workspace)
    assert rebalance_calls == []
    assert (
        collect_sorted_rows(store.snapshots.read(), "posting_key") == [("acme:1",)] * 2
    )
    assert collect_sorted_rows(store.payloads.read(), "posting_key") == [("acme:1",)]
