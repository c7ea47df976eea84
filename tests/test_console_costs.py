from hiretide.plans.build import build_marts
from hiretide.plans.console import SqlConsole
from tests.building import TAXONOMY, job


def test_list_tables_counts_raw_postings_without_rescanning_payload_files(
    market, workspace
):
    market.lists(job(1), [0, 1], copies=2).lists(job(2), [0], copies=0).lists(
        job(3), [1]
    )
    store = workspace.store.add(market.snapshots, market.payloads)
    build_marts(market.history(TAXONOMY), workspace.warehouse, [])
    tables = SqlConsole(workspace).list_tables()
    assert set(tables.inputFiles()).isdisjoint(store.payloads.read().inputFiles())
    assert dict(tables.collect())["raw_postings"] == 5
