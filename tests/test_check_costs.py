from hiretide.plans.build import get_raw_postings_for_checks
from hiretide.sources.scratch import materialize
from tests.measuring import make_constant_history


def test_raw_postings_for_checks_do_not_rescan_payload_files(spark, workspace):
    history = make_constant_history(spark)
    store = workspace.store.add(history.snapshots, history.payloads)
    raw_postings = get_raw_postings_for_checks(history.in_store(store))
    assert set(raw_postings.inputFiles()).isdisjoint(store.payloads.read().inputFiles())
    assert raw_postings.count() == history.snapshots.count()
