import pytest

from hiretide.operators import grouping, marts, storage
from hiretide.plans.build import get_raw_postings_for_checks, build_fact_by_date
from tests.building import TAXONOMY, job
from tests.comparing import assert_same_rows
from tests.measuring import POSTINGS, measure_max_shuffle_records, make_constant_history


@pytest.mark.parametrize("name", marts.FACT_TABLES)
def test_fact_build_shuffles_one_row_per_posting_per_week(spark, name):
    assert (
        measure_max_shuffle_records(
            build_fact_by_date(name, make_constant_history(spark).parsed_once())
        )
        == 2 * POSTINGS
    )


def test_weekly_grouping_preserves_duplicate_and_null_date_rows(market, monkeypatch):
    monkeypatch.setattr(grouping, "REPEATS_PER_PIECE", 2)
    market.lists(job(1), [0, 1, 1, 1, 1, 1, 6, 7], copies=2).lists(job(2), [1, 1, 8])
    market.lists(job(3, None), [0]).lists(job(4, text="No skills"), [0])
    market.snapshot_rows += [(None, *market.snapshot_rows[0][1:])]
    history = market.history(TAXONOMY).parsed_once().folded_once()
    for name in marts.FACT_TABLES:
        assert_same_rows(
            build_fact_by_date(name, history), marts.MART_BUILDERS[name](history)
        )


def test_raw_postings_for_checks_match_join_with_blanked_payloads(market):
    market.lists(job(1), [0, 0]).lists(job(2), [0, 1], copies=2).lists(
        job(3), [0], copies=0
    )
    market.lists(job(None), [0])
    market.payload_rows += [(*market.payload_rows[0][:3], None)]
    joined_df = storage.raw_postings(market.snapshots, market.payloads)
    expected_df = joined_df.selectExpr(
        "* EXCEPT (payload)", "left(payload, 0) AS payload"
    )
    assert_same_rows(get_raw_postings_for_checks(market.history()), expected_df)


def test_shuffle_before_write_is_needed_only_when_dates_span_partitions(
    spark, workspace
):
    snapshots = make_constant_history(spark).snapshots
    table = workspace.store.snapshots
    assert table.is_scattered(snapshots.repartition(8, "posting_key"))
    assert not table.is_scattered(snapshots.repartition(8, "snapshot_date"))


def test_dim_company_is_built_from_weekly_groups_without_extra_join(market):
    market.lists(job(1), [0, 7, 9, 9], copies=2).lists(job(2, isRemote=True), [8, 9])
    market.lists(job(3), [8]).lists(job(4), [9], token="bolt").lists(
        job(5), [7], token="gone"
    )
    market.lists(job(6), [10], copies=0)
    history = market.history().parsed_once().folded_once()
    companies = marts.dim_company(history)
    assert set(companies.inputFiles()) == set(history.folded.inputFiles())
    assert_same_rows(companies, marts.dim_company(market.history()))
