"""Tests for presence, edits, reposts and lineage on small histories with known results."""

import random

from hiretide.operators import demand, graphs, lifecycle, marts, presence
from tests.building import TAXONOMY, day, make_df, job
from tests.comparing import collect_sorted_rows


def test_outages_and_flows_use_snapshot_dates_not_calendar_days(market):
    market.lists(job(1), [0, 1, 5, 6, 9], token="steady")
    market.lists(job(1), [0, 0, 6]).lists(job(2), [0]).lists(job(None), [0])
    assert collect_sorted_rows(presence.find_board_outages(market.snapshots)) == [
        ("acme", day(1), day(5), 2, False, 2, 1),
        ("acme", day(9), day(9), 1, True, 1, None),
    ]
    assert collect_sorted_rows(
        presence.compute_posting_flows(market.snapshots).filter(
            "company_token = 'acme'"
        )
    ) == [
        ("acme", day(0), 2, 2, 0, 0),
        ("acme", day(1), 0, 0, 0, 2),
        ("acme", day(6), 1, 0, 1, 0),
        ("acme", day(9), 0, 0, 0, 1),
    ]


def test_reverting_to_earlier_state_starts_new_period(market):
    market.lists(job(1), [0, 2, 7], segment=None).lists(
        job(1), [2, 3], ats="greenhouse", hour=5
    )
    columns = "first_date last_date ats is_current moved_vendor".split()
    assert collect_sorted_rows(
        presence.build_company_history(market.snapshots), *columns
    ) == [
        (day(0), day(2), "ashby", False, False),
        (day(3), day(3), "greenhouse", False, True),
        (day(7), day(7), "ashby", True, True),
    ]


def test_edits_and_version_periods(market):
    market.lists(job(1, "First"), [0, 1, 4, 8]).lists(job(1, "Second", None), [3])
    market.lists(job(1, "First", team="Core"), [9]).lists(job(2), [6])
    periods = presence.build_version_periods(market.snapshots).filter(
        "posting_key = 'acme:1'"
    )
    assert collect_sorted_rows(
        periods, "period_number", "valid_from", "snapshots", "is_current"
    ) == [
        (1, day(0), 2, False),
        (2, day(3), 1, False),
        (3, day(4), 1, False),
        (4, day(8), 1, False),
        (5, day(9), 1, True),
    ]
    assert collect_sorted_rows(
        lifecycle.posting_edits(market.history()).drop("posting_key")
    ) == [
        (day(3), day(1), ["description_text", "title"], "First", "Second", False),
        (day(4), day(3), ["description_text", "title"], "Second", "First", True),
        (day(9), day(8), [], "First", "First", False),
    ]


def test_skill_trend_counts_posting_once_per_day_over_long_history(market):
    market.lists(job(1, text="SQL"), range(140)).lists(
        job(1, text="SQL too"), range(60, 70)
    )
    market.lists(job(2, text=None), range(141))
    trend = demand.skill_trend(market.history(TAXONOMY))
    expected = [(day(n), 1, 0.5) for n in range(140)] + [(day(140), 0, 0.0)]
    assert collect_sorted_rows(trend, "snapshot_date", "postings", "share") == expected


def test_long_repost_chain_resolves_to_root_posting(market):
    for i in range(30):
        market.lists(job(f"{i:02d}"), [2 * i])
    market.lists(job("twin"), [2]).lists(job("too late"), [89]).lists(
        job("untitled", None), [3]
    )
    chains = lifecycle.repost_chains(marts.posting_states(market.history()))
    assert collect_sorted_rows(
        chains, "posting_key", "root_key", "depth", "days_searching"
    ) == [
        *((f"acme:{i:02d}", "acme:00", i, 2 * i) for i in range(30)),
        ("acme:too late", "acme:too late", 0, 0),
        ("acme:twin", "acme:00", 1, 2),
        ("acme:untitled", "acme:untitled", 0, 0),
    ]


def test_title_edits_merge_roles_into_one_lineage(market):
    market.lists(job(1, "A"), [0]).lists(job(2, "a "), [1]).lists(job(2, "B"), [2])
    market.lists(job(3, "B"), [3]).lists(job(3, None), [4])
    market.lists(job(4, None), [0]).lists(job(5, None), [0])
    assert collect_sorted_rows(lifecycle.build_role_lineage(market.history())) == [
        *(
            (f"acme:{posting_id}", "acme:1", 3, 2, day(0), day(4))
            for posting_id in (1, 2, 3)
        ),
        *(
            (f"acme:{posting_id}", f"acme:{posting_id}", 1, 0, day(0), day(0))
            for posting_id in (4, 5)
        ),
    ]


def test_connected_components_of_random_path_and_star_graphs(spark):
    path_nodes = list(range(200))
    random.Random(1).shuffle(path_nodes)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, (700, 700), (None, 1)]
    components = graphs.connected_components(make_df(spark, "a INT, b INT", edges))
    assert collect_sorted_rows(components, "node", "component") == [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]


def test_survival_curve_censors_open_postings_and_can_reach_zero(market):
    market.lists(job("unknown start"), [0, 1]).lists(job("short"), [1]).lists(
        job("open"), [8, 9]
    )
    market.lists(job("long"), [1, 5]).lists(job("longer"), [1, 8])
    curve = lifecycle.survival_curves(marts.dim_posting(market.history()))
    assert collect_sorted_rows(curve, "duration_days", "at_risk", "survival") == [
        (0, 4, 0.75),
        (1, 3, 0.75),
        (4, 2, 0.375),
        (7, 1, 0.0),
    ]
