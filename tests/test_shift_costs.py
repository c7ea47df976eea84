from hiretide.operators import marts
from hiretide.operators.skill_shifts import explain_shifts
from hiretide.sources.scratch import materialize
from tests.building import job
from tests.comparing import collect_sorted_rows
from tests.measuring import (
    POSTINGS,
    spy_on_calls,
    measure_max_shuffle_records,
    make_constant_history,
)


def test_shifts_do_not_materialize_rows_per_company_and_skill(spark, monkeypatch):
    history = make_constant_history(spark).parsed_once()
    snapshots_df = history.snapshots
    history = history.with_snapshots(
        snapshots_df.withColumn("company_token", snapshots_df.posting_key)
    )
    fact_dfs = [
        materialize(marts.MART_BUILDERS[name](history).coalesce(1))
        for name in marts.FACT_TABLES
    ]
    write_calls = spy_on_calls(monkeypatch, type(snapshots_df.write), "parquet")
    shifts_df = explain_shifts(*fact_dfs)
    assert (
        max(spark.read.parquet(path).count() for _, path in write_calls) == 2 * POSTINGS
    )
    assert measure_max_shuffle_records(shifts_df) == 2 * POSTINGS
    assert collect_sorted_rows(
        shifts_df, "skill", "roles_before", "roles_after", "share_expected"
    ) == [(skill, POSTINGS, POSTINGS, 1.0) for skill in ("Python", "SQL", "Spark")]


def test_shifts_count_skills_across_multiple_blocks(market):
    skills = [f"tool{index:03}" for index in range(130)]
    market.lists(job(1, text=" ".join(skills)), [0, 6, 7]).lists(
        job(2, "Clerk", "None"), [0, 7]
    )
    market.lists(job(2, "Clerk", " ".join(skills[60:])), [13])
    taxonomy = [(skill, "tool", rf"\b{skill}\b", "high") for skill in skills]
    history = market.history(taxonomy).parsed_once()
    shifts_df = explain_shifts(
        *(marts.MART_BUILDERS[name](history) for name in marts.FACT_TABLES)
    )
    assert collect_sorted_rows(shifts_df, "skill", "share_before", "share_after") == [
        (skill, 0.5, 0.5 if index < 60 else 1.0) for index, skill in enumerate(skills)
    ]
