from pathlib import Path

import pytest

from hiretide import schemas
from hiretide.errors import HiretideError, MissingInputError
from hiretide.operators import marts
from hiretide.operators.history import PostingHistory
from hiretide.plans import analyses, archive, build, catalog, importing
from hiretide.plans.console import SqlConsole
from hiretide.sources.parquet import ParquetTable
from tests.building import TAXONOMY, day, make_df, job
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def sound(market):
    market.lists(job(1, text="Python and SQL"), [0, 1, 2]).lists(
        job(2, text="Spark"), [0, 1]
    )
    return market.lists(job(1, "Recruiter", text="SQL"), [1, 2], token="bolt")


def built_marts(market, workspace):
    store = workspace.store.add(market.snapshots, market.payloads)
    skills_df = make_df(market.spark, schemas.TAXONOMY, TAXONOMY)
    return build.build_marts(
        PostingHistory.in_store(store, skills_df), workspace.warehouse
    )


def stop(*_):
    raise InterruptedError


def assert_matches_full_build(workspace):
    release = workspace.warehouse.current()
    history = PostingHistory.in_store(
        workspace.store, release.read("skills")
    ).parsed_once()
    for mart_name, build_mart in marts.MART_BUILDERS.items():
        assert_same_rows(release.read(mart_name), build_mart(history))


def test_failed_check_leaves_published_marts_unchanged(sound, workspace):
    result = build.build_if_checks_pass(sound.history(TAXONOMY), workspace.warehouse)
    assert (result.passed, result.failed_checks, result.report.count()) == (
        True,
        [],
        31,
    )

    sound.lists(job(3, None), [2]).lists(job(4), [2, 2]).lists(
        job(5), [0], token="gone"
    )
    sound.lists(job(6), [2], token="bolt", name="Bolt Renamed")
    invalid_taxonomy = [
        *TAXONOMY,
        ("SQL", None, None, "high"),
        ("And", "word", "and", "certain"),
    ]
    result = build.build_if_checks_pass(
        sound.history(invalid_taxonomy), workspace.warehouse
    )
    assert not result.passed
    assert result.failed_checks == [
        "accepted_values:fct_posting_skill.match_confidence",
        "accepted_values:skills.confidence",
        "grain:fct_posting_skill.",
        "grain:fct_posting_snapshot.",
        "not_null:dim_posting.title",
        "not_null:skills.category",
        "not_null:skills.pattern",
        "relationships:dim_posting.company_token",
        "unique:dim_company.company_token",
        "unique:skills.skill",
    ]
    assert workspace.warehouse.current().read("dim_posting").count() == 3


def test_rebuild_reports_failed_stage(sound, workspace):
    def rebuild_and_get_failed_stage(warn_only=()):
        history = sound.history(TAXONOMY)
        return build.rebuild(
            history, workspace.warehouse, workspace.site, warn_only
        ).failed_stage

    sound.lists(job(5), [0], token="gone")
    assert rebuild_and_get_failed_stage() == "checks"
    assert not workspace.warehouse.exists() and not workspace.site.exists()
    assert rebuild_and_get_failed_stage(build.COMPANY_CHECKS) is None
    exported = {path.name for path in Path(workspace.site.current()).iterdir()}
    assert exported == {"feed", "summary", "skills", "seniority_levels", "panels"}
    sound.lists(job("lost"), [2], copies=0).lists(job("doubled"), [2], copies=2)
    assert rebuild_and_get_failed_stage(build.COMPANY_CHECKS) == "load"


def test_only_one_of_two_concurrent_releases_is_published(workspace):
    first = workspace.warehouse.draft()
    second = workspace.warehouse.draft()
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_interrupted_archive_recovers_without_data_loss(
    spark, sound, workspace, monkeypatch
):
    sound.lists(job(1), [0, 7, 7], token="gone").lists(job(None), [0], token="gone")
    built_marts(sound, workspace)
    tracked = [(token, token, "ashby", None) for token in ("acme", "bolt")]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ParquetTable, "replace_dates", stop)
        archive.archive_retired(make_df(spark, schemas.COMPANIES, tracked), workspace)
    archive.archive_retired(make_df(spark, schemas.COMPANIES, tracked[:1]), workspace)
    for name in archive.ARCHIVED_TABLES:
        retained_df = getattr(workspace.store, name).read()
        assert retained_df.filter("posting_key NOT LIKE 'acme:%'").isEmpty()
        assert_same_rows(
            retained_df.union(archive.archived(workspace, name)), getattr(sound, name)
        )
    assert_matches_full_build(workspace)


def test_import_quarantines_incomplete_rows_and_is_idempotent(
    spark, sound, workspace, tmp_path
):
    source = importing.daily_files(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        importing.import_store(source, workspace)
    sound.lists(job(None), [1], name=None).lists(job(7), [1], name="", segment=None)
    source.add(sound.snapshots, sound.payloads)
    for _ in range(2):
        result = importing.import_store(source, workspace)
    null_counts = {column: count for column, count in result.nulls.items() if count}
    assert null_counts == {"company_name": 1, "posting_id": 1}
    assert (*result.load.coverage, result.load.unresolved_rows) == (
        8,
        2,
        3,
        day(0),
        day(2),
        0,
    )
    rejected_df = workspace.rejected_snapshots.read()
    assert collect_sorted_rows(rejected_df, "null_columns") == [
        ("company_name,posting_id",)
    ]
    with pytest.raises(HiretideError, match="already"):
        importing.import_store(workspace.store, workspace)


def test_analyses_depend_only_on_marts(sound, workspace):
    with pytest.raises(MissingInputError):
        analyses.analyse(workspace.warehouse, "role_demand")
    build.build_marts(sound.history(TAXONOMY), workspace.warehouse)
    results = {
        name: analyses.analyse(workspace.warehouse, name) for name in analyses.ANALYSES
    }
    assert collect_sorted_rows(results["time_to_fill"]) == [
        ("data engineering", 1, 1, 1)
    ]
