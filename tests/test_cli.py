import json
import re
from pathlib import Path
from uuid import uuid4

import pytest

from hiretide import schemas
from hiretide.cli import main
from hiretide.operators.marts import MART_BUILDERS
from hiretide.queries import discover_queries
from tests.building import day, make_envelope, make_df, job, make_response
from tests.comparing import collect_sorted_rows


@pytest.fixture
def inputs(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    responses = [
        make_response(0, "acme", [job(1), job(2, "Recruiter")]),
        make_response(1, "acme", [job(1)]),
    ]
    responses.append(make_response(2, "acme", [], status=500))
    make_df(spark, schemas.RESPONSES, responses).write.parquet(
        f"{input_dir}/board_responses.parquet"
    )
    companies = make_df(spark, schemas.COMPANIES, [("acme", "Acme", "ashby", None)])
    companies.write.parquet(f"{input_dir}/companies.parquet")
    taxonomy = "skill,category,pattern,confidence\nPython,tool,python,high\n"
    (input_dir / "skills.csv").write_text(taxonomy)
    return input_dir


@pytest.fixture
def run(workspace):
    return lambda *args: main([*map(str, args), "--workspace", workspace.root])


def test_cli_pipeline_end_to_end(spark, run, inputs, workspace, tmp_path, capsys):
    assert [run("persist"), run("build"), run("report")] == [1, 1, 1]
    assert run("load-taxonomy", inputs / "skills.csv") == 0
    assert run("land", "--inputs", inputs) == 1
    assert run("persist", "--date", day(0)) == 0
    assert [
        run("load-raw"),
        run("rebuild"),
        run("persist-new"),
        run("refresh", day(1)),
    ] == [0] * 4
    assert [run("retag"), run("report", "--scope", "current"), run("tables")] == [0] * 3
    assert run("build", "--as-of", day(0), "--unchecked") == 0
    assert run("repair", tmp_path / "repaired") == 0

    capsys.readouterr()
    assert run("search", "--skill", "Python", "--sort-by", "age", "--descending") == 0
    stdout = capsys.readouterr().out
    assert "Data Engineer" in stdout and "Recruiter" not in stdout

    query = "SELECT title, job_family FROM dim_posting WHERE NOT is_open"
    (tmp_path / "closed.sql").write_text(query)
    assert (
        run("sql", "--file", tmp_path / "closed.sql", "--csv", tmp_path / "closed") == 0
    )
    exported_df = spark.read.csv(str(tmp_path / "closed"), header=True)
    assert collect_sorted_rows(exported_df) == [("Recruiter", "people")]
    assert run("sql", "DROP TABLE dim_posting") == 1


def test_daily_command_fails_on_rejected_day(run, inputs, workspace):
    run("load-taxonomy", inputs / "skills.csv")
    assert run("daily", "--inputs", inputs, "--date", day(2)) == 1
    assert not workspace.warehouse.exists()
    assert run("daily", "--inputs", inputs, "--date", day(1)) == 0
    assert collect_sorted_rows(workspace.store.snapshots.read(), "snapshot_date") == [
        (day(1),)
    ]


def test_failed_quality_check_blocks_writes_to_store_and_marts(
    spark, run, inputs, workspace
):
    invalid_rows = [
        make_response(3, "acme", [job(5, None)]),
        make_response(4, "acme", [job(None)]),
    ]
    responses = make_df(spark, schemas.RESPONSES, invalid_rows)
    responses.write.parquet(f"{inputs}/board_responses.parquet", mode="append")
    run("load-taxonomy", inputs / "skills.csv")
    assert [run("daily", "--inputs", inputs, "--date", day(n)) for n in (1, 3, 4)] == [
        0,
        1,
        1,
    ]
    assert collect_sorted_rows(workspace.store.payloads.read(), "posting_key") == [
        ("acme:1",)
    ]
    assert workspace.warehouse.latest_number() == workspace.site.latest_number() == 1
    warn_only_args = "--warn-only", "not_null:dim_posting.title"
    assert run("daily", "--inputs", inputs, "--date", day(3), *warn_only_args) == 0
    postings = workspace.warehouse.current().read("dim_posting")
    assert collect_sorted_rows(postings, "posting_key", "is_open") == [
        ("acme:1", False),
        ("acme:5", True),
    ]


def test_workspace_serves_queries_and_persists_models_and_sketches(
    spark, run, inputs, market, workspace, tmp_path
):
    def run_and_read_csv(*args):
        output_dir = tmp_path / uuid4().hex
        assert run(*args, "--csv", output_dir) == 0
        return spark.read.csv(str(output_dir), header=True)

    pay = {"compensationTierSummary": "$10K-$20K"}
    market.lists(job(1, "People Partner", compensation=pay), [0, 1]).lists(
        job(2, None), [0]
    )
    workspace.store.add(market.snapshots, market.payloads)
    assert (
        run("load-taxonomy", inputs / "skills.csv") == run("build", "--unchecked") == 0
    )

    assert collect_sorted_rows(
        run_and_read_csv("query", "skill_trend"), "postings"
    ) == [("1",), ("2",)]
    assert collect_sorted_rows(
        run_and_read_csv("analyse", "family_counts"), "family"
    ) == [("people",)]
    table_names = {row.table_name for row in run_and_read_csv("tables").collect()}
    assert table_names == {*MART_BUILDERS, "raw_postings", "skills"}
    schema_rows = run_and_read_csv("sql", "DESCRIBE marts.dim_posting").collect()
    assert {row.col_name for row in schema_rows} == set(schemas.DIM_POSTING_COLUMNS)
    assert collect_sorted_rows(
        run_and_read_csv("sql", "SELECT 'raw.postings', count(*) FROM `raw`.postings")
    ) == [("raw.postings", "3")]

    assert run("sketch") == 0
    assert set(
        collect_sorted_rows(run_and_read_csv("distinct", "--since", day(1)), "postings")
    ) == {("1",)}

    assert run("score", "job-family", tmp_path / "family") == 1
    assert run("query", "infer_job_family", "--model-folder", tmp_path / "family") == 0
    assert (
        run("query", "estimate_undisclosed_pay", "--model-folder", tmp_path / "pay")
        == 0
    )
    assert (
        run_and_read_csv("score", "job-family", tmp_path / "family")
        .first()
        .predicted_family
        == "people"
    )
    assert float(
        run_and_read_csv("score", "pay", tmp_path / "pay").first()[1]
    ) == pytest.approx(15)


def test_streaming_job_processes_each_input_file_once(spark, run, inputs, tmp_path):
    for export_name in ("first", "second"):
        assert (
            run(
                "follow",
                "board-status",
                "--inputs",
                inputs,
                "--csv",
                tmp_path / export_name,
            )
            == 0
        )
        status_df = spark.read.csv(str(tmp_path / export_name), header=True)
        assert collect_sorted_rows(
            status_df, "token", "attempts", "failures_since"
        ) == [("acme", "3", "1")]


def test_plain_files_can_be_persisted(run, workspace, tmp_path):
    path, text = make_envelope(0, "acme", [job(1)])
    (tmp_path / "plain" / path).parent.mkdir(parents=True)
    (tmp_path / "plain" / path).write_text(json.dumps(json.loads(text), indent=2))
    assert run("persist", "--plain-files", tmp_path / "plain") == 0
    assert collect_sorted_rows(workspace.store.payloads.read(), "posting_key") == [
        ("acme:1",)
    ]


def test_builtin_query_runs_by_name(spark, data_dir, tmp_path):
    options = ["--inputs", str(data_dir / "sf0.001"), "--csv", str(tmp_path / "out")]
    assert main(["query", "posting_skill_lists", *options]) == 0
    exported_df = spark.read.csv(str(tmp_path / "out"), header=True, escape='"')
    assert isinstance(json.loads(exported_df.first().skill_set), list)


def test_documented_queries_match_discovered_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        discover_queries()
    )
