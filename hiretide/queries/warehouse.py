"""Queries that build, refresh and read the warehouse."""

from collections.abc import Collection
from datetime import timedelta
from functools import reduce
from itertools import starmap
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretide.operators import marts
from hiretide.operators.grouping import join_group_aggregates
from hiretide.operators.profiles import describe_tables
from hiretide.operators.skill_lists import count_skills_from_fact
from hiretide.plans import archive, catalog, console, incremental
from hiretide.plans.analyses import analyse
from hiretide.plans.build import build_marts
from hiretide.plans.load import load_taxonomy
from hiretide.queries.common import (
    create_scratch_workspace,
    join_counts,
    load_history,
    count_by_key,
    build_warehouse_tables,
)
from hiretide.session import run_concurrently
from hiretide.sources.exports import read_csv, write_csv
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import new_scratch_folder
from hiretide.sources.small import create_small_df
from hiretide.sources.workspace import Workspace

LOOK_BACK = timedelta(days=30)

OPEN_TITLES_AND_PAY_SQL = """
SELECT company_name, title, compensation_summary,
       count(*) AS postings, min(first_seen_date) AS first_seen_date
FROM dim_posting
WHERE is_open
GROUP BY company_name, title, compensation_summary
"""

CONSOLE_STATEMENTS = (
    "DESCRIBE dim_posting",
    "EXPLAIN SELECT * FROM marts.dim_company",
    "DROP TABLE marts.dim_posting",
    "SELECT * FROM marts.no_such_table",
    "SELECT job_family, count(*) FROM marts.dim_posting GROUP BY 1",
    "SELECT ats, count(*) FROM raw.postings GROUP BY 1",
    "SELECT ats, count(*) FROM staging.unified_postings GROUP BY 1",
)


def load_skill_taxonomy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the taxonomy as an editable CSV file, then load that file into a table."""
    workspace = create_scratch_workspace(spark)
    write_csv(InputReader(spark, sf_dir).read("skills"), f"{workspace.root}/skills.csv")
    load_taxonomy(f"{workspace.root}/skills.csv", workspace.taxonomy)
    return workspace.taxonomy.read()


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and register the staging views and mart tables, and return statistics for each."""
    history = load_history(spark, sf_dir, skills=True)
    release = build_marts(history, create_scratch_workspace(spark).warehouse)
    prefix = f"hiretide_{uuid4().hex[:8]}_"
    layers = catalog.register_warehouse(
        release, InputReader(spark, sf_dir).store(), prefix
    )

    def get_table_stats(layer: str, name: str) -> DataFrame:
        df = spark.table(layers[layer][name])
        is_view = spark.catalog.getTable(layers[layer][name]).tableType == "VIEW"
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS object_name",
            f"'{'view' if is_view else 'table'}' AS kind",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            "count(DISTINCT company_token) AS companies",
        )

    stats_dfs = [
        get_table_stats(layer, name)
        for layer in ("staging", "marts")
        for name in layers[layer]
    ]
    return reduce(DataFrame.union, stats_dfs)


def warehouse_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the warehouse tables with their sizes and columns."""
    return describe_tables(build_warehouse_tables(spark, sf_dir))


def adhoc_sql_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export an ad hoc query on open titles and pay to CSV, and read the export back."""
    tables = {"dim_posting": marts.dim_posting(load_history(spark, sf_dir))}
    path = new_scratch_folder(spark, "export")
    result_df = console.export_query(spark, OPEN_TITLES_AND_PAY_SQL, tables, path)
    return read_csv(spark, path, result_df.schema)


def rebuild_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the marts as of 30 days before the latest snapshot and return their postings."""
    history = load_history(spark, sf_dir, skills=True)
    ((latest_date,),) = history.snapshots.selectExpr("max(snapshot_date)").collect()
    as_of = latest_date and latest_date - LOOK_BACK
    release = build_marts(
        history.until(as_of).narrowed(), create_scratch_workspace(spark).warehouse
    )
    postings_df = release.read("dim_posting").select(
        "posting_key",
        F.lit(as_of).cast("date").alias("as_of_date"),
        "company_name",
        "title",
        "job_family",
        "location_raw",
        "first_seen_date",
        "last_seen_date",
        "snapshots_observed",
        "is_open",
        "days_observed_open",
    )
    skill_counts_df = count_by_key(
        release.read("fct_posting_skill"), "posting_key", "count(*) AS skill_rows"
    )
    return postings_df.join(skill_counts_df, "posting_key", "left").fillna(
        0, ["skill_rows"]
    )


def refresh_landed_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist landed data, refresh the affected fact partitions and return counts per date."""
    workspace = _create_workspace_with_marts(spark, sf_dir, marts.FACT_TABLES)
    files_df = InputReader(spark, sf_dir).read_for_parsing("landing_files")
    refreshed_dates = incremental.refresh_landed(files_df, workspace)
    release = workspace.warehouse.current()
    count_dfs = [
        count_by_key(
            release.read("fct_posting_snapshot"),
            "snapshot_date",
            "count(*) AS posting_rows",
            "count(DISTINCT requisition_key) AS roles",
        ),
        count_by_key(
            release.read("fct_posting_skill"),
            "snapshot_date",
            "count(*) AS skill_rows",
            "count(DISTINCT posting_key) AS tagged_postings",
        ),
    ]
    is_refreshed = F.col("snapshot_date").isin(refreshed_dates)
    return join_counts("snapshot_date", count_dfs).withColumn("refreshed", is_refreshed)


def retag_after_taxonomy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the revised taxonomy to the skill fact table and return gains and losses per skill."""
    reader = InputReader(spark, sf_dir)
    history = load_history(spark, sf_dir, skills=True)
    warehouse = create_scratch_workspace(spark).warehouse
    old_release = build_marts(history, warehouse, ["fct_posting_skill"])
    changes_df = incremental.apply_taxonomy(
        reader.store(), warehouse, reader.read("skills_revised")
    )
    old_df, new_df = (
        count_skills_from_fact(release.read("fct_posting_skill")).selectExpr(
            "posting_key", "skill", f"fact_rows AS {alias}"
        )
        for release, alias in [(old_release, "old"), (warehouse.current(), "new")]
    )
    diff_df = count_by_key(
        old_df.join(new_df, ["posting_key", "skill"], "full"),
        "skill",
        "sum(old) AS rows_before",
        "sum(new) AS rows_after",
        "count_if(old IS NULL) AS postings_gained",
        "count_if(new IS NULL) AS postings_lost",
    )
    return join_counts("skill", [changes_df, diff_df], "left")


def refresh_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist landed data, refresh all marts and return postings with counts from the other marts."""
    workspace = _create_workspace_with_marts(spark, sf_dir)
    incremental.refresh_landed(
        InputReader(spark, sf_dir).read_for_parsing("landing_files"), workspace
    )
    read_table = workspace.warehouse.current().read
    snapshot_counts_df = count_by_key(
        read_table("fct_posting_snapshot"),
        "posting_key",
        "count(*) AS fact_rows",
        "sum(requisition_weight) AS role_days",
    )
    skill_counts_df = count_by_key(
        read_table("fct_posting_skill"), "posting_key", "count(*) AS skill_rows"
    )
    company_counts_df = count_by_key(
        read_table("dim_company"),
        "company_token",
        "sum(open_postings) AS company_postings",
        "sum(open_requisitions) AS company_roles",
    )
    postings_df = read_table("dim_posting")
    count_columns = [
        name
        for df in (snapshot_counts_df, skill_counts_df, company_counts_df)
        for name in df.columns[1:]
    ]
    joined_df = postings_df.join(snapshot_counts_df, "posting_key", "left").join(
        skill_counts_df, "posting_key", "left"
    )
    joined_df = join_group_aggregates(
        joined_df, company_counts_df, ["company_token"], "left"
    )
    return joined_df.fillna(0, count_columns).select(
        *postings_df.columns, *count_columns
    )


def archive_retired_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive companies no longer listed and return retained and archived counts per company."""
    reader = InputReader(spark, sf_dir)
    workspace = _create_workspace_with_marts(spark, sf_dir)
    archive.archive_retired(reader.read("companies"), workspace)
    retained_df = workspace.store.snapshots.read()
    archived_df = archive.archived(workspace, "snapshots")
    keys_df = (
        retained_df.union(archived_df).select("company_token", "posting_key").distinct()
    )
    release = workspace.warehouse.current()
    tables = {
        "kept_rows": retained_df,
        "archived_rows": archived_df,
        "archived_payloads": keys_df.join(
            archive.archived(workspace, "payloads"), "posting_key"
        ),
        "postings": release.read("dim_posting"),
        "skill_rows": release.read("fct_posting_skill"),
    }
    count_dfs = [
        count_by_key(df, "company_token", f"count(*) AS {name}")
        for name, df in tables.items()
    ]
    joined_df = join_counts("company_token", count_dfs)
    return joined_df.selectExpr(
        "company_token", "archived_rows > 0 AS retired", *tables
    )


def explain_skill_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use published marts to check whether the job family mix explains a skill's weekly change."""
    warehouse = create_scratch_workspace(spark).warehouse
    build_marts(load_history(spark, sf_dir, skills=True), warehouse)
    return analyse(warehouse, "explain_skill_shifts")


def warehouse_console(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the warehouse tables, run sample SQL statements and return each outcome and result."""
    sql_console = console.SqlConsole(
        Workspace(spark, _create_workspace_with_marts(spark, sf_dir).root)
    )
    results = [
        console.StatementResult("ok", sql_console.list_tables()),
        *sql_console.answers(CONSOLE_STATEMENTS),
    ]
    placeholder_df = create_small_df(
        spark, [{"label": "", "value": ""}], "label STRING, value STRING"
    )

    def format_result(
        request_number: int, result: console.StatementResult
    ) -> DataFrame:
        df = (
            placeholder_df
            if result.rows is None or len(result.rows.columns) < 2
            else result.rows
        )
        return df.select(
            F.lit(request_number).alias("request"),
            df[0].cast("string").alias("label"),
            df[1].cast("string").alias("value"),
            F.lit(result.outcome).alias("outcome"),
        )

    return reduce(DataFrame.union, starmap(format_result, enumerate(results, start=1)))


def _create_workspace_with_marts(
    spark: SparkSession, sf_dir: str, mart_names: Collection[str] = marts.MART_BUILDERS
) -> Workspace:
    """Create a scratch workspace with a copy of the input history and marts published from it."""
    reader = InputReader(spark, sf_dir)
    workspace = create_scratch_workspace(spark)
    run_concurrently(
        spark,
        lambda: workspace.store.add(
            reader.read("store_snapshots"), reader.read("store_payloads")
        ),
        lambda: build_marts(
            load_history(spark, sf_dir, skills=True), workspace.warehouse, mart_names
        ),
    )
    return workspace
