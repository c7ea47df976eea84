"""Run the jobs from the command line. The exit code is 1 when a job reports a failure."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hiretide.errors import HiretideError
from hiretide.operators import reports, search
from hiretide.operators.history import PostingHistory
from hiretide.operators.skill_lists import count_skills_from_fact
from hiretide.plans import analyses, build, catalog, importing, incremental, load
from hiretide.plans.archive import archive_retired
from hiretide.plans.console import SqlConsole
from hiretide.plans.daily import release_days, run_daily
from hiretide.plans.landing import land_boards
from hiretide.plans.persist import persist_days
from hiretide.plans.repair import repair_store
from hiretide.plans.report import export_report
from hiretide.plans.scoring import SCORERS
from hiretide.queries import discover_queries
from hiretide.schemas import SAVED_SEARCHES
from hiretide.session import get_spark_session
from hiretide.sources.exports import write_csv
from hiretide.sources.inputs import InputReader
from hiretide.sources.landing import read_plain_files
from hiretide.sources.small import create_small_df
from hiretide.sources.warehouse import Warehouse
from hiretide.sources.workspace import Workspace
from hiretide.streaming.ingest import EnvelopePersister
from hiretide.streaming.jobs import STREAMING_JOBS, catch_up
from hiretide.streaming.sinks import drain

log = logging.getLogger("hiretide")

# Shared argparse definitions; each command selects the options it accepts.
OPTIONS = {
    "--workspace": {
        "required": True,
        "help": "folder of the landing files, store and warehouse",
    },
    "--inputs": {
        "required": True,
        "help": "folder of the input tables, each <name>.parquet",
    },
    "--inputs/--workspace": {
        "required": True,
        "help": "folder of input tables, or a workspace",
    },
    "--model-folder": {"help": "save the query's model in this new folder"},
    "--daily-files": {
        "action": "store_true",
        "help": "the source has one file per date",
    },
    "--all-landed": {"action": "store_true", "help": "first persist every landed date"},
    "--since": {"type": date.fromisoformat, "help": "the first date to count"},
    "--until": {"type": date.fromisoformat, "help": "the last date to count"},
    "--date": {
        "type": date.fromisoformat,
        "help": "only this snapshot date (default: all)",
    },
    "--only": {"help": "only the boards of this vendor or token"},
    "--plain-files": {
        "help": "read <date>/<name>.json below this folder, not the landing folder"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "build a separate warehouse for a past date",
    },
    "--unchecked": {
        "action": "store_true",
        "help": "publish without running the data checks",
    },
    "--warn-only": {"nargs": "*", "help": "checks that don't block publication"},
    "--register": {
        "metavar": "PREFIX",
        "help": "define <PREFIX>raw, staging and marts",
    },
    "--scope": {
        "choices": ("history", "current"),
        "default": "history",
        "help": "skills to count",
    },
    "--file": {"type": Path, "help": "read the query from this file"},
    "--csv": {
        "help": "write the whole result to this folder instead of printing some of it"
    },
    "--limit": {"type": int, "default": 50, "help": "rows to print (default: 50)"},
    "--text": {"dest": "search_text", "help": "text in the title, company or location"},
    "--family": {},
    "--seniority": {},
    "--skill": {},
    "--data-only": {"action": "store_true"},
    "--remote-only": {"action": "store_true"},
    "--pay-only": {"action": "store_true"},
    "--sort-by": {"choices": (*search.TEXT_SORT_COLUMNS, "age")},
    "--descending": {"dest": "sort_ascending", "action": "store_false"},
    "csv_file": {
        "help": "a file with the columns skill, category, pattern and confidence"
    },
    "target": {"help": "folder to write to"},
    "dates": {
        "nargs": "*",
        "type": date.fromisoformat,
        "help": "landed dates to persist first",
    },
    "analysis": {"choices": analyses.ANALYSES},
    "model": {"choices": SCORERS},
    "model_folder": {"help": "where `query --model-folder` saved the model"},
    "statement": {"nargs": "?", "default": "", "help": "the query, in Spark SQL"},
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

Handler = Callable[[SparkSession, Namespace], bool | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, options: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. A handler returns False if its job failed."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options.split()
        return handler

    return register


@command("daily", "--workspace --inputs --date --warn-only --unchecked")
def _daily(spark, args):
    """Land fetched days, and release each one with which the warehouse passes its checks."""
    reader = InputReader(spark, args.inputs)
    workspace = Workspace(spark, args.workspace)
    responses_df = reader.read_for_parsing("board_responses")
    companies_df = reader.read("companies")
    job_args = responses_df, companies_df, workspace.skills(), workspace, args.date
    warn_only = build.COMPANY_CHECKS if args.warn_only is None else args.warn_only
    results = (
        run_daily(*job_args)
        if args.unchecked
        else list(release_days(*job_args, warn_only))
    )
    return bool(results) and all(
        result.outcome in ("committed", "published") for result in results
    )


@command("land", "--workspace --inputs --date --only")
def _land(spark, args):
    """Turn fetched board responses into envelope files."""
    reader = InputReader(spark, args.inputs)
    landing = Workspace(spark, args.workspace).landing
    responses_df = reader.read_for_parsing("board_responses")
    companies_df = reader.read("companies")
    result = land_boards(responses_df, companies_df, landing, args.date, args.only)
    return bool(result.health) and not result.failed_dates


@command("persist", "--workspace --date --plain-files")
def _persist(spark, args):
    """Merge landed envelopes into the store."""
    workspace = Workspace(spark, args.workspace)
    if args.plain_files:
        files = read_plain_files(spark, args.plain_files)
    else:
        files = workspace.landing.files(args.date and [args.date])
    persist_days(files, workspace.store, workspace.landing.quarantine, args.date)


@command("persist-new", "--workspace")
def _persist_new(spark, args):
    """Persist only the envelopes that have landed since this command last ran."""
    workspace = Workspace(spark, args.workspace)
    quarantine = workspace.landing.quarantine
    persister = EnvelopePersister(
        workspace.store, quarantine, workspace.stream("persist")
    )
    drain(persister.writer(workspace.landing.stream()))


@command("follow", "--workspace --inputs job --csv --limit")
def _follow(spark, args):
    """Bring a streaming job up to date with the files added to the input tables, and show it."""
    stream_dir = Workspace(spark, args.workspace).stream(args.job)
    _output_result(
        catch_up(args.job, InputReader(spark, args.inputs), stream_dir), args
    )


@command("import-store", "--workspace --inputs --daily-files")
def _import_store(spark, args):
    """Start a store from existing tables, and set aside the rows that lack a required column."""
    reader = InputReader(spark, args.inputs)
    source = (
        importing.daily_files(spark, args.inputs)
        if args.daily_files
        else reader.store()
    )
    return not importing.import_store(
        source, Workspace(spark, args.workspace)
    ).load.unresolved_rows


@command("archive", "--workspace --inputs")
def _archive(spark, args):
    """Move the companies that are no longer listed from the store to the archive."""
    archive_retired(
        InputReader(spark, args.inputs).read("companies"),
        Workspace(spark, args.workspace),
    )


@command("load-taxonomy", "--workspace csv_file")
def _load_taxonomy(spark, args):
    """Replace the workspace's taxonomy by a CSV file, and report its flaws."""
    load.load_taxonomy(args.csv_file, Workspace(spark, args.workspace).taxonomy)


@command("load-raw", "--workspace")
def _load_raw(spark, args):
    """Write the raw postings as a table, and reconcile them with the store."""
    workspace = Workspace(spark, args.workspace)
    snapshots_df = workspace.store.snapshots.read()
    payloads_df = workspace.store.payloads.read()
    return not load.load_raw_postings(
        snapshots_df, payloads_df, workspace.raw_postings
    ).unresolved_rows


@command("build", "--workspace --as-of --unchecked --warn-only --register")
def _build(spark, args):
    """Rebuild the marts, and publish them if they pass their checks."""
    workspace = Workspace(spark, args.workspace)
    history = PostingHistory.in_store(workspace.store, workspace.skills())
    warehouse = workspace.warehouse
    load.require_snapshots(history.snapshots)
    if args.as_of:
        history = history.until(args.as_of)
        warehouse = Warehouse(spark, f"{workspace.root}/as_of/{args.as_of}")
    if args.unchecked:
        build.build_marts(history, warehouse)
    elif not build.build_if_checks_pass(
        history, warehouse, args.warn_only or ()
    ).passed:
        return False
    if args.register is not None:
        catalog.register_warehouse(warehouse.current(), workspace.store, args.register)
    return True


@command("rebuild", "--workspace --warn-only")
def _rebuild(spark, args):
    """Reconcile the store, build, check and export, stopping at the first stage that fails."""
    workspace = Workspace(spark, args.workspace)
    history = PostingHistory.in_store(workspace.store, workspace.skills())
    load.require_snapshots(history.snapshots)
    result = build.rebuild(
        history, workspace.warehouse, workspace.site, args.warn_only or ()
    )
    return result.failed_stage is None


@command("refresh", "--workspace dates --all-landed")
def _refresh(spark, args):
    """Bring the published marts up to date with the store, rewriting only the dates that differ."""
    workspace = Workspace(spark, args.workspace)
    if args.dates or args.all_landed:
        incremental.refresh_landed(
            workspace.landing.files(args.dates or None), workspace
        )
    else:
        incremental.refresh_marts(workspace.store, workspace.warehouse)


@command("retag", "--workspace")
def _retag(spark, args):
    """Apply the workspace's taxonomy to the published skill fact."""
    workspace = Workspace(spark, args.workspace)
    changes_df = incremental.apply_taxonomy(
        workspace.store, workspace.warehouse, workspace.skills()
    )
    changes_df.filter("change != 'same'").show(100, truncate=False)


@command("repair", "--workspace target")
def _repair(spark, args):
    """Write a consistent copy of the store, restoring lost payloads from the landing folder."""
    workspace = Workspace(spark, args.workspace)
    snapshots_df = workspace.store.snapshots.read()
    payloads_df = workspace.store.payloads.read()
    repair_store(snapshots_df, payloads_df, workspace.landing.files(), args.target)


@command("report", "--workspace --scope")
def _report(spark, args):
    """Export the report's data from the published marts."""
    workspace = Workspace(spark, args.workspace)
    export_report(workspace.warehouse, workspace.site, args.scope)


@command(
    "search",
    "--workspace --text --family --seniority --skill --data-only --remote-only --pay-only "
    "--sort-by --descending --scope --csv --limit",
)
def _search(spark, args):
    """Show the first page of a search among the open postings."""
    release = Workspace(spark, args.workspace).warehouse.current()
    skill_counts_df = count_skills_from_fact(release.read("fct_posting_skill"))
    feed_df = reports.build_open_feed(
        release.read("dim_posting"), skill_counts_df, args.scope
    )
    search_df = create_small_df(spark, [{"search_id": 1, **vars(args)}], SAVED_SEARCHES)
    _output_result(
        search.get_first_pages(feed_df, search_df)
        .drop("search_id")
        .orderBy("position"),
        args,
    )


@command("tables", "--workspace --csv --limit")
def _tables(spark, args):
    """List the warehouse's tables with their sizes and columns."""
    metadata_df = SqlConsole(Workspace(spark, args.workspace)).describe_tables()
    _output_result(metadata_df.orderBy("table_name", "position"), args)


@command("sql", "--workspace statement --file --csv --limit")
def _sql(spark, args):
    """Query, describe or explain the tables of the raw, staging and marts layers, read-only."""
    statement = args.file.read_text(encoding="utf-8") if args.file else args.statement
    _output_result(SqlConsole(Workspace(spark, args.workspace)).run(statement), args)


@command("analyse", "--workspace analysis --csv --limit")
def _analyse(spark, args):
    """Run an analysis on the published marts alone."""
    _output_result(
        analyses.analyse(Workspace(spark, args.workspace).warehouse, args.analysis),
        args,
    )


@command("query", "--inputs/--workspace name --model-folder --csv --limit")
def _query(spark, args):
    """Run one of the ready-made queries over input tables, or over a workspace's store."""
    query = discover_queries()[args.name]
    if args.model_folder:
        if "model_folder" not in inspect.signature(query).parameters:
            raise HiretideError(f"{args.name} has no model to save")
        query = partial(query, model_folder=args.model_folder)
    _output_result(query(spark, args.inputs), args)


@command("score", "--inputs/--workspace model model_folder --csv --limit")
def _score(spark, args):
    """Score all postings with a model that was saved earlier."""
    _output_result(
        SCORERS[args.model](InputReader(spark, args.inputs), args.model_folder), args
    )


@command("sketch", "--workspace --date")
def _sketch(spark, args):
    """Store small daily summaries, from which `distinct` answers for any period."""
    workspace = Workspace(spark, args.workspace)
    analyses.update_sketches(
        workspace.store.snapshots.read(), workspace.sketches, args.date
    )


@command("distinct", "--workspace --since --until --csv --limit")
def _distinct(spark, args):
    """Estimate the distinct postings and versions per segment in a range of dates."""
    sketches = Workspace(spark, args.workspace).sketches
    _output_result(analyses.distinct_postings(sketches, args.since, args.until), args)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(df, args.csv)
    else:
        df.show(args.limit, truncate=60 if len(df.columns) > 1 else False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = ArgumentParser(prog="hiretide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            subparser.add_argument(*option.split("/"), **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        return 1 if handler(get_spark_session(), args) is False else 0
    except HiretideError as error:
        log.error("%s", error)
        return 1
