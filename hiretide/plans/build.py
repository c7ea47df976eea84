"""Build the marts from the store, run data quality checks and publish the release."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from hiretide.operators import marts, quality, storage
from hiretide.operators.grouping import expand_to_daily_rows
from hiretide.operators.history import PostingHistory
from hiretide.plans import catalog
from hiretide.plans.load import check_store
from hiretide.plans.report import export_report
from hiretide.schemas import DIM_POSTING_COLUMNS, RAW_COLUMNS
from hiretide.session import run_concurrently
from hiretide.sources.editions import VersionedFolder
from hiretide.sources.scratch import delete_materialized
from hiretide.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

# These checks can fail on valid data when a job board is down for a day or has just migrated.
COMPANY_CHECKS = (
    "unique:dim_company.company_token",
    "relationships:dim_posting.company_token",
)


@dataclass(frozen=True)
class QualityGateResult:
    """The check report, failed checks as sorted `kind:table.column` names, and pass/fail status."""

    report: DataFrame
    failed_checks: list[str]
    passed: bool


@dataclass(frozen=True)
class RebuildResult:
    """`failed_stage` is `load`, `checks`, or None if the marts and the report were published."""

    failed_stage: str | None
    gate: QualityGateResult | None = None


def write_posting_dimension(
    release: Release, posting_states: DataFrame, latest_date: date | None
) -> None:
    """Write `dim_posting` along with the state needed for later incremental merges."""
    release.write("posting_states", marts.with_lifecycle(posting_states, latest_date))
    release.expose("dim_posting", "posting_states", DIM_POSTING_COLUMNS)


def build_fact_by_date(name: str, history: PostingHistory) -> DataFrame:
    """Build a fact table, partitioning it for the write before exploding by day and skill."""
    if name == "fct_posting_skill":
        tagged_df = history.weeks().filter("array_size(matches) > 0")
        return marts.fct_posting_skill(expand_to_daily_rows(tagged_df, "posting_key"))
    return marts.fct_posting_snapshot(marts.build_listings(history.weeks()))


def write_marts(
    history: PostingHistory,
    release: Release,
    mart_names: Collection[str] = marts.MART_BUILDERS,
) -> None:
    """Write the given marts, the taxonomy and per-day digests, parsing each payload only once."""
    if set(mart_names) <= set(marts.FACT_TABLES):
        history = replace(history, fields=marts.LISTING_FIELDS)
    parsed_history, latest_date = run_concurrently(
        release.spark,
        lambda: history.parsed_once().folded_once(),
        lambda: history.latest_date,
    )
    parsed_history.latest_date = latest_date

    def write_table(name: str) -> None:
        if name == "skills":
            release.write(name, parsed_history.taxonomy)
        elif name == "day_digests":
            release.write(name, parsed_history.day_digests())
        elif name == "dim_posting":
            write_posting_dimension(
                release,
                marts.posting_states(parsed_history),
                parsed_history.latest_date,
            )
        elif name in marts.FACT_TABLES:
            release.write(
                name,
                build_fact_by_date(name, parsed_history),
                "snapshot_date",
                rebalance=False,
            )
        else:
            release.write(name, marts.MART_BUILDERS[name](parsed_history))

    table_names = (*mart_names, "skills", "day_digests")
    run_concurrently(
        release.spark, *(partial(write_table, name) for name in table_names)
    )
    delete_materialized(parsed_history.folded)
    if history.parsed is None:
        delete_materialized(parsed_history.parsed)


def build_marts(
    history: PostingHistory,
    warehouse: Warehouse,
    mart_names: Collection[str] = marts.MART_BUILDERS,
) -> Release:
    """Rebuild and publish the marts without checks. Use `history.until` for a past date."""
    release = warehouse.draft()
    write_marts(history, release, mart_names)
    catalog.publish(release)
    return release


def get_raw_postings_for_checks(history: PostingHistory) -> DataFrame:
    """Return raw postings with blank payloads, since the checks only test payloads for null."""
    blanked_df = storage.join_blank_payloads(history.snapshots, history.payloads)
    return blanked_df.selectExpr(*RAW_COLUMNS)


def build_if_checks_pass(
    history: PostingHistory, warehouse: Warehouse, warn_only: Collection[str] = ()
) -> QualityGateResult:
    """Build a draft release, run all checks, and publish unless one outside `warn_only` fails."""
    release = warehouse.draft()
    write_marts(history, release)
    gate_result = check_release(history, release, warn_only)
    if gate_result.passed:
        catalog.publish(release)
    return gate_result


def check_release(
    history: PostingHistory, release: Release, warn_only: Collection[str]
) -> QualityGateResult:
    """Run all quality checks on an unpublished release and write the report to that release."""
    tables = {name: release.read(name) for name in (*marts.MART_BUILDERS, "skills")}
    tables["raw_postings"] = get_raw_postings_for_checks(history)
    release.write("check_report", quality.check_report(tables))

    report = release.read("check_report")
    failed_checks = {
        f"{check.kind}:{check.table_name}.{check.column_name}": check.violations
        for check in report.filter("NOT passed").collect()
    }
    for name, violations in failed_checks.items():
        level = logging.WARNING if name in warn_only else logging.ERROR
        log.log(level, "%s has %d violations", name, violations)
    passed = all(name in warn_only for name in failed_checks)
    if not passed:
        log.error(
            "nothing is published; the report is at %s", *release.paths("check_report")
        )
    return QualityGateResult(report, sorted(failed_checks), passed)


def rebuild(
    history: PostingHistory,
    warehouse: Warehouse,
    site: VersionedFolder,
    warn_only: Collection[str] = (),
) -> RebuildResult:
    """Load, build, check and export in one run, stopping at the first stage that fails."""
    if check_store(history.snapshots, history.payloads):
        result = RebuildResult("load")
    else:
        gate_result = build_if_checks_pass(history, warehouse, warn_only)
        result = RebuildResult(None if gate_result.passed else "checks", gate_result)
    if result.failed_stage:
        log.error("the rebuild stopped at its %s stage", result.failed_stage)
    else:
        export_report(warehouse, site)
    return result
