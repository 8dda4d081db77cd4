"""Load landed sales reports into staging, either weekly or as a historical backfill."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.feeds import SALES
from tillhouse.functions.dates import last_full_week
from tillhouse.functions.numbers import cast_money, sum_or_zero
from tillhouse.functions.sql import as_utc, literal, aliased_columns
from tillhouse.operators.job_log import with_job_status
from tillhouse.operators.joins import broadcast_size_sql, skew_join
from tillhouse.operators.marketplaces import (
    Marketplaces,
    marketplace_outcomes,
    marketplace_table,
    missing_weeks,
    week_calendar,
    filter_marketplaces,
)
from tillhouse.plans.archiving import FILE_STATS_AGGREGATES, FileStats, archive_files
from tillhouse.plans.job_log import log_downloaded
from tillhouse.plans.loading import StagingResult, audited_load, insert_if_absent
from tillhouse.plans.overlap import WriteBarrier, open_gate, run_concurrently
from tillhouse.schemas import JOB_LOG, STAGED_REPORTS, STG_SALES
from tillhouse.scratch import materialize_observed
from tillhouse.sources.inputs import get_landed_reports
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.sales_reports import parse_sales_files
from tillhouse.sources.warehouse import Warehouse

HISTORY_START = date(2025, 1, 1)
SALES_TOTALS = {
    "units": "sum(units_ordered)",
    "revenue": "sum(ordered_product_sales_amount)",
}


@dataclass(frozen=True)
class SalesLoad:
    """Result of a weekly load. `staged` is None for a dry run. `succeeded` is true unless every marketplace failed."""

    landed: DataFrame
    staged: StagingResult | None
    requested: Marketplaces
    succeeded: bool

    @property
    def files(self) -> DataFrame:
        """Each file's `outcome` (skipped, archived, failed or loaded), `reason` and row counts."""
        file_columns = ("file_id", "marketplace", "report_id", "document_id")
        unparsed_df = self.landed.filter("done" if self.staged else "true").selectExpr(
            *file_columns,
            "IF(done, 'skipped', 'archived') AS outcome",
            "string(NULL) AS reason",
            "0L AS rows_parsed",
            "0L AS rows_inserted",
        )
        if not self.staged:
            return unparsed_df
        outcome_exprs = (
            "IF(reason IS NULL, 'loaded', 'failed')",
            "reason",
            "coalesce(rows_parsed, 0)",
            "rows_inserted",
        )
        return unparsed_df.union(
            self.staged.file_counts().selectExpr(*file_columns, *outcome_exprs)
        )

    @property
    def marketplaces(self) -> DataFrame:
        """An `ok` flag per marketplace, true if it has at least one file that did not fail."""
        return marketplace_outcomes(
            self.requested, self.files.filter("outcome != 'failed'")
        )


def index_reports(warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return `staged_reports`, an index of sales staging with one row per report and week.

    The index tracks processed batches and reads only the weeks in new ones. It therefore stays correct regardless of
    which job wrote them, even after an interrupted load.
    """
    staging = warehouse[STG_SALES]
    index = warehouse[STAGED_REPORTS].create()
    staging_version = staging.version()
    weeks = staging_version.dates_beyond(index.version().built_from or [])
    if weeks != []:
        reports_df = staging.read(weeks).select(*STAGED_REPORTS.columns).distinct()
        indexed_df = index.read().filter(staging.on_dates(weeks))
        index.replace(
            reports_df.join(indexed_df, reports_df.columns, "left_anti"),
            [],
            built_from=staging_version.batches,
        )
    return index.read()


def find_report_weeks(warehouse: Warehouse, landed_df: DataFrame) -> list[date]:
    """Return the weeks the landed files cover, plus any weeks under which their reports are already staged.

    The staging key has no date column, so this lookup is what lets a merge prune all other weeks' partitions.
    """
    report_key = ["report_id", "marketplace"]
    incoming_df = landed_df.selectExpr(*report_key, "report_date AS start_date")
    return warehouse[STG_SALES].dates_of(
        incoming_df.union(
            index_reports(warehouse).join(incoming_df, report_key, "left_semi")
        )
    )


def stage_sales(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    gate: WriteBarrier = open_gate,
    index: bool = True,
) -> StagingResult:
    """Insert the earliest landed row for each new report key, and quarantine files that cannot be loaded in full.

    Staged rows are immutable. The same week under a different report id is a restatement and is also staged. If `index`
    is false, indexing the new reports is deferred to the next `index_reports` call.
    """

    def parse() -> ParsedFiles:
        lazy_parsed = parse_sales_files(files)
        gate()
        return lazy_parsed.materialized()

    parsed, weeks = run_concurrently(
        warehouse.spark, parse, lambda: find_report_weeks(warehouse, files)
    )
    staged = insert_if_absent(warehouse, STG_SALES, parsed, run_at, weeks)
    if index:
        index_reports(warehouse)
    return staged


def stage_parsed_sales(
    warehouse: Warehouse, parsed: ParsedFiles, run_at: datetime, order: Iterable[str]
) -> StagingResult:
    """Like `stage_sales`, but deduplicate by `order`. For files whose report ids are known only after reading them."""
    parsed, _ = run_concurrently(
        warehouse.spark, parsed.materialized, partial(index_reports, warehouse)
    )
    return insert_if_absent(
        warehouse,
        STG_SALES,
        parsed,
        run_at,
        find_report_weeks(warehouse, parsed.files),
        order=order,
    )


def _run_audited_load(
    warehouse: Warehouse,
    files: DataFrame,
    file_stats: FileStats,
    run_at: datetime,
    *upkeep: Callable,
) -> StagingResult:
    stage_fn = partial(stage_sales, warehouse, files, run_at, index=False)
    return audited_load(
        warehouse,
        SALES,
        files,
        file_stats,
        run_at,
        stage_fn,
        partial(index_reports, warehouse),
        *upkeep,
    )


def ingest_sales(
    warehouse: Warehouse,
    report_files: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
    dry_run: bool = False,
    upkeep: Iterable[Callable[[], object]] = (),
) -> SalesLoad:
    """Load the last full week before `run_at` for the marketplaces, skipping jobs that the log shows as completed.

    A dry run archives and logs the files without parsing them. `upkeep` callbacks start as soon as the rows are staged.
    """
    warehouse.require(STG_SALES)
    week_expr = last_full_week(literal(as_utc(run_at).date()))
    files_df = filter_marketplaces(
        get_landed_reports(report_files, SALES).filter(f"report_date = {week_expr}"),
        marketplaces,
    )
    log_df = (
        warehouse[JOB_LOG]
        .create()
        .read()
        .join(files_df.select("report_id"), "report_id", "left_semi")
    )
    landed_df, metrics = materialize_observed(
        with_job_status(files_df, log_df, SALES),
        "landed",
        done="count_if(done)",
        **FILE_STATS_AGGREGATES,
    )
    pending_df = landed_df.filter("NOT done")
    file_stats = FileStats(metrics.id_bytes, metrics.first_micros)
    if dry_run:
        archive_files(warehouse, pending_df, file_stats)
        log_downloaded(warehouse, SALES, pending_df, run_at)
        return SalesLoad(
            landed_df, None, marketplaces, succeeded=file_stats.id_bytes > 0
        )
    staged = _run_audited_load(warehouse, pending_df, file_stats, run_at, *upkeep)
    return SalesLoad(
        landed_df, staged, marketplaces, succeeded=metrics.done + staged.accepted > 0
    )


def backfill_sales(
    warehouse: Warehouse,
    report_files: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
    first_day: date = HISTORY_START,
) -> DataFrame:
    """Backfill, in one pass, every full week since `first_day` that has no staged rows.

    Returns one row per marketplace and week with its `outcome` (skipped, no_file, failed or loaded) and inserted totals.
    Weeks that remain empty are retried on the next run.
    """
    warehouse.require(STG_SALES)
    week_key = ["marketplace", "start_date", "end_date"]
    calendar_df = week_calendar(
        marketplace_table(warehouse.spark, marketplaces),
        first_day,
        as_utc(run_at).date(),
    )
    missing_df = missing_weeks(calendar_df, warehouse[STG_SALES].read())
    missing_df, missing_metrics = materialize_observed(
        missing_df, "missing-weeks", size=broadcast_size_sql("marketplace")
    )
    missing_keys_df = missing_df.selectExpr("marketplace", "start_date AS report_date")
    files_df = get_landed_reports(report_files, SALES)
    files_df = skew_join(
        files_df,
        missing_keys_df,
        missing_keys_df.columns,
        ["file_id"],
        "left_semi",
        missing_metrics.size,
    )
    files_df, file_metrics = materialize_observed(
        files_df, "landed", **FILE_STATS_AGGREGATES
    )
    counts_df = _run_audited_load(
        warehouse, files_df, FileStats(**vars(file_metrics)), run_at
    ).file_counts(**SALES_TOTALS)

    progress_df = (
        counts_df.selectExpr(
            *week_key,
            "rows_inserted",
            *SALES_TOTALS,
            "IF(reason IS NULL, 4, 3) AS reached",
        )
        .unionByName(
            missing_df.selectExpr("*", "2 AS reached"), allowMissingColumns=True
        )
        .unionByName(
            calendar_df.selectExpr("*", "1 AS reached"), allowMissingColumns=True
        )
    )
    return progress_df.groupBy(*week_key).agg(
        *aliased_columns(
            outcome="elt(max(reached), 'skipped', 'no_file', 'failed', 'loaded')",
            rows_inserted=sum_or_zero("rows_inserted"),
            units=sum_or_zero("units"),
            revenue=cast_money(sum_or_zero("revenue")),
        )
    )
