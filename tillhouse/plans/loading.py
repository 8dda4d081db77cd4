"""Shared logic for the sales and inventory loads: lineage, insert-if-absent, row counts and orchestration."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.feeds import Feed
from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.marketplaces import Marketplaces
from tillhouse.operators.merges import rows_to_insert
from tillhouse.plans.archiving import FileStats, archive_files, quarantine_rejected
from tillhouse.plans.job_log import log_downloaded, log_outcomes
from tillhouse.plans.overlap import WriteBarrier, run_concurrently, submit_action
from tillhouse.schemas import ARRIVAL_COLUMNS, TableSpec
from tillhouse.sources.parsed import ParsedFiles, ParseStats
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagingResult:
    """Result of staging a batch of files.

    `verdicts` has one parse result per file, `inserted` the rows added by this run, and `stored` the staging partitions
    that contain these files' rows, whichever run added them. `tally` holds the parse statistics.
    """

    verdicts: DataFrame
    inserted: DataFrame
    stored: DataFrame
    tally: ParseStats

    @property
    def accepted(self) -> int:
        """The number of files with no rejection `reason`."""
        return self.tally.accepted

    @property
    def succeeded(self) -> Marketplaces:
        """The marketplaces with an accepted file: a list of names if observed during parsing, otherwise a DataFrame."""
        if self.tally.marketplaces is not None:
            return sorted(self.tally.marketplaces)
        return self.verdicts.filter("reason IS NULL").select("marketplace").distinct()

    def file_counts(self, **aggregates: str) -> DataFrame:
        """Return each file's result with `rows_inserted` and any extra aggregates over its inserted rows (0 if none)."""
        aggregates = {"rows_inserted": "count(*)", **aggregates}
        file_totals = self.inserted.groupBy("file_id").agg(
            *aliased_columns(**aggregates)
        )
        return self.verdicts.join(file_totals, "file_id", "left").fillna(
            0, list(aggregates)
        )


def with_lineage(rows: DataFrame, run_at: datetime) -> DataFrame:
    """Add the remaining lineage columns to parsed rows, which already have their report id, archive key and checksum."""
    return rows.selectExpr(
        "*",
        f"{hashed_id('file_id', 'row_pos')} AS id",
        "document_id AS report_document_id",
        f"{literal(run_at)} AS loaded_at",
    )


def insert_if_absent(
    warehouse: Warehouse,
    spec: TableSpec,
    parsed: ParsedFiles,
    run_at: datetime,
    dates: Collection[date] | None = None,
    key: Sequence[str] = (),
    order: Iterable[str] = tuple(ARRIVAL_COLUMNS),
) -> StagingResult:
    """Append the first row, by `order`, of each key missing from the table, and quarantine the rejected files.

    `parsed` must already be materialized. `key` defaults to the table's key. `dates` are the partitions that may
    contain the incoming keys.
    """
    staging = warehouse[spec]
    existing = staging.read(dates)
    new_rows = rows_to_insert(
        existing, with_lineage(parsed.rows, run_at), key or spec.key, order
    )
    inserted, _ = run_concurrently(
        warehouse.spark,
        lambda: staging.append(new_rows, one_date=len(dates or ()) == 1),
        lambda: quarantine_rejected(warehouse, parsed),
    )
    return StagingResult(parsed.files, inserted, existing.union(inserted), parsed.tally)


def audited_load(
    warehouse: Warehouse,
    feed: Feed,
    files: DataFrame,
    file_stats: FileStats,
    run_at: datetime,
    stage_files: Callable[[WriteBarrier], StagingResult],
    *upkeep: Callable[[], object],
) -> StagingResult:
    """Archive and stage the files, logging each job as 'downloaded' and then as 'completed' or 'failed'.

    `stage_files` may build its plan during archiving, but must wait on its barrier before reading the files.
    'completed' is written last, so an interrupted load can simply be retried. The logged count is the job's total rows
    in staging, so it stays correct even if the interrupted run had already inserted them. `upkeep` holds maintenance
    tasks that a later job would catch up on, so they run concurrently with that final write.
    """
    wait_for_archive = submit_action(
        warehouse.spark, lambda: archive_files(warehouse, files, file_stats)
    ).result

    def log_after_archive() -> None:
        wait_for_archive()
        log_downloaded(warehouse, feed, files, run_at)

    try:
        staged, _ = run_concurrently(
            warehouse.spark, lambda: stage_files(wait_for_archive), log_after_archive
        )
    except Exception as error:
        failed_files = files.selectExpr(
            "*", f"{literal(f'{type(error).__name__}: {error}')} AS reason"
        )
        log_outcomes(warehouse, feed, failed_files, files.limit(0), run_at)
        raise
    log_staged = partial(
        log_outcomes, warehouse, feed, staged.verdicts, staged.stored, run_at
    )
    run_concurrently(warehouse.spark, log_staged, *upkeep)
    return staged
