"""Audit log for the sales and inventory loads.

Loads append their status events directly. The fetcher's events are reduced to one row per job in each batch and then
appended too. Neither append scans the existing log: a stored watermark gives a load the sequence number for its
events. `read_log` reduces the whole log to one row per job.
"""

from contextlib import suppress
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame

from tillhouse.feeds import SOURCE_SYSTEM, Feed
from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.job_log import (
    FILE_JOB_KEY,
    LOAD_IDS_END,
    LOG_COLUMNS,
    latest_job_states,
)
from tillhouse.operators.merges import last_per_key
from tillhouse.schemas import JOB_KEY, JOB_LOG, JOB_LOG_WATERMARK
from tillhouse.sources.warehouse import Table, Warehouse

COMPACTION_THRESHOLD = 50
_MAX_SEQ_SQL = f"coalesce(max(seq), {-(2**63)}L) AS seq"


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return the current state of every job."""
    return latest_job_states(warehouse[JOB_LOG].read()).selectExpr(*LOG_COLUMNS)


def _get_watermark_table(warehouse: Warehouse) -> Table:
    """Return the table holding the log's highest `seq`. The log is scanned only if that table does not exist yet."""
    watermark_table = warehouse[JOB_LOG_WATERMARK]
    if not watermark_table.exists():
        with suppress(FileExistsError):
            watermark_table.create_from(
                warehouse[JOB_LOG].read().selectExpr(_MAX_SEQ_SQL)
            )
    return watermark_table


@lru_cache(maxsize=8)
def _read_watermark(mark: Table, version: int) -> int:
    """Return the watermark value. `version` is part of the cache key, so the table is reread only when it changes."""
    return mark.read().first().seq


def merge_events(
    warehouse: Warehouse, events: DataFrame, compact_after: int = COMPACTION_THRESHOLD
) -> DataFrame:
    """Merge status events into the log, creating it if needed, and return the state of every job.

    One row is written per job in `events`. The log is compacted into a single batch only once `compact_after` batches
    have accumulated. The watermark advances first, so a load's events are never ordered before merged ones.
    """
    log = warehouse[JOB_LOG].create()
    with log.lock:
        watermark_table = _get_watermark_table(warehouse)
        watermark_table.replace(
            watermark_table.read().union(events.select("seq")).selectExpr(_MAX_SEQ_SQL)
        )
        if len(log.version().batches) < compact_after:
            log.append(latest_job_states(events))
        else:
            log.replace(
                latest_job_states(
                    log.read().unionByName(events, allowMissingColumns=True)
                )
            )
    return read_log(warehouse)


def _record(
    warehouse: Warehouse, feed: Feed, job_events: DataFrame, run_at: datetime
) -> None:
    """Append one event per job, ordered after all existing log entries. Each write increments the log's version."""
    log = warehouse[JOB_LOG].create()
    common_values = {
        "event_ts": run_at,
        "source_system": SOURCE_SYSTEM,
        "report_type": feed.report_type,
    }
    enriched = job_events.selectExpr(
        "*", *(f"{literal(value)} AS {name}" for name, value in common_values.items())
    )
    log_id_sql = f"{LOAD_IDS_END - 1}L - shiftright({hashed_id(*JOB_KEY)}, 1) AS log_id"
    watermark_table = _get_watermark_table(warehouse)
    seq = _read_watermark(watermark_table, watermark_table.version().number)
    log.append(
        enriched.selectExpr(
            "*", f"{seq}L AS seq", f"{log.version().number}L AS step", log_id_sql
        )
    )


def log_downloaded(
    warehouse: Warehouse, feed: Feed, files: DataFrame, run_at: datetime
) -> None:
    """Log each file's job as 'downloaded', with the archive key, checksum and landing time of its latest delivery."""
    job_events = last_per_key(files, FILE_JOB_KEY, ["landed_at", "file_id"]).selectExpr(
        *FILE_JOB_KEY,
        "'downloaded' AS request_status",
        "s3_key",
        "file_checksum",
        "landed_at AS downloaded_at",
    )
    _record(warehouse, feed, job_events, run_at)


def log_outcomes(
    warehouse: Warehouse,
    feed: Feed,
    verdicts: DataFrame,
    staged: DataFrame,
    run_at: datetime,
) -> None:
    """Log each job as 'completed' with its `staged` row count if any of its files was accepted, else as 'failed'."""
    file_results = verdicts.selectExpr(
        *FILE_JOB_KEY,
        "reason IS NULL AS ok",
        "struct(landed_at, file_id, reason) AS file",
    )
    staged_rows = staged.filter("file_id IS NOT NULL").withColumnRenamed(
        "report_document_id", "document_id"
    )
    job_results = (
        file_results.unionByName(
            staged_rows.select(*FILE_JOB_KEY), allowMissingColumns=True
        )
        .groupBy(*FILE_JOB_KEY)
        .agg(
            *aliased_columns(
                ok="bool_or(ok)",
                rows="count_if(file IS NULL)",
                error="max(file).reason",
            )
        )
    )
    job_events = job_results.filter("ok IS NOT NULL").selectExpr(
        *FILE_JOB_KEY,
        "IF(ok, 'completed', 'failed') AS request_status",
        "IF(ok, rows, NULL) AS row_count",
        "IF(ok, NULL, error) AS error_message",
        f"IF(ok, {literal(run_at)}, NULL) AS loaded_at",
        f"{literal(run_at)} AS completed_at",
    )
    _record(warehouse, feed, job_events, run_at)
