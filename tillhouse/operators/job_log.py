"""Aggregate status events into one row per job.

Events come from two sources. The fetcher numbers its events with `seq`. A load event does not advance that sequence:
it reuses the highest `seq` in the log and increments `step`. It therefore sorts after every event known when it was
written, and before any later fetcher event.
"""

from pyspark.sql import DataFrame

from tillhouse.feeds import SOURCE_SYSTEM, Feed
from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.operators.joins import look_up
from tillhouse.schemas import JOB_DETAIL_COLUMNS, JOB_KEY, JOB_LOG

# Uniquely identifies a job within one feed.
FILE_JOB_KEY = ("report_id", "marketplace", "document_id")
# Columns of the aggregated log that are exposed to consumers.
LOG_COLUMNS = (
    "log_id",
    *JOB_KEY,
    "request_status",
    *JOB_DETAIL_COLUMNS,
    "created_at",
    "event_ts AS updated_at",
)
# A job's id is the lowest `seq` of its fetcher events. Jobs with only load events have ids below this value.
LOAD_IDS_END = -(2**62)


def _with_event_order(events: DataFrame) -> DataFrame:
    """Add the sort key `place` to log rows or raw fetcher events, filling missing log columns with nulls."""
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in JOB_LOG.columns.items()
        if name not in events.columns
    )
    return events.selectExpr("*", *null_columns).selectExpr(
        "*", "struct(seq, coalesce(step, 0) AS step) AS place"
    )


def latest_job_states(events: DataFrame) -> DataFrame:
    """Return one row per job with its latest status and the latest non-null value of each detail column.

    An event without a report or document id belongs to no job and is kept as a separate row.

    `detail_places` records which event supplied each detail, and the result is itself valid input. The aggregation is
    commutative, associative and idempotent, so events can be processed in any order or batching, and replayed.
    """
    row_id = "coalesce(log_id, seq)"
    sort_keys = {
        name: f"nvl2({name}, coalesce(get(detail_places, {i}), place), NULL)"
        for i, name in enumerate(JOB_DETAIL_COLUMNS)
    }
    return (
        _with_event_order(events)
        .selectExpr(
            "*",
            f"IF(report_id IS NULL OR document_id IS NULL, {row_id}, NULL) AS _alone",
        )
        .groupBy(*FILE_JOB_KEY, "report_type", "source_system", "_alone")
        .agg(
            *aliased_columns(
                log_id=f"coalesce(min({row_id}) FILTER (WHERE {row_id} >= {LOAD_IDS_END}), min({row_id}))",
                seq="max(place).seq",
                step="max(place).step",
                created_at="min(coalesce(created_at, event_ts))",
                event_ts="max(event_ts)",
                request_status="max_by(request_status, place)",
                **{
                    name: f"max_by({name}, {sort_key})"
                    for name, sort_key in sort_keys.items()
                },
                detail_places=f"array({comma_separated(f'max({sort_key})' for sort_key in sort_keys.values())})",
            )
        )
        .drop("_alone")
    )


def with_job_status(files: DataFrame, events: DataFrame, feed: Feed) -> DataFrame:
    """Add the `last_status` of each file's job, and `done` if it is 'completed'. Redelivered files share a status."""
    statuses = (
        _with_event_order(events)
        .filter(
            f"source_system = '{SOURCE_SYSTEM}' AND report_type = '{feed.report_type}'"
        )
        .groupBy(*FILE_JOB_KEY)
        .agg(*aliased_columns(last_status="max_by(request_status, place)"))
    )
    return look_up(files, statuses, FILE_JOB_KEY).selectExpr(
        "*", "last_status <=> 'completed' AS done"
    )
