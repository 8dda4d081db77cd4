"""Streaming queries that monitor load jobs through their status events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import filter_at_least
from tillhouse.plans.job_log import COMPACTION_THRESHOLD, merge_events
from tillhouse.reports.jobs import (
    TERMINAL_STATUS_CONDITION,
    REQUEST_KEY,
    first_event_since_request_expr,
    aggregate_request_events,
    get_request_times,
)
from tillhouse.schemas import JOB_LOG, TableSpec, typed
from tillhouse.scratch import materialized_briefly
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import upsert_streaming_aggregate, start

FAILURE_RATES = TableSpec(
    "job_failure_rates",
    {
        "window_start": "timestamp",
        "report_type": "string",
        **typed("bigint", "completed", "failed"),
        "failure_rate": "double",
        "rows_loaded": "bigint",
    },
    ("window_start", "report_type"),
)
REQUEST_EVENTS = TableSpec(
    "request_events",
    {**typed("string", *REQUEST_KEY, "request_status"), "event_ts": "timestamp"},
)
REQUESTS = TableSpec(
    "requests",
    {
        **typed("string", *REQUEST_KEY),
        **typed("timestamp", "requested_ts", "answered_ts"),
    },
    REQUEST_KEY,
)
# Requests with no on-time response; `overdue` stays false until the deadline has passed.
OPEN_REQUESTS = TableSpec(
    "open_requests", {**REQUESTS.columns, "overdue": "boolean"}, REQUEST_KEY
)
# Single-row table holding the latest event timestamp seen.
EVENT_TIME_WATERMARK = TableSpec("message_clock", {"event_ts": "timestamp"})


def stream_job_log(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    compact_after: int = COMPACTION_THRESHOLD,
) -> StreamingQuery:
    """Stream status events into the job log, which `read_log` returns as one row per job.

    Each micro-batch is aggregated and appended, so its cost is independent of the log size. The log is compacted only
    once `compact_after` batches have accumulated.
    """
    process_batch = partial(merge_events, warehouse, compact_after=compact_after)
    return start(events, warehouse[JOB_LOG].create(), process_batch, interval)


def stream_failure_rates(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    span: str = "24 hours",
    step: str = "6 hours",
) -> StreamingQuery:
    """Maintain the load failure rate per report type and sliding window in `job_failure_rates`.

    Window state is never evicted, but it grows by only a few rows per day regardless of event volume.
    """
    failure_rates_df = (
        events.filter(TERMINAL_STATUS_CONDITION)
        .groupBy(F.window("event_ts", span, step), "report_type")
        .agg(
            *aliased_columns(
                completed="count_if(request_status = 'completed')",
                failed="count_if(request_status = 'failed')",
                rows_loaded=sum_or_zero(
                    "IF(request_status = 'completed', row_count, 0)"
                ),
            )
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "failed / (completed + failed) AS failure_rate",
        )
    )
    return upsert_streaming_aggregate(
        failure_rates_df, warehouse[FAILURE_RATES].create(), interval
    )


def stream_overdue_requests(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    limit_minutes: int = 15,
) -> StreamingQuery:
    """Track requests with no response within the polling timeout; read them with `overdue_requests`.

    Deadlines are compared with the latest event time. Each micro-batch re-evaluates the requests it references, so an
    alert is cleared when an on-time response arrives late. This needs only each request's two stored timestamps and
    the events at or after the batch's earliest event time.
    """
    events_table, requests_table, alerts_table, watermark_table = (
        warehouse[spec].create()
        for spec in (REQUEST_EVENTS, REQUESTS, OPEN_REQUESTS, EVENT_TIME_WATERMARK)
    )
    key_cols = list(REQUEST_KEY)
    deadline_expr = f"unix_micros(requested_ts) + {limit_minutes * 60_000_000}"
    unpivot_expr = "stack(2, 'requested', requested_ts, 'answered', answered_ts) AS (request_status, event_ts)"

    def process_batch(batch_df: DataFrame) -> None:
        new_events_df = events_table.append(batch_df)
        watermark_df = watermark_table.replace(
            watermark_table.read()
            .union(new_events_df.select("event_ts"))
            .selectExpr("max(event_ts) AS event_ts")
        )
        batch_keys_df = new_events_df.select(*key_cols).distinct()
        recent_events_df = filter_at_least(
            events_table.read(), "event_ts", new_events_df, "min(event_ts)"
        )
        request_events_df = recent_events_df.unionByName(
            requests_table.read().selectExpr(*key_cols, unpivot_expr)
        ).join(batch_keys_df, key_cols, "left_semi")
        updates_df = aggregate_request_events(
            request_events_df,
            get_request_times(request_events_df),
            answered_ts=first_event_since_request_expr("request_status != 'requested'"),
        )
        with materialized_briefly(updates_df, "requests") as updates_df:
            requests_table.upsert(updates_df)
            unchanged_df = (
                alerts_table.read()
                .drop("overdue")
                .join(updates_df, key_cols, "left_anti")
            )
            alerts_table.replace(
                unchanged_df.unionByName(
                    updates_df.filter(
                        f"answered_ts IS NULL OR unix_micros(answered_ts) > {deadline_expr}"
                    )
                )
                .withColumn("clock", watermark_df.scalar())
                .selectExpr("*", f"unix_micros(clock) > {deadline_expr} AS overdue")
            )

    return start(
        events.selectExpr(*REQUEST_EVENTS.columns),
        alerts_table,
        process_batch,
        interval,
    )


def overdue_requests(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts, one row per overdue request."""
    return warehouse[OPEN_REQUESTS].read().filter("overdue").drop("overdue")
