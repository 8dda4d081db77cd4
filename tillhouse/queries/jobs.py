"""Queries for building the job log and monitoring load health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import INVENTORY, SALES
from tillhouse.operators.job_log import LOG_COLUMNS, latest_job_states
from tillhouse.plans.job_log import merge_events
from tillhouse.queries.common import (
    RUN_AT,
    RUN_TIME_SQL,
    create_scratch_warehouse,
    to_utc_sql,
)
from tillhouse.reports import jobs as reports
from tillhouse.reports import reconciliation
from tillhouse.schemas import (
    JOB_DETAIL_COLUMNS,
    JOB_EVENTS,
    JOB_KEY,
    STG_INVENTORY,
    STG_SALES,
)
from tillhouse.sources.inputs import Inputs

_LATEST_DETAILS = ", ".join(
    f"arg_max({to_utc_sql(name) if dtype == 'timestamp' else name}, seq) AS {name}"
    for name, dtype in JOB_DETAIL_COLUMNS.items()
)

UPSERT_JOB_LOG_SQL = f"""
SELECT min(seq) AS log_id, {", ".join(JOB_KEY)}, arg_max(request_status, seq) AS request_status, {_LATEST_DETAILS},
       {to_utc_sql("min(event_ts)")} AS created_at, {to_utc_sql("max(event_ts)")} AS updated_at
FROM job_events GROUP BY {", ".join(JOB_KEY)}, CASE WHEN report_id || document_id IS NULL THEN seq END
"""


def upsert_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all job status events into a new job log and return it."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    return merge_events(warehouse, inputs[JOB_EVENTS])


RECENT_JOBS_SQL = f"SELECT * FROM ({UPSERT_JOB_LOG_SQL}) WHERE created_at >= {RUN_TIME_SQL} - INTERVAL 24 HOURS"


def recent_jobs(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the job log rows created no earlier than 24 hours before `run_at`."""
    return reports.get_recent_jobs(
        latest_job_states(Inputs(spark, folder)[JOB_EVENTS]), run_at
    ).selectExpr(*LOG_COLUMNS)


JOB_ACTIVITY_SUMMARY_SQL = f"""
SELECT report_type, marketplace, request_status, count(*) AS n, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM ({RECENT_JOBS_SQL}) GROUP BY ALL
"""


def job_activity_summary(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Summarize job activity in the last 24 hours by report type, marketplace and status."""
    return reports.summarize_job_activity(recent_jobs(spark, folder, run_at))


JOB_FAILURE_SUMMARY_SQL = f"""
SELECT marketplace, count(*) AS failed_count, max(created_at) AS most_recent_failure,
       max(error_message)[:200] AS sample_error
FROM ({RECENT_JOBS_SQL}) WHERE request_status = 'failed' GROUP BY ALL
"""


def job_failure_summary(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Summarize failed jobs in the last 24 hours per marketplace, with a sample error message."""
    return reports.summarize_job_failures(recent_jobs(spark, folder, run_at))


RUN_STATUS_SUMMARY_SQL = f"""
WITH outcomes AS (
    SELECT {to_utc_sql("event_ts")}::DATE AS run_date, report_type, marketplace,
           arg_max(request_status, seq) = 'completed' AS ok
    FROM job_events WHERE request_status IN ('completed', 'failed') GROUP BY ALL
), steps AS (
    SELECT run_date, report_type,
           CASE count(*) FILTER (ok) WHEN 0 THEN 'failed' WHEN count(*) THEN 'success' ELSE 'partial' END
               AS step_status,
           coalesce(string_agg(marketplace, ',' ORDER BY marketplace) FILTER (ok), '') AS ok_list,
           coalesce(string_agg(marketplace, ',' ORDER BY marketplace) FILTER (NOT ok), '') AS failed_list
    FROM outcomes GROUP BY ALL
)
SELECT *, run_date IN (SELECT run_date FROM steps WHERE step_status = 'failed') AS run_failed FROM steps
"""


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize step statuses for each daily run, listing the marketplaces that succeeded and failed."""
    return reports.summarize_run_statuses(Inputs(spark, folder)[JOB_EVENTS])


REQUESTED_EVENTS_CTE = f"""requested_events AS (
    SELECT * REPLACE ({to_utc_sql("event_ts")} AS event_ts),
           min({to_utc_sql("event_ts")}) FILTER (request_status = 'requested')
               OVER (PARTITION BY report_type, marketplace, report_id) AS requested_ts
    FROM job_events WHERE report_id IS NOT NULL QUALIFY requested_ts IS NOT NULL
)"""

JOB_DURATIONS_SQL = f"""
WITH {REQUESTED_EVENTS_CTE}, jobs AS (
    SELECT report_type, marketplace, report_id, requested_ts, bool_or(request_status = 'failed') AS has_failure,
           min(epoch_us(event_ts) - epoch_us(requested_ts))
               FILTER (request_status = 'completed' AND event_ts >= requested_ts) / 1e6 AS seconds
    FROM requested_events GROUP BY ALL
)
SELECT report_type, requested_ts::DATE AS run_date, count(*) AS jobs, count(seconds) AS finished,
       count(*) FILTER (seconds IS NULL AND has_failure) AS failed, count(*) - finished - failed AS stuck,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM jobs GROUP BY 1, 2
"""


def job_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Count finished, failed and stuck jobs per report type and day, with median and p95 durations of finished jobs."""
    return reports.compute_job_durations(Inputs(spark, folder)[JOB_EVENTS])


RECONCILE_LOGGED_ROW_COUNTS_SQL = f"""
WITH logged AS (
    SELECT report_type, marketplace, report_id, last(row_count ORDER BY seq) AS logged_rows
    FROM job_events
    WHERE request_status = 'completed' AND report_id IS NOT NULL
      AND report_type IN ('{SALES.report_type}', '{INVENTORY.report_type}')
    GROUP BY ALL
), staged AS (
    SELECT '{SALES.report_type}' AS report_type, marketplace, report_id, id FROM stg_sales
    UNION ALL SELECT '{INVENTORY.report_type}', marketplace, report_id, id FROM stg_inventory
)
SELECT logged.*, count(id) AS staged_rows, coalesce(logged_rows = count(id), false) AS agrees
FROM logged LEFT JOIN staged USING (report_type, marketplace, report_id) GROUP BY 1, 2, 3, 4
"""


def reconcile_logged_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row counts in the job log with the actual row counts in staging."""
    inputs = Inputs(spark, folder)
    return reconciliation.reconcile_logged_row_counts(
        inputs[JOB_EVENTS], inputs[STG_SALES], inputs[STG_INVENTORY]
    )
