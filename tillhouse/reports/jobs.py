"""Health reports for load jobs, based on their status `events` or the `job_log` aggregated from those events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_date
from tillhouse.functions.sql import as_utc, comma_separated, literal, aliased_columns
from tillhouse.operators.joins import look_up
from tillhouse.operators.ordered import OrderingSpec

# The request key excludes the document ID, which is only available in the response.
REQUEST_KEY = ("report_type", "marketplace", "report_id")
TERMINAL_STATUS_CONDITION = "request_status IN ('completed', 'failed')"


def get_recent_jobs(
    job_log: DataFrame, as_of: datetime, lookback_hours: int = 24
) -> DataFrame:
    """Return jobs created at or after `as_of` minus `lookback_hours`. Older jobs are excluded even if updated since."""
    return job_log.filter(
        f"created_at >= {literal(as_utc(as_of) - timedelta(hours=lookback_hours))}"
    )


def summarize_job_activity(job_log: DataFrame) -> DataFrame:
    """Count jobs per report type, marketplace and status, with the earliest and latest creation times."""
    return job_log.groupBy("report_type", "marketplace", "request_status").agg(
        *aliased_columns(
            n="count(*)", first_seen="min(created_at)", last_seen="max(created_at)"
        )
    )


def summarize_job_failures(
    job_log: DataFrame, max_error_length: int = 200
) -> DataFrame:
    """Count failed jobs per marketplace, with the lexicographically greatest error message truncated as a sample."""
    return (
        job_log.filter("request_status = 'failed'")
        .groupBy("marketplace")
        .agg(
            *aliased_columns(
                failed_count="count(*)",
                most_recent_failure="max(created_at)",
                sample_error=f"left(max(error_message), {max_error_length})",
            )
        )
    )


def aggregate_step_statuses(outcomes: DataFrame, *step_key: str) -> DataFrame:
    """Roll `ok` flags up to 'success', 'partial' or 'failed' per step, listing successful and failed marketplaces."""

    def marketplace_list_expr(condition: str) -> str:
        return f"array_join(sort_array(collect_list(IF({condition}, marketplace, NULL))), ',')"

    status_expr = "CASE WHEN bool_and(ok) THEN 'success' WHEN bool_or(ok) THEN 'partial' ELSE 'failed' END"
    return outcomes.groupBy(*step_key).agg(
        *aliased_columns(
            step_status=status_expr,
            ok_list=marketplace_list_expr("ok"),
            failed_list=marketplace_list_expr("NOT ok"),
        )
    )


def summarize_run_statuses(events: DataFrame) -> DataFrame:
    """Return the run status per report type and UTC day, based on each marketplace's last terminal event that day."""
    outcomes = (
        events.filter(TERMINAL_STATUS_CONDITION)
        .selectExpr("*", f"{utc_date('event_ts')} AS run_date")
        .groupBy("run_date", "report_type", "marketplace")
        .agg(*aliased_columns(ok="max_by(request_status = 'completed', seq)"))
    )
    run_failed_expr = (
        "max(step_status = 'failed') OVER (PARTITION BY run_date) AS run_failed"
    )
    return aggregate_step_statuses(outcomes, "run_date", "report_type").selectExpr(
        "*", run_failed_expr
    )


def get_request_times(events: DataFrame) -> DataFrame:
    """Return one row per request with `requested_ts`, the timestamp of its first 'requested' event."""
    return (
        events.filter("request_status = 'requested'")
        .groupBy(*REQUEST_KEY)
        .agg(*aliased_columns(requested_ts="min(event_ts)"))
    )


def aggregate_request_events(
    events: DataFrame, requests: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate the events of each request. The `aggregates` expressions may reference `requested_ts`.

    An outer join ensures that the events are never the broadcast side. Grouping by a struct stops Spark from reusing
    the join's partitioning, which would prevent it from splitting skewed partitions.
    """
    return (
        look_up(events.filter("report_id IS NOT NULL"), requests, REQUEST_KEY)
        .groupBy(*aliased_columns(request=f"struct({comma_separated(REQUEST_KEY)})"))
        .agg(*aliased_columns(requested_ts="min(requested_ts)", **aggregates))
        .filter("requested_ts IS NOT NULL")
        .selectExpr("request.*", "* EXCEPT (request)")
    )


def first_event_since_request_expr(condition: str) -> str:
    """Build an aggregate for `aggregate_request_events`: the first matching event time at or after the request."""
    return f"min(event_ts) FILTER (WHERE {condition} AND event_ts >= requested_ts)"


def compute_job_durations(events: DataFrame) -> DataFrame:
    """Count finished, failed and stuck jobs per report type and UTC day, with exact median and p95 durations.

    Spark's exact `percentile` collects all of a group's values in one task. Ranking them in slices avoids that.
    """
    jobs = aggregate_request_events(
        events,
        get_request_times(events),
        finished_ts=first_event_since_request_expr("request_status = 'completed'"),
        has_failure="bool_or(request_status = 'failed')",
    ).selectExpr(
        "report_type",
        f"{utc_date('requested_ts')} AS run_date",
        "has_failure",
        "(unix_micros(finished_ts) - unix_micros(requested_ts)) / 1e6 AS seconds",
        "xxhash64(marketplace, report_id) AS tie_break",
    )

    def quantile_expr(fraction: float) -> str:
        position = f"{fraction}D * (nth_total - 1)"
        lower, upper = (
            f"max(seconds) FILTER (WHERE nth - 1 = {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"

    duration_order = OrderingSpec(("report_type", "run_date"), ("seconds", "tie_break"))
    return (
        duration_order.scan(
            duration_order.sliced(jobs), sums={"nth": "int(seconds IS NOT NULL)"}
        )
        .groupBy(*duration_order.key)
        .agg(
            *aliased_columns(
                jobs="count(*)",
                finished="count(seconds)",
                failed="count_if(seconds IS NULL AND has_failure)",
                stuck="count_if(seconds IS NULL AND NOT has_failure)",
                median_seconds=quantile_expr(0.5),
                p95_seconds=quantile_expr(0.95),
            )
        )
    )
