"""Streaming queries. Each processes all available input in the folder, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.job_log import read_log
from tillhouse.queries.common import (
    AVAILABLE_EXPR,
    WEEKLY_CTE,
    create_scratch_warehouse,
    to_utc_sql,
)
from tillhouse.queries.jobs import REQUESTED_EVENTS_CTE, UPSERT_JOB_LOG_SQL
from tillhouse.schemas import (
    PRODUCT_ATTRIBUTE_COLUMNS,
    CATALOG_RESPONSES,
    DIM_PRODUCT,
    FCT_INVENTORY,
    JOB_EVENTS,
    JOB_KEY,
    REPORT_FILES,
    SALES_COLUMNS,
    STG_INVENTORY,
    STG_SALES,
    INVENTORY_FACT_COLUMNS,
)
from tillhouse.streaming import loads, monitors, totals


def incremental_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed sales reports into the staging table and return it."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    loads.stream_sales(
        warehouse, inputs.stream(REPORT_FILES), archive=False
    ).awaitTermination()
    return warehouse[STG_SALES].read().selectExpr("report_id", *SALES_COLUMNS)


def stream_inventory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed inventory reports into the inventory fact table and return it."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, DIM_PRODUCT)
    loads.stream_inventory(
        warehouse, inputs.stream(REPORT_FILES), archive=False
    ).awaitTermination()
    return warehouse[FCT_INVENTORY].read().selectExpr(*INVENTORY_FACT_COLUMNS)


def stream_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stream catalog responses into the product dimension and return it; `kept_product_id` is null for new products."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, DIM_PRODUCT)
    loads.stream_catalog(
        warehouse, inputs.stream(CATALOG_RESPONSES), archive=False
    ).awaitTermination()
    existing_ids_df = inputs[DIM_PRODUCT].selectExpr(
        "product_id", "product_id AS kept_product_id"
    )
    products_df = (
        warehouse[DIM_PRODUCT].read().join(existing_ids_df, "product_id", "left")
    )
    return products_df.selectExpr(
        "asin",
        "marketplace",
        "product_id",
        "kept_product_id",
        "sku",
        *PRODUCT_ATTRIBUTE_COLUMNS,
        "updated_at",
    )


STREAM_INVENTORY_LEVELS_SQL = f"""
SELECT marketplace, sku, snapshot_date, asin, {AVAILABLE_EXPR} AS available_quantity,
       max(snapshot_date) FILTER ({AVAILABLE_EXPR} > 0) OVER same_sku AS last_in_stock_date,
       count(*) OVER same_sku AS snapshots
FROM stg_inventory WINDOW same_sku AS (PARTITION BY marketplace, sku)
QUALIFY snapshot_date = max(snapshot_date) OVER same_sku
"""


def stream_inventory_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Stream staged inventory snapshots and return the current inventory level per SKU."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    totals.stream_current_stock(
        warehouse, inputs.stream(STG_INVENTORY)
    ).awaitTermination()
    return warehouse[totals.CURRENT_STOCK].read()


STREAM_WEEKLY_SALES_TOTALS_SQL = f"""
WITH {WEEKLY_CTE}
SELECT marketplace, start_date, count(*) AS products, sum(coalesce(units, 0))::BIGINT AS units,
       sum(coalesce(revenue, 0))::DECIMAL(24,2) AS revenue, sum(coalesce(sessions, 0))::BIGINT AS sessions
FROM weekly GROUP BY ALL
"""


def stream_weekly_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream staged sales and return totals per marketplace and week."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    totals.stream_weekly_totals(warehouse, inputs.stream(STG_SALES)).awaitTermination()
    return warehouse[totals.WEEKLY_TOTALS].read()


_JOB_STATE_COLUMNS = (
    "log_id",
    *JOB_KEY,
    "request_status",
    "row_count",
    "error_message",
    "created_at",
    "updated_at",
)

STREAM_JOB_LOG_SQL = (
    f"SELECT {', '.join(_JOB_STATE_COLUMNS)} FROM ({UPSERT_JOB_LOG_SQL})"
)


def stream_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream job events and return the current state of every job."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    monitors.stream_job_log(warehouse, inputs.stream(JOB_EVENTS)).awaitTermination()
    return read_log(warehouse).selectExpr(*_JOB_STATE_COLUMNS)


STREAM_JOB_FAILURE_RATES_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOURS, {to_utc_sql("event_ts")}) - to_hours(hours) AS window_start, report_type,
       count(*) FILTER (request_status = 'completed') AS completed, count(*) - completed AS failed,
       failed / count(*) AS failure_rate,
       coalesce(sum(row_count) FILTER (request_status = 'completed'), 0)::BIGINT AS rows_loaded
FROM job_events, range(0, 24, 6) shifts(hours) WHERE request_status IN ('completed', 'failed') GROUP BY 1, 2
"""


def stream_job_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream job events and return the load failure rate per 24-hour sliding window."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    monitors.stream_failure_rates(
        warehouse, inputs.stream(JOB_EVENTS)
    ).awaitTermination()
    return warehouse[monitors.FAILURE_RATES].read()


STREAM_OVERDUE_REQUESTS_SQL = f"""
WITH {REQUESTED_EVENTS_CTE}
SELECT report_type, marketplace, report_id, requested_ts,
       min(event_ts) FILTER (request_status != 'requested' AND event_ts >= requested_ts) AS answered_ts
FROM requested_events GROUP BY ALL
HAVING coalesce(answered_ts, (SELECT {to_utc_sql("max(event_ts)")} FROM job_events)) > requested_ts + INTERVAL 15 MINUTES
"""


def stream_overdue_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream job events and return requests that received no response within 15 minutes."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    monitors.stream_overdue_requests(
        warehouse, inputs.stream(JOB_EVENTS)
    ).awaitTermination()
    return monitors.overdue_requests(warehouse)
