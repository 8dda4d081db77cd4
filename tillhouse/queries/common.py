"""Shared helpers and SQL fragments for the built-in queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.facts import weekly_sales
from tillhouse.plans.setup import adopt_tables
from tillhouse.schemas import CATALOG_RESPONSES, STG_SALES, TableSpec
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse

# Default run timestamp, fixed so that queries over the same export are reproducible.
RUN_AT = datetime(2026, 3, 16, 12, tzinfo=timezone.utc)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *seed_tables: TableSpec
) -> tuple[Warehouse, Inputs]:
    """Return a new warehouse seeded with `seed_tables` from `folder` (zero-copy), and the folder's input tables."""
    inputs = Inputs(spark, folder)
    return (
        adopt_tables(
            Warehouse(spark, new_scratch_path(spark, "warehouse")), inputs, *seed_tables
        ),
        inputs,
    )


def weekly(inputs: Inputs) -> DataFrame:
    return weekly_sales(inputs[STG_SALES])


def catalog_items(inputs: Inputs) -> DataFrame:
    return parse_catalog_items(inputs[CATALOG_RESPONSES])


# DuckDB SQL fragments. The DuckDB queries return timezone-naive timestamps in UTC.

RUN_TIME_SQL = f"TIMESTAMP '{RUN_AT:%Y-%m-%d %H:%M:%S}'"
RUN_DATE_SQL = f"DATE '{RUN_AT:%Y-%m-%d}'"
AVAILABLE_EXPR = "greatest(coalesce(fulfillable_quantity, 0)::BIGINT - coalesce(reserved_quantity, 0), 0)"
INBOUND_EXPR = "list_sum([inbound_working_quantity, inbound_shipped_quantity, inbound_receiving_quantity])::BIGINT"

FIRST_STAGED_CTE = """first_staged AS (
    SELECT * FROM stg_sales
    QUALIFY row_number() OVER (PARTITION BY marketplace, start_date, child_asin ORDER BY loaded_at, report_id, id) = 1
)"""
WEEKLY_CTE = f"""{FIRST_STAGED_CTE}, weekly AS (
    SELECT *, units_ordered AS units, ordered_product_sales_amount AS revenue
    FROM first_staged WHERE child_asin IS NOT NULL
)"""


def to_utc_sql(timestamp_expr: str) -> str:
    return f"timezone('UTC', {timestamp_expr})"
