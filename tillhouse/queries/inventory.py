"""Queries for loading inventory reports and analyzing snapshots, on their own and joined with sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import INVENTORY
from tillhouse.functions.sql import as_utc
from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND
from tillhouse.operators.facts import with_product_id_by_sku
from tillhouse.plans import inventory as loads
from tillhouse.queries.common import (
    AVAILABLE_EXPR,
    INBOUND_EXPR,
    RUN_AT,
    RUN_DATE_SQL,
    RUN_TIME_SQL,
    WEEKLY_CTE,
    create_scratch_warehouse,
    to_utc_sql,
    weekly,
)
from tillhouse.reports import inventory as reports
from tillhouse.schemas import (
    DIM_PRODUCT,
    FCT_INVENTORY,
    INVENTORY_COLUMNS,
    LINEAGE_COLUMNS,
    MARKETPLACES,
    QUANTITY_COLUMNS,
    REPORT_FILES,
    SNAPSHOT_KEY,
    STG_INVENTORY,
    STG_SALES,
    INVENTORY_FACT_COLUMNS,
    SUPPLY_TERMS,
)
from tillhouse.sources.inputs import Inputs


def ingest_inventory(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the daily inventory load for all configured marketplaces and return that day's fact rows."""
    warehouse, inputs = create_scratch_warehouse(
        spark, folder, STG_INVENTORY, DIM_PRODUCT, FCT_INVENTORY
    )
    result = loads.ingest_inventory(
        warehouse, inputs[REPORT_FILES], inputs[MARKETPLACES], run_at
    )
    return result.fact.selectExpr(*INVENTORY_FACT_COLUMNS)


def stage_inventory(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stage all landed inventory reports and return the newly inserted rows."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_INVENTORY)
    result = loads.stage_inventory(warehouse, inputs.reports(INVENTORY), run_at)
    return result.inserted.selectExpr(*INVENTORY_COLUMNS, *LINEAGE_COLUMNS)


_RESOLVED_STOCK_CTE = """resolved AS (
    SELECT s.*, p.product_id FROM stg_inventory s LEFT JOIN dim_product p USING (marketplace, sku)
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY p.asin IS DISTINCT FROM s.asin, p.asin, p.product_id) = 1
)"""

ENRICH_INVENTORY_SQL = f"WITH {_RESOLVED_STOCK_CTE} SELECT snapshot_date, marketplace, sku, asin, product_id FROM resolved"


def enrich_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each staged inventory row with its product ID, looked up by marketplace and SKU."""
    inputs = Inputs(spark, folder)
    enriched = with_product_id_by_sku(inputs[STG_INVENTORY], inputs[DIM_PRODUCT])
    return enriched.selectExpr(*SNAPSHOT_KEY, "asin", "product_id")


_FACT_COLUMNS = f"""snapshot_date, marketplace, sku, product_id, asin, fnsku, {", ".join(QUANTITY_COLUMNS)},
    {INBOUND_EXPR} AS total_inbound_quantity, {AVAILABLE_EXPR} AS available_quantity"""

_FIRST_PER_SNAPSHOT_KEY = "QUALIFY row_number() OVER (PARTITION BY snapshot_date, marketplace, sku ORDER BY {}) = 1"

BUILD_INVENTORY_FACT_SQL = f"""
WITH {_RESOLVED_STOCK_CTE}
SELECT {_FACT_COLUMNS}, {RUN_TIME_SQL} AS loaded_at FROM resolved r {_FIRST_PER_SNAPSHOT_KEY.format("r.loaded_at, id")}
UNION ALL
SELECT {_FACT_COLUMNS}, {to_utc_sql("loaded_at")} FROM fct_inventory ANTI JOIN resolved USING (snapshot_date, marketplace, sku)
{_FIRST_PER_SNAPSHOT_KEY.format("loaded_at DESC, id DESC")}
"""


def build_inventory_fact(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert all staged snapshots into the inventory fact table and return the full table."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_INVENTORY, DIM_PRODUCT, FCT_INVENTORY
    )
    loads.build_inventory_fact(warehouse, run_at)
    return warehouse[FCT_INVENTORY].read().drop("id")


TOTAL_INBOUND_SQL = f"SELECT snapshot_date, marketplace, sku, {INBOUND_EXPR} AS total_inbound_quantity FROM stg_inventory"


def total_inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total inbound quantity for each staged inventory row, or null if all three components are null."""
    return Inputs(spark, folder)[STG_INVENTORY].selectExpr(
        *SNAPSHOT_KEY, f"{TOTAL_INBOUND} AS total_inbound_quantity"
    )


AVAILABLE_QUANTITY_SQL = f"SELECT snapshot_date, marketplace, sku, {AVAILABLE_EXPR} AS available_quantity FROM stg_inventory"


def available_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quantity available for sale for each staged inventory row."""
    return Inputs(spark, folder)[STG_INVENTORY].selectExpr(
        *SNAPSHOT_KEY, f"{AVAILABLE_QUANTITY} AS available_quantity"
    )


INVENTORY_SUMMARY_SQL = f"""
SELECT snapshot_date, marketplace, count(*) AS skus,
       sum(coalesce(fulfillable_quantity, 0))::BIGINT AS total_fulfillable,
       sum({AVAILABLE_EXPR})::BIGINT AS total_available, sum(coalesce(reserved_quantity, 0))::BIGINT AS total_reserved,
       sum(coalesce({INBOUND_EXPR}, 0))::BIGINT AS total_inbound, count(*) FILTER ({AVAILABLE_EXPR} = 0) AS out_of_stock
FROM stg_inventory GROUP BY ALL
"""


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize inventory totals and out-of-stock counts per day and marketplace."""
    return reports.summarize_inventory(Inputs(spark, folder)[STG_INVENTORY])


INVENTORY_VALUATION_SQL = f"""
SELECT snapshot_date, s.marketplace, supplier_name, count(*) AS skus, count(*) - count(unit_cost) AS uncosted_skus,
       coalesce(sum(unit_cost * {AVAILABLE_EXPR}), 0)::DECIMAL(30,2) AS available_value,
       coalesce(sum(unit_cost * {INBOUND_EXPR}), 0)::DECIMAL(30,2) AS inbound_value,
       coalesce(sum(unit_cost * unsellable_quantity::BIGINT), 0)::DECIMAL(30,2) AS unsellable_value
FROM (FROM stg_inventory {_FIRST_PER_SNAPSHOT_KEY.format("loaded_at, id")}) s
ASOF LEFT JOIN (FROM supply_terms QUALIFY id = max(id) OVER (PARTITION BY marketplace, sku, valid_from)) t
    ON t.marketplace = s.marketplace AND t.sku = s.sku AND valid_from <= snapshot_date
GROUP BY ALL
"""


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily inventory value by marketplace and supplier, using unit costs as of each snapshot date."""
    inputs = Inputs(spark, folder)
    return reports.compute_inventory_valuation(
        inputs[STG_INVENTORY], inputs[SUPPLY_TERMS]
    )


MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH missing AS (
    SELECT marketplace, unnest(generate_series(min(snapshot_date), {RUN_DATE_SQL}, INTERVAL 1 DAY))::DATE AS day
    FROM stg_inventory GROUP BY marketplace
    EXCEPT SELECT marketplace, snapshot_date FROM stg_inventory
)
SELECT marketplace, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS days_missing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY marketplace ORDER BY day))::INT AS stretch FROM missing)
GROUP BY marketplace, stretch
"""


def missing_snapshot_days(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Find the date ranges in which a marketplace has no inventory snapshot."""
    return reports.find_snapshot_gaps(
        Inputs(spark, folder)[STG_INVENTORY], as_utc(run_at).date()
    )


STOCKOUT_SPELLS_SQL = f"""
SELECT marketplace, sku, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
       last(next_date ORDER BY snapshot_date) AS restocked_on
FROM (
    SELECT *, count(*) FILTER ({AVAILABLE_EXPR} > 0) OVER by_day AS spell, lead(snapshot_date) OVER by_day AS next_date
    FROM stg_inventory WINDOW by_day AS (PARTITION BY marketplace, sku ORDER BY snapshot_date)
)
WHERE {AVAILABLE_EXPR} = 0 GROUP BY marketplace, sku, spell
"""


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each SKU's stockout periods and their restock dates."""
    return reports.find_stockout_periods(Inputs(spark, folder)[STG_INVENTORY])


DAYS_OF_COVER_SQL = f"""
WITH {WEEKLY_CTE}, daily AS (SELECT marketplace, child_asin, start_date + i::INT AS day, units FROM weekly, range(7) r(i))
SELECT snapshot_date, marketplace, sku, asin, {AVAILABLE_EXPR} AS available_quantity,
       coalesce(sevenths, 0) / 7 / 30 AS avg_daily_units,
       CASE WHEN sevenths > 0 THEN available_quantity / avg_daily_units END AS days_of_cover
FROM stg_inventory LEFT JOIN (
    SELECT s.id, sum(d.units) AS sevenths
    FROM stg_inventory s JOIN daily d ON d.marketplace = s.marketplace AND d.child_asin = s.asin
    WHERE s.snapshot_date - d.day BETWEEN 0 AND 29 GROUP BY s.id
) USING (id)
"""


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of cover for each snapshot from its available quantity and the trailing 30-day sales rate."""
    inputs = Inputs(spark, folder)
    return reports.days_of_cover(inputs[STG_INVENTORY], weekly(inputs))


LOST_SALES_ESTIMATE_SQL = f"""
WITH {WEEKLY_CTE}, days_out AS (
    SELECT marketplace, asin, snapshot_date FROM stg_inventory WHERE asin IS NOT NULL
    GROUP BY ALL HAVING bool_and({AVAILABLE_EXPR} = 0)
), weeks_out AS (
    SELECT marketplace, asin, snapshot_date - dayofweek(snapshot_date)::INT AS week_start, count(*)::INT AS days_out
    FROM days_out GROUP BY ALL
)
SELECT o.*, avg(w.units) AS usual_units, avg(w.units) * days_out / 7 AS lost_units
FROM weeks_out o LEFT JOIN weekly w
  ON w.marketplace = o.marketplace AND w.child_asin = o.asin AND w.start_date BETWEEN week_start - 56 AND week_start - 1
GROUP BY 1, 2, 3, 4
"""


def lost_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the unit sales lost to stockouts per product and week."""
    inputs = Inputs(spark, folder)
    return reports.estimate_lost_sales(inputs[STG_INVENTORY], weekly(inputs))


WEEKLY_SELL_THROUGH_SQL = f"""
WITH {WEEKLY_CTE}
SELECT w.marketplace, child_asin, start_date, snapshot_date AS stock_date, units,
       sum({AVAILABLE_EXPR})::BIGINT AS closing_stock,
       CASE WHEN units >= 0 THEN units / nullif(units + closing_stock, 0) END AS sell_through
FROM weekly w JOIN stg_inventory s
  ON s.marketplace = w.marketplace AND s.asin = child_asin AND snapshot_date BETWEEN start_date AND end_date
GROUP BY 1, 2, 3, 4, 5
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY w.marketplace, child_asin, start_date)
"""


def weekly_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's weekly sell-through rate, using the week's last snapshot as closing stock."""
    inputs = Inputs(spark, folder)
    return reports.compute_weekly_sell_through(inputs[STG_INVENTORY], inputs[STG_SALES])
