"""Queries that run the models. Default dates are early enough to backtest predictions against actuals in the export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal
from tillhouse.models import (
    elasticity,
    forecast,
    product_types,
    restock,
    segments,
    stockout,
)
from tillhouse.operators.terms import terms_as_of
from tillhouse.plans.purchasing import plan_purchases
from tillhouse.queries.common import WEEKLY_CTE, create_scratch_warehouse, weekly
from tillhouse.schemas import (
    DIM_PRODUCT,
    SKU_KEY,
    SOLD_PRODUCT_KEY,
    STG_INVENTORY,
    STG_SALES,
    SUPPLY_TERMS,
)
from tillhouse.sources.inputs import Inputs

PLAN_DATE = date(2026, 2, 8)


def forecast_weekly_units(
    spark: SparkSession, folder: str, first_week: date = date(2026, 2, 8)
) -> DataFrame:
    """Forecast units for the four weeks starting at `first_week`, for products reported in the previous four weeks."""
    forecasts = forecast.demand_forecast(weekly(Inputs(spark, folder)), first_week)
    active_forecasts = forecasts.filter(f"last_week >= {literal(first_week)} - 28")
    return active_forecasts.select(*SOLD_PRODUCT_KEY, "start_date", "forecast_units")


def stockout_risk(
    spark: SparkSession, folder: str, as_of_date: date = date(2026, 3, 6)
) -> DataFrame:
    """Predict the probability of a stockout within seven days for each SKU in stock on `as_of_date`."""
    inputs = Inputs(spark, folder)
    return stockout.stockout_risk(inputs[STG_INVENTORY], inputs[STG_SALES], as_of_date)


def restock_plan(
    spark: SparkSession, folder: str, as_of_date: date = PLAN_DATE
) -> DataFrame:
    """Compute each SKU's reorder date and quantity on `as_of_date`, accounting for supplier lead time."""
    inputs = Inputs(spark, folder)
    lead_times = terms_as_of(inputs[SUPPLY_TERMS], as_of_date).select(
        *SKU_KEY, "lead_days"
    )
    return restock.restock_plan(
        inputs[STG_INVENTORY], weekly(inputs), lead_times, as_of_date
    )


def purchase_orders(
    spark: SparkSession, folder: str, as_of_date: date = PLAN_DATE
) -> DataFrame:
    """Build supplier purchase orders from the `as_of_date` restock plan and return each SKU with its line and order."""
    warehouse, inputs = create_scratch_warehouse(
        spark, folder, STG_SALES, STG_INVENTORY
    )
    return plan_purchases(warehouse, inputs[SUPPLY_TERMS], as_of_date).by_sku


PRICE_ELASTICITY_SQL = f"""
WITH {WEEKLY_CTE}, points AS (
    SELECT *, ln(revenue::DOUBLE / units) AS x, ln(units / sessions) AS y, (revenue * 100)::HUGEINT AS cents
    FROM weekly WHERE units > 0 AND revenue > 0 AND sessions > 0
)
SELECT marketplace, child_asin, count(*) AS weeks, if(abs(regr_slope(y, x)) > 1e-9, regr_slope(y, x), 0) AS elasticity,
       regr_intercept(y, x) AS intercept
FROM points GROUP BY 1, 2
HAVING weeks >= 8 AND 100 * arg_max(cents, x) * arg_min(units, x) > 105 * arg_min(cents, x) * arg_max(units, x)
"""


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of each product's conversion rate."""
    return elasticity.price_elasticity(weekly(Inputs(spark, folder)))


def predict_product_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the product type from the title for unlabeled products and a 20% holdout of labeled products."""
    return product_types.fill_product_types(Inputs(spark, folder)[DIM_PRODUCT])


def product_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into six segments by traffic, conversion rate and price."""
    return segments.product_segments(weekly(Inputs(spark, folder)))
