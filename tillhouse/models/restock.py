"""Reorder dates and quantities from an order-up-to policy with safety stock, based on the demand forecast."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND
from tillhouse.models.forecast import demand_forecast
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import last_per_key
from tillhouse.schemas import PRODUCT_KEY, SKU_KEY, SNAPSHOT_KEY
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class RestockPolicy:
    """Orders cover `cover_days` of demand and arrive before a stockout with probability `service_level`.

    `lead_days` is the default lead time, used unless the supplier has quoted a positive one.
    """

    lead_days: int = 14
    cover_days: int = 28
    service_level: float = 0.95
    planning_days: int = 90


DEFAULT_POLICY = RestockPolicy()
# Weight of an up-to-date forecast, in equivalent days of observed stock depletion. Decays with a one-week half-life.
FORECAST_WEIGHT_DAYS = 28


def _stock_depletion(stock: DataFrame) -> DataFrame:
    """Collect each SKU's `falls`: depletion between consecutive snapshots that started in stock and had no delivery.

    The array size is bounded by the number of calendar days.
    """
    levels = (
        stock.filter("fulfillable_quantity >= 0")
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_columns(level="max(fulfillable_quantity)"))
    )
    sku_window = "OVER (PARTITION BY marketplace, sku ORDER BY snapshot_date)"
    depletion = "struct(since, datediff(snapshot_date, since) AS days, bigint(before - level) AS units)"
    return (
        levels.selectExpr(
            "*",
            f"lag(level) {sku_window} AS before",
            f"lag(snapshot_date) {sku_window} AS since",
        )
        .filter("before > 0 AND before >= level")
        .groupBy(*SKU_KEY)
        .agg(*aliased_columns(falls=f"collect_list({depletion})"))
    )


def _daily_demand_sql() -> str:
    """Build SQL that blends the forecast with the SKU's depletion rate since the forecast's last known week."""
    recent_depletion = "filter(falls, fall -> fall.since > last_known_week + 6)"
    days, units = (
        f"aggregate({recent_depletion}, 0L, (sum, fall) -> sum + fall.{field})"
        for field in ("days", "units")
    )
    forecast = "weekly_units / skus / 7"
    weight = f"{FORECAST_WEIGHT_DAYS} * pow(0.5, evidence_age_days / 7)"
    return f"round(IF({days} > 0, ({units} + {weight} * {forecast}) / ({days} + {weight}), {forecast}), 3)"


def restock_plan(
    stock: DataFrame,
    weekly: DataFrame,
    terms: DataFrame,
    today: date,
    policy: RestockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one `action` per SKU, with date and quantity: 'order_now', 'order_later', 'enough_stock' or 'no_demand'.

    Demand is forecast from a product's last known weeks, however old; `evidence_age_days` is the time since they ended.
    Unchanged stock levels since then distinguish a product that stopped selling from a missing sales feed, while a
    sold-out SKU keeps its forecast. With no known weeks, the action is 'unknown_demand'.

    `stock_position` is the latest snapshot's available stock, minus expected demand since then, plus inbound units.
    An order is due when it falls to the `reorder_point`: lead-time demand plus safety stock. SKUs that share an ASIN
    split its demand evenly. `terms` must have at most one row per SKU, with its `lead_days`; its other columns are
    passed through.
    """
    week_start = today - timedelta(days=today.isoweekday() % 7)
    demand = (
        demand_forecast(
            weekly, week_start, math.ceil((policy.lead_days + policy.cover_days) / 7)
        )
        .filter("last_known_week IS NOT NULL")
        .withColumnRenamed("child_asin", "asin")
        .groupBy(*PRODUCT_KEY, "last_known_week")
        .agg(
            *aliased_columns(
                weekly_units="avg(forecast_units)", weekly_sd="max(weekly_sd)"
            )
        )
    )
    # Prefer an older snapshot with a known quantity over a newer one with a null quantity.
    snapshot_order = ["fulfillable_quantity IS NOT NULL", "snapshot_date", "id"]
    stock = stock.filter(f"snapshot_date <= {literal(today)}")
    latest = last_per_key(stock, SKU_KEY, snapshot_order).selectExpr(
        *SKU_KEY,
        "asin",
        "snapshot_date",
        f"{AVAILABLE_QUANTITY} AS available_quantity",
        f"greatest({TOTAL_INBOUND}, 0) AS inbound_quantity",
    )
    lead_days = f"IF(lead_days > 0, lead_days, {policy.lead_days}) AS lead_days"
    latest = latest.join(terms, list(SKU_KEY), "left").selectExpr(
        "* EXCEPT (lead_days)", lead_days
    )
    latest = materialize(latest, "latest-stock")
    product_demand = (
        latest.groupBy(*PRODUCT_KEY)
        .agg(*aliased_columns(skus="count(*)"))
        .join(demand, list(PRODUCT_KEY))
    )

    # Sales are count data, so floor the variance at the mean (the Poisson variance).
    daily_variance = "greatest(pow(weekly_sd, 2) / skus / 7, daily_demand)"
    safety_stock = f"{NormalDist().inv_cdf(policy.service_level)}D * sqrt(lead_days * {daily_variance})"
    demand_since_snapshot = (
        f"coalesce(daily_demand, 0) * datediff({literal(today)}, snapshot_date)"
    )
    order_up_to_level = f"reorder_point + ceil({policy.cover_days} * daily_demand)"
    return (
        look_up(
            latest.join(_stock_depletion(stock), list(SKU_KEY), "left"),
            product_demand,
            PRODUCT_KEY,
        )
        .selectExpr(
            *latest.columns,
            f"datediff({literal(today)}, last_known_week + 6) AS evidence_age_days",
            f"{_daily_demand_sql()} AS daily_demand",
            f"floor(greatest(available_quantity - {demand_since_snapshot}, 0)) + inbound_quantity AS stock_position",
            f"ceil(lead_days * daily_demand + {safety_stock}) AS reorder_point",
            f"{safe_divide('greatest(stock_position - reorder_point, 0)', 'daily_demand')} AS days_left",
            f"days_left <= {policy.planning_days} AS is_due",
        )
        .selectExpr(
            "* EXCEPT (days_left, is_due)",
            """CASE WHEN daily_demand IS NULL THEN 'unknown_demand' WHEN daily_demand = 0 THEN 'no_demand'
                    WHEN days_left < 1 THEN 'order_now' WHEN is_due THEN 'order_later'
                    ELSE 'enough_stock' END AS action""",
            f"IF(is_due, {literal(today)} + int(days_left), NULL) AS order_date",
            f"IF(is_due, {order_up_to_level} - least(stock_position, reorder_point), 0) AS order_quantity",
        )
    )
