"""Reports on inventory levels and on inventory relative to sales.

`inventory` is a table of daily snapshots and `sales_by_week` is the output of `operators.facts.weekly_sales`. Stock is
a semi-additive measure, so it is never summed across dates.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.functions.sql import literal, aliased_columns, evaluate_once
from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND
from tillhouse.operators.facts import weekly_sales
from tillhouse.operators.joins import filter_at_least, look_up
from tillhouse.operators.merges import first_per_key, last_per_key
from tillhouse.schemas import PRODUCT_KEY, SKU_KEY, SNAPSHOT_KEY, SOLD_PRODUCT_KEY


def summarize_inventory(inventory: DataFrame) -> DataFrame:
    """Return stock totals and the number of out-of-stock SKUs per day and marketplace."""
    return inventory.groupBy("snapshot_date", "marketplace").agg(
        *aliased_columns(
            skus="count(*)",
            total_fulfillable=sum_or_zero("fulfillable_quantity"),
            total_available=f"sum({AVAILABLE_QUANTITY})",
            total_reserved=sum_or_zero("reserved_quantity"),
            total_inbound=sum_or_zero(TOTAL_INBOUND),
            out_of_stock=f"count_if({AVAILABLE_QUANTITY} = 0)",
        )
    )


def compute_inventory_valuation(
    inventory: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Value available, inbound and unsellable stock per day, marketplace and supplier, using the quote as of that day.

    Quotes and snapshots are each deduplicated to one row per SKU and day, then unioned to forward-fill the quotes.
    This bounds each window partition by the number of days and avoids join fan-out, however many quotes there are.
    """
    quantity_exprs = {
        "available": AVAILABLE_QUANTITY,
        "inbound": TOTAL_INBOUND,
        "unsellable": "unsellable_quantity",
    }
    snapshots = first_per_key(inventory, SNAPSHOT_KEY, ["loaded_at", "id"]).selectExpr(
        *SNAPSHOT_KEY,
        *(f"{quantity} AS {kind}" for kind, quantity in quantity_exprs.items()),
    )
    quotes = last_per_key(supply_terms, [*SKU_KEY, "valid_from"], ["id"]).selectExpr(
        *SKU_KEY,
        "valid_from AS snapshot_date",
        "struct(supplier_name, unit_cost) AS quote",
    )
    as_of_window = "PARTITION BY marketplace, sku ORDER BY snapshot_date, quote IS NULL ROWS UNBOUNDED PRECEDING"
    value_exprs = {
        f"{kind}_value": f"CAST({sum_or_zero(f'terms.unit_cost * {kind}')} AS decimal(30,2))"
        for kind in quantity_exprs
    }
    return (
        snapshots.unionByName(quotes, allowMissingColumns=True)
        .selectExpr("*", f"last(quote) IGNORE NULLS OVER ({as_of_window}) AS terms")
        .filter("quote IS NULL")
        .groupBy("snapshot_date", "marketplace", "terms.supplier_name")
        .agg(
            *aliased_columns(
                skus="count(*)",
                uncosted_skus="count_if(terms.unit_cost IS NULL)",
                **value_exprs,
            )
        )
    )


def find_snapshot_gaps(inventory: DataFrame, today: date) -> DataFrame:
    """Return the date ranges with no snapshot, from each marketplace's first snapshot through `today`."""
    next_date = f"lead(snapshot_date, 1, {literal(today)} + 1) OVER (PARTITION BY marketplace ORDER BY snapshot_date)"
    return (
        inventory.filter(f"snapshot_date <= {literal(today)}")
        .select("marketplace", "snapshot_date")
        .distinct()
        .selectExpr(
            "marketplace",
            "snapshot_date + 1 AS first_missing",
            f"{next_date} - 1 AS last_missing",
        )
        .selectExpr("*", "datediff(last_missing, first_missing) + 1 AS days_missing")
        .filter("days_missing > 0")
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots per SKU, with its `restocked_on` date, if any.

    This is a gaps-and-islands grouping: out-of-stock days belong to the same period if they share a next in-stock date.
    """
    daily_status = inventory.groupBy("sku", "marketplace", "snapshot_date").agg(
        *aliased_columns(rows="count(*)", is_out=f"max({AVAILABLE_QUANTITY}) = 0")
    )
    lookahead_window = "OVER (PARTITION BY sku, marketplace ORDER BY snapshot_date DESC ROWS UNBOUNDED PRECEDING)"
    return (
        daily_status.selectExpr(
            "*",
            f"min(IF(is_out, NULL, snapshot_date)) {lookahead_window} AS restocked_on",
        )
        .filter("is_out")
        .groupBy(*SKU_KEY, "restocked_on")
        .agg(
            *aliased_columns(
                first_date="min(snapshot_date)",
                last_date="max(snapshot_date)",
                snapshots="sum(rows)",
            )
        )
        .selectExpr("* EXCEPT (restocked_on)", "restocked_on")
    )


def aggregate_stock_by_product(inventory: DataFrame) -> DataFrame:
    """Return the `available` stock per product and day, summed across the product's SKUs."""
    with_asin = inventory.filter("asin IS NOT NULL")
    return with_asin.groupBy(*PRODUCT_KEY, "snapshot_date").agg(
        *aliased_columns(available=f"sum({AVAILABLE_QUANTITY})")
    )


def recent_weeks(
    sales_by_week: DataFrame, inventory: DataFrame, lookback_days: int
) -> DataFrame:
    """Collect each product's weekly sales into a `weeks` array of `(start_date, units)`.

    Weeks that start more than `lookback_days` before the first snapshot are excluded.
    """
    return (
        filter_at_least(
            sales_by_week,
            "start_date",
            inventory,
            f"min(snapshot_date) - {lookback_days}",
        )
        .filter("units IS NOT NULL")
        .withColumnRenamed("child_asin", "asin")
        .groupBy(*PRODUCT_KEY)
        .agg(
            *aliased_columns(
                weeks="collect_list(struct(start_date, bigint(units) AS units))"
            )
        )
    )


def days_of_cover(
    inventory: DataFrame, sales_by_week: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute days of cover per snapshot row from the product's average daily sales over the last `lookback_days`.

    Weekly units are prorated evenly over seven days, and missing weeks count as zero sales. SKUs that share an ASIN
    each use the ASIN's full sales rate.
    """
    week_age_days = "datediff(snapshot_date, week.start_date)"
    overlap_days = f"greatest(least(7, {lookback_days}, {week_age_days} + 1, {lookback_days + 6} - {week_age_days}), 0)"
    weighted_units = f"coalesce(aggregate(weeks, 0L, (total, week) -> total + week.units * {overlap_days}), 0)"
    return look_up(
        inventory,
        recent_weeks(sales_by_week, inventory, lookback_days + 5),
        PRODUCT_KEY,
    ).selectExpr(
        "snapshot_date",
        *SKU_KEY,
        "asin",
        f"{AVAILABLE_QUANTITY} AS available_quantity",
        f"{weighted_units} / {7 * lookback_days} AS avg_daily_units",
        f"{safe_divide('available_quantity', 'avg_daily_units')} AS days_of_cover",
    )


def estimate_lost_sales(
    inventory: DataFrame, sales_by_week: DataFrame, lookback_days: int = 56
) -> DataFrame:
    """Estimate lost units per product and week from stockout days and mean weekly sales in the prior `lookback_days`."""
    stockout_weeks = (
        aggregate_stock_by_product(inventory)
        .filter("available = 0")
        .selectExpr(*PRODUCT_KEY, f"{week_start('snapshot_date')} AS week_start")
        .groupBy(*PRODUCT_KEY, "week_start")
        .agg(*aliased_columns(days_out="int(count(*))"))
    )
    prior_units = f"filter(weeks, week -> datediff(week_start, week.start_date) BETWEEN 1 AND {lookback_days}).units AS before"
    avg_weekly_units = safe_divide(
        "aggregate(before, 0L, (total, units) -> total + units)", "array_size(before)"
    )
    return (
        look_up(
            stockout_weeks,
            recent_weeks(sales_by_week, inventory, lookback_days + 6),
            PRODUCT_KEY,
        )
        .selectExpr("* EXCEPT (weeks)", prior_units)
        .selectExpr(
            "* EXCEPT (before)",
            f"{avg_weekly_units} AS usual_units",
            "usual_units * days_out / 7 AS lost_units",
        )
    )


def compute_weekly_sell_through(
    inventory: DataFrame, staged_sales: DataFrame
) -> DataFrame:
    """Compute sell-through per product and week: units sold / (units sold + stock at the week's last snapshot)."""
    sales_since_first_snapshot = filter_at_least(
        staged_sales, "end_date", inventory, "min(snapshot_date)"
    )
    sales_by_week = weekly_sales(
        filter_at_least(
            staged_sales, "start_date", sales_since_first_snapshot, "min(start_date)"
        )
    )
    stock_levels = (
        aggregate_stock_by_product(inventory)
        .withColumnRenamed("asin", "child_asin")
        .groupBy(*SOLD_PRODUCT_KEY)
        .agg(*aliased_columns(levels="collect_list(struct(snapshot_date, available))"))
    )
    closing_snapshot = "array_max(filter(levels, level -> level.snapshot_date BETWEEN start_date AND end_date))"
    return (
        sales_by_week.join(stock_levels, list(SOLD_PRODUCT_KEY))
        .selectExpr("*", f"{evaluate_once(closing_snapshot)} AS closing")
        .filter("closing IS NOT NULL")
        .selectExpr(
            *SOLD_PRODUCT_KEY,
            "start_date",
            "closing.snapshot_date AS stock_date",
            "units",
            "closing.available AS closing_stock",
            f"IF(units >= 0, {safe_divide('units', 'units + closing_stock')}, NULL) AS sell_through",
        )
    )
