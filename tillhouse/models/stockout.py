"""Estimate the probability that a SKU in stock today shows no available stock within a week.

There are two causes. Real stockouts are modelled by a logistic regression trained on every earlier snapshot with a
complete one-week label window. Missing quantities in a report also count as out of stock, but they occur at random and
would only add label noise to the regression, so they are modelled as an independent base rate.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND
from tillhouse.operators.facts import weekly_sales
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import first_per_key
from tillhouse.reports.inventory import recent_weeks
from tillhouse.schemas import PRODUCT_KEY, SKU_KEY, SNAPSHOT_KEY
from tillhouse.scratch import materialize

HORIZON_DAYS = 7

# `need` is the expected demand from sales and reservations before new stock can arrive.
FEATURES = (
    "tanh((need - fulfillable) / sqrt(need + 1) / 2)",
    "least(need / fulfillable, 1)",
    f"least({HORIZON_DAYS} * daily_units / fulfillable, 1)",
    f"log1p({HORIZON_DAYS} * daily_units)",
    "1 / fulfillable",
    "inbound = 'working'",
    "inbound = 'shipped'",
    "inbound = 'receiving'",
    "least(days_inbound, 10) / 10",
)


def _build_examples(
    stock: DataFrame, weekly: DataFrame, sales_days: int, stock_days: int
) -> DataFrame:
    """Build one example per in-stock snapshot, with point-in-time `features` and labels from the following days."""
    sku_window = "PARTITION BY sku, marketplace ORDER BY snapshot_date"
    cumulative_window = f"OVER ({sku_window} ROWS UNBOUNDED PRECEDING)"
    lookback_window = f"OVER ({sku_window} RANGE {stock_days} PRECEDING)"
    label_window = (
        f"OVER ({sku_window} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    )
    completed_weeks = f"filter(weeks, week -> datediff(snapshot_date, week.start_date) BETWEEN 6 AND {sales_days + 5})"

    with_sales = look_up(
        stock, recent_weeks(weekly, stock, sales_days + 5), PRODUCT_KEY
    )
    snapshots = with_sales.selectExpr("*", f"{completed_weeks} AS ended").selectExpr(
        "id",
        *SNAPSHOT_KEY,
        f"{AVAILABLE_QUANTITY} AS available_quantity",
        "IF(fulfillable_quantity >= 0, bigint(fulfillable_quantity), NULL) AS counted",
        "greatest(least(coalesce(reserved_quantity, 0), fulfillable_quantity), 0) AS reserved",
        f"coalesce({TOTAL_INBOUND}, 0) > 0 AS is_inbound",
        """CASE WHEN inbound_receiving_quantity > 0 THEN 'receiving' WHEN inbound_shipped_quantity > 0 THEN 'shipped'
                WHEN inbound_working_quantity > 0 THEN 'working' ELSE 'none' END AS inbound""",
        "aggregate(ended, 0L, (sum, week) -> sum + greatest(week.units, 0)) / 7 / greatest(size(ended), 1) AS sold",
    )
    return (
        first_per_key(snapshots, SNAPSHOT_KEY, ["available_quantity DESC", "id"])
        .selectExpr(
            "*",
            f"lag(counted) OVER ({sku_window}) AS before",
            f"lag(snapshot_date) OVER ({sku_window}) AS day_before",
        )
        .selectExpr("*", "before > 0 AND before >= counted AS was_selling")
        .selectExpr(
            "*",
            f"sum(IF(was_selling, before - counted, 0)) {lookback_window} AS units_gone",
            f"sum(IF(was_selling, datediff(snapshot_date, day_before), 0)) {lookback_window} AS days_selling",
            f"avg(reserved) {lookback_window} AS usually_reserved",
            f"coalesce(max(IF(is_inbound, NULL, snapshot_date)) {cumulative_window}, min(snapshot_date) {cumulative_window}) AS ordered_on",
            f"max(counted IS NOT NULL AND available_quantity = 0) {label_window} IS TRUE AS sells_out",
            f"max(counted IS NULL AND available_quantity = 0) {label_window} IS TRUE AS goes_blank",
        )
        .filter("available_quantity > 0")
        .selectExpr(
            "*",
            "greatest(counted, 1) AS fulfillable",
            "datediff(snapshot_date, ordered_on) AS days_inbound",
            # Smooth the SKU's depletion rate with its product's sales rate, weighted as two extra days of observations.
            "(units_gone + 2 * coalesce(sold, 0)) / (days_selling + 2) AS daily_units",
            f"daily_units * decode(inbound, 'receiving', 1, 'shipped', 4, {HORIZON_DAYS}) + 2 * usually_reserved need",
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "available_quantity",
            f"array({comma_separated(f'double({feature})' for feature in FEATURES)}) AS features",
            "double(sells_out) AS label",
            "goes_blank",
        )
    )


def _fit_log_odds_sql(training: DataFrame, row_count: int, stockout_count: int) -> str:
    """Fit the model and return its log-odds as SQL, rounding weights to four decimals to hide summation-order noise."""
    if stockout_count in (0, row_count):
        return (
            f"{math.log((stockout_count + 0.5) / (row_count - stockout_count + 0.5))}D"
        )
    vectors = training.select(array_to_vector("features").alias("features"), "label")
    # With so few features, Newton steps need about five passes where LogisticRegression's L-BFGS needs thirty.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2).fit(
        vectors
    )
    terms = (
        f"{weight:.4f}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return " + ".join([f"{model.intercept:.4f}D", *terms])


def stockout_risk(
    stock: DataFrame,
    staged_sales: DataFrame,
    day: date,
    sales_days: int = 56,
    stock_days: int = 28,
) -> DataFrame:
    """Return the stockout `risk` of each SKU in stock on `day`, using only data up to and including that day.

    Each snapshot's sales rate is estimated from the preceding `sales_days` of sales and `stock_days` of stock levels.
    """
    as_of = literal(day)
    history = stock.filter(f"snapshot_date <= {as_of}"), weekly_sales(
        staged_sales.filter(f"end_date <= {as_of}")
    )
    examples = materialize(
        _build_examples(*history, sales_days, stock_days), "stockout-examples"
    )
    training = examples.filter(f"snapshot_date <= {as_of} - {HORIZON_DAYS}")
    row_count, stockout_count, missing_count = training.agg(
        *aliased_columns(
            rows="count(*)",
            sold_out="count_if(label = 1)",
            blank="count_if(goes_blank)",
        )
    ).first()
    in_stock_probability = f"{1 - missing_count / max(row_count, 1)}D / (1 + exp({_fit_log_odds_sql(training, row_count, stockout_count)}))"
    return examples.filter(f"snapshot_date = {as_of}").selectExpr(
        *SKU_KEY, "available_quantity", f"1 - {in_stock_probability} AS risk"
    )
