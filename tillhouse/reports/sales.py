"""Sales performance and trend reports. `weekly_sales` is always the output of `operators.facts.weekly_sales`.

Currencies are never converted.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import (
    median_of_sorted,
    cast_money,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.sql import aliased_columns, evaluate_once
from tillhouse.operators.identity import products_by_asin, with_product
from tillhouse.operators.joins import skew_join, look_up
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.operators.terms import quote_histories, quote_as_of
from tillhouse.schemas import SKU_KEY, SOLD_PRODUCT_KEY

SALES_MONTH = f"{month_start('start_date')} AS sales_month"
SALES_AGGREGATES = {
    "units": sum_or_zero("units"),
    "revenue": cast_money(sum_or_zero("revenue")),
    "sessions": sum_or_zero("sessions"),
}
# Local currency of each country's marketplaces. Supplier quotes use the same currency.
CURRENCY_BY_COUNTRY = {"US": "USD", "CA": "CAD"}


def _trailing_days_window(max_days_back: int, min_days_back: int) -> str:
    """Return a per-product window clause over the weeks starting `min_days_back` to `max_days_back` days earlier.

    The frame is a date range rather than a row count, so missing weeks never pull in older rows.
    """
    frame = f"RANGE BETWEEN {max_days_back} PRECEDING AND {min_days_back} PRECEDING"
    return f"OVER (PARTITION BY child_asin, marketplace ORDER BY start_date {frame})"


def summarize_sales(sales_fact: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return each marketplace's first and last week, row count, units, revenue and any `extra_aggregates`."""
    return sales_fact.groupBy("marketplace").agg(
        *aliased_columns(
            earliest_week="min(start_date)",
            latest_week="max(start_date)",
            total_rows="count(*)",
            total_units="sum(units_ordered)",
            total_revenue=cast_money("sum(ordered_product_sales_amount)"),
            **extra_aggregates,
        )
    )


def compute_product_totals(
    weekly_sales: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Return each product's lifetime `units`, `revenue` and `sessions`, plus any `extra_aggregates`."""
    return weekly_sales.groupBy(*SOLD_PRODUCT_KEY).agg(
        *aliased_columns(**SALES_AGGREGATES, **extra_aggregates)
    )


def weekly_totals(weekly_sales: DataFrame) -> DataFrame:
    """Return the product count, units, revenue and sessions per marketplace and week."""
    return weekly_sales.groupBy("marketplace", "start_date").agg(
        *aliased_columns(products="count(*)", **SALES_AGGREGATES)
    )


def compute_weekly_sales_trend(weekly_sales: DataFrame) -> DataFrame:
    """Compare each product's weekly units with the prior week, the prior year and the four-week moving average."""
    return weekly_sales.selectExpr(
        *SOLD_PRODUCT_KEY,
        "start_date",
        "units",
        f"max(units) {_trailing_days_window(7, 7)} AS prior_week_units",
        f"max(units) {_trailing_days_window(364, 364)} AS prior_year_units",
        f"avg(units) {_trailing_days_window(21, 0)} AS avg_units_4w",
    ).selectExpr(
        "* EXCEPT (avg_units_4w)",
        f"{safe_divide('bigint(units) - prior_week_units', 'prior_week_units')} AS week_growth",
        "avg_units_4w",
    )


def compute_family_performance(weekly_sales: DataFrame) -> DataFrame:
    """Return weekly totals, conversion, page-view-weighted buy box share and best seller per variation family.

    A product without a parent is its own family. All measures support partial aggregation, so large families do not
    cause skew.
    """
    buy_box_filter = "FILTER (WHERE page_views > 0 AND buy_box_percentage IS NOT NULL)"
    return (
        weekly_sales.selectExpr("*", "coalesce(parent_asin, child_asin) AS family_asin")
        .groupBy("marketplace", "family_asin", "start_date")
        .agg(
            *aliased_columns(
                variations="count(*)",
                **SALES_AGGREGATES,
                conversion_pct=safe_divide(
                    f"100D * {SALES_AGGREGATES['units']}", "sum(sessions)"
                ),
                buy_box_pct=safe_divide(
                    f"sum(buy_box_percentage * page_views) {buy_box_filter}",
                    f"sum(page_views) {buy_box_filter}",
                ),
                top_child_asin="min(struct(-coalesce(units, 0L), child_asin)).child_asin",
            )
        )
    )


def build_brand_rollup(weekly_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up monthly sales per currency: in total (`depth` 0), by brand (1), and by brand and product type (2).

    Pre-aggregating by product and month shrinks the join and the rollup, and avoids a distinct count for `products`.
    """
    aggregates = {name: SALES_AGGREGATES[name] for name in ("units", "revenue")}
    group_keys = ["currency", "sales_month"]
    monthly_sales = (
        weekly_sales.selectExpr(
            "*", "ordered_product_sales_currency AS currency", SALES_MONTH
        )
        .groupBy(*group_keys, *SOLD_PRODUCT_KEY)
        .agg(*aliased_columns(**aggregates))
    )
    grouping_sets = [
        group_keys,
        [*group_keys, "brand"],
        [*group_keys, "brand", "product_type"],
    ]
    return (
        with_product(monthly_sales, products, ["brand", "product_type"])
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            *aliased_columns(
                depth="2 - grouping(brand) - grouping(product_type)",
                products="count(*)",
                **aggregates,
            )
        )
        .selectExpr(
            *group_keys, "depth", "brand", "product_type", "products", *aggregates
        )
    )


def get_top_products(
    weekly_sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue per marketplace and week, with their share of that week's positive revenue.

    The weekly total is a separate aggregate rather than a window, which lets Spark reduce each task's rows to
    `limit` per week before the ranking shuffle.
    """
    week_key = ["marketplace", "start_date"]
    sales = weekly_sales.filter("revenue > 0").selectExpr(
        *week_key, "child_asin", "revenue"
    )
    rank_expr = "row_number() OVER (PARTITION BY marketplace, start_date ORDER BY revenue DESC, child_asin) AS sales_rank"
    top_products = sales.selectExpr("*", rank_expr).filter(f"sales_rank <= {limit}")
    with_total = top_products.join(
        sales.groupBy(*week_key).agg(*aliased_columns(total="sum(revenue)")), week_key
    )
    return with_product(with_total, products, ["title", "brand"]).selectExpr(
        *week_key,
        "sales_rank",
        "child_asin",
        "title",
        "brand",
        "revenue",
        f"{safe_divide('revenue', 'total')} AS revenue_share",
    )


def compute_abc_classification(
    weekly_sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank each marketplace's products by revenue and assign ABC classes by cumulative share.

    By default, class A covers the first 80% of revenue, B the next 15% and C the rest. A product that crosses a
    threshold stays in the higher class.
    """
    revenue_ordering = OrderingSpec(
        key=("marketplace",), order=("-revenue", "child_asin")
    )
    product_revenue = (
        compute_product_totals(weekly_sales)
        .filter("revenue > 0")
        .select(*SOLD_PRODUCT_KEY, "revenue")
    )
    return revenue_ordering.scan(
        revenue_ordering.sliced(product_revenue),
        sums={"sales_rank": "1", "earned": "revenue"},
    ).selectExpr(
        *SOLD_PRODUCT_KEY,
        "revenue",
        "sales_rank",
        f"{safe_divide('earned', 'earned_total')} AS cumulative_share",
        f"""CASE WHEN (earned - revenue) * 100 < earned_total * {a_pct} THEN 'A'
                 WHEN (earned - revenue) * 100 < earned_total * {b_pct} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def find_buy_box_losses(weekly_sales: DataFrame, min_drop: int = 20) -> DataFrame:
    """Find weeks where a product's buy box share fell by at least `min_drop` points. Both weeks need page views."""
    return (
        weekly_sales.filter("page_views > 0 AND buy_box_percentage IS NOT NULL")
        .selectExpr(
            *SOLD_PRODUCT_KEY,
            "start_date",
            f"max(buy_box_percentage) {_trailing_days_window(7, 7)} AS prior_buy_box_percentage",
            "buy_box_percentage",
            f"max(units) {_trailing_days_window(7, 7)} AS prior_units",
            "units",
        )
        .filter(f"prior_buy_box_percentage - buy_box_percentage >= {min_drop}")
    )


def detect_sales_anomalies(
    weekly_sales: DataFrame,
    lookback_days: int = 91,
    min_weeks: int = 8,
    threshold: float = 5,
) -> DataFrame:
    """Find product weeks whose units are more than `threshold` spreads from the median of the prior `lookback_days`.

    The spread is the median absolute deviation, floored at 1, so that neither earlier outliers nor a flat history
    cause false positives. Missing weeks are treated as unknown, not zero.
    """
    history_expr = f"sort_array(collect_list(units) {_trailing_days_window(lookback_days, 1)}) AS history"
    deviations_expr = "sort_array(transform(history, past -> abs(past - median_units)))"
    return (
        weekly_sales.filter("units IS NOT NULL")
        .selectExpr(*SOLD_PRODUCT_KEY, "start_date", "units", history_expr)
        .selectExpr("*", f"{median_of_sorted('history')} AS median_units")
        .filter(
            f"size(history) >= {min_weeks} AND abs(units - median_units) > {threshold}"
        )
        .selectExpr(
            "* EXCEPT (history)", f"{evaluate_once(deviations_expr)} AS distances"
        )
        .selectExpr(
            "* EXCEPT (distances)",
            f"greatest({median_of_sorted('distances')}, 1) AS spread",
        )
        .selectExpr("*", "(units - median_units) / spread AS score")
        .filter(f"abs(score) > {threshold}")
    )


def compare_countries(weekly_sales: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Compare lifetime units, sessions and conversion between the US and Canada for each seller and product."""
    measures = {}
    for country in ("us", "ca"):
        country_filter = f"FILTER (WHERE country = '{country.upper()}')"
        units = f"sum(units) {country_filter}"
        sessions = f"sum(sessions) {country_filter}"
        measures[f"{country}_units"] = units
        measures[f"{country}_sessions"] = sessions
        measures[f"{country}_conversion_pct"] = safe_divide(f"100D * {units}", sessions)
    us_ca_marketplaces = marketplaces.filter("country IN ('US', 'CA')").select(
        "marketplace", "seller_id", "country"
    )
    totals_with_country = skew_join(
        compute_product_totals(weekly_sales),
        us_ca_marketplaces,
        ["marketplace"],
        ["child_asin"],
    )
    return totals_with_country.groupBy("seller_id", "child_asin").agg(
        *aliased_columns(**measures)
    )


def approx_active_asins(staged_sales: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct ASINs sold per marketplace and month, per month, and overall.

    A single scan builds a theta sketch per marketplace and month, and the higher rollup levels merge those sketches.
    A sketch is exact up to 2^`sketch_bits` ASINs, with about 0.8% error beyond that at the default size. Duplicates
    and row order do not affect it.
    """
    sketches = (
        staged_sales.filter("child_asin IS NOT NULL AND units_ordered > 0")
        .selectExpr(SALES_MONTH, "marketplace", "xxhash64(child_asin) AS asin_hash")
        .groupBy("sales_month", "marketplace")
        .agg(*aliased_columns(sketch=f"theta_sketch_agg(asin_hash, {sketch_bits})"))
    )
    estimate_expr = f"theta_sketch_estimate(theta_union_agg(sketch, {sketch_bits}))"
    rollup_levels_expr = "stack(3, sales_month, marketplace, sales_month, NULL, NULL, NULL) AS (sales_month, marketplace)"
    grand_total_row = staged_sales.sparkSession.sql("VALUES (NULL, NULL, NULL)")
    return (
        sketches.selectExpr(rollup_levels_expr, "sketch")
        .union(grand_total_row)
        .groupBy("sales_month", "marketplace")
        .agg(*aliased_columns(active_asins=estimate_expr))
    )


def approx_conversion_quantiles(
    weekly_sales: DataFrame, products: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 of weekly conversion per product type and month, with rank error 1/`accuracy`."""
    weeks_with_sessions = weekly_sales.filter(
        "sessions > 0 AND unit_session_percentage IS NOT NULL"
    ).selectExpr("*", SALES_MONTH)
    quantiles_expr = (
        f"percentile_approx(unit_session_percentage, array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        with_product(weeks_with_sessions, products, ["product_type"])
        .groupBy("product_type", "sales_month")
        .agg(*aliased_columns(n="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def compute_gross_margins(
    weekly_sales: DataFrame,
    products: DataFrame,
    supply_terms: DataFrame,
    marketplaces: DataFrame,
) -> DataFrame:
    """Compute the `cost` of units sold and the `margin` per product and week, using the unit cost as of the week start.

    The SKU comes from the product dimension. The margin is null if revenue is not in the marketplace's local currency.
    """
    skus = products_by_asin(products, ["sku"]).filter("sku IS NOT NULL")
    sku_quotes = look_up(skus, quote_histories(supply_terms, "unit_cost"), SKU_KEY)
    currency_cases = " ".join(
        f"WHEN '{country}' THEN '{code}'"
        for country, code in CURRENCY_BY_COUNTRY.items()
    )
    currencies = marketplaces.selectExpr(
        "marketplace", f"CASE country {currency_cases} END AS own_currency"
    )
    sku_quotes = skew_join(
        sku_quotes, currencies, ["marketplace"], ["child_asin"], "left"
    )
    return (
        weekly_sales.drop("sku")
        .join(sku_quotes, list(SOLD_PRODUCT_KEY), "left")
        .selectExpr(
            *SOLD_PRODUCT_KEY,
            "start_date",
            "sku",
            "units",
            "revenue",
            "ordered_product_sales_currency AS currency",
            f"{quote_as_of('start_date')}.unit_cost AS unit_cost",
            f"{cast_money('units * unit_cost')} AS cost",
            f"{cast_money('IF(currency = own_currency, revenue - cost, NULL)')} AS margin",
        )
    )
