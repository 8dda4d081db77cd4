"""Sales summaries and analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import FIRST_STAGED_CTE, WEEKLY_CTE, weekly
from tillhouse.reports import reconciliation
from tillhouse.reports import sales as reports
from tillhouse.schemas import (
    DIM_PRODUCT,
    FCT_SALES,
    MARKETPLACES,
    STG_SALES,
    SUPPLY_TERMS,
)
from tillhouse.sources.inputs import Inputs

SALES_SUMMARY_SQL = """
SELECT marketplace, min(start_date) AS earliest_week, max(start_date) AS latest_week, count(*) AS total_rows,
       sum(units_ordered)::BIGINT AS total_units, sum(ordered_product_sales_amount)::DECIMAL(24,2) AS total_revenue
FROM fct_sales GROUP BY ALL
"""


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals and the date range per marketplace from the sales fact table."""
    return reports.summarize_sales(Inputs(spark, folder)[FCT_SALES])


_SAME_PRODUCT_CONDITION = (
    "earlier.marketplace = w.marketplace AND earlier.child_asin = w.child_asin"
)

WEEKLY_SALES_TREND_SQL = f"""
WITH {WEEKLY_CTE}
SELECT w.marketplace, w.child_asin, w.start_date, w.units,
       max(earlier.units) FILTER (w.start_date - earlier.start_date = 7) AS prior_week_units,
       max(earlier.units) FILTER (w.start_date - earlier.start_date = 364) AS prior_year_units,
       CASE WHEN prior_week_units > 0 THEN (w.units::BIGINT - prior_week_units) / prior_week_units END AS week_growth,
       avg(earlier.units) FILTER (w.start_date - earlier.start_date <= 21) AS avg_units_4w
FROM weekly w JOIN weekly earlier ON {_SAME_PRODUCT_CONDITION} AND earlier.start_date <= w.start_date
GROUP BY 1, 2, 3, 4
"""


def weekly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's weekly units with the prior week, the prior year and a four-week moving average."""
    return reports.compute_weekly_sales_trend(weekly(Inputs(spark, folder)))


FAMILY_PERFORMANCE_SQL = f"""
WITH {WEEKLY_CTE}
SELECT marketplace, coalesce(parent_asin, child_asin) AS family_asin, start_date, count(*) AS variations,
       sum(coalesce(w.units, 0))::BIGINT AS units, sum(coalesce(w.revenue, 0))::DECIMAL(24,2) AS revenue,
       sum(coalesce(w.sessions, 0))::BIGINT AS sessions,
       CASE WHEN sum(w.sessions) > 0 THEN 100 * sum(coalesce(w.units, 0)) / sum(w.sessions) END AS conversion_pct,
       sum(buy_box_percentage::DOUBLE * page_views) FILTER (page_views > 0)
           / sum(page_views) FILTER (page_views > 0 AND buy_box_percentage IS NOT NULL) AS buy_box_pct,
       first(child_asin ORDER BY coalesce(w.units, 0) DESC, child_asin) AS top_child_asin
FROM weekly w GROUP BY 1, 2, 3
"""


def family_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly sales, conversion rate and buy box share per variation family."""
    return reports.compute_family_performance(weekly(Inputs(spark, folder)))


BRAND_ROLLUP_SQL = f"""
WITH {WEEKLY_CTE}
SELECT ordered_product_sales_currency AS currency, date_trunc('month', start_date)::DATE AS sales_month,
       (2 - grouping(brand) - grouping(product_type))::INT AS depth, brand, product_type,
       count(DISTINCT (w.marketplace, child_asin)) AS products, sum(coalesce(units, 0))::BIGINT AS units,
       sum(coalesce(revenue, 0))::DECIMAL(24,2) AS revenue
FROM weekly w LEFT JOIN dim_product p ON p.marketplace = w.marketplace AND p.asin = child_asin
GROUP BY currency, sales_month, ROLLUP (brand, product_type)
"""


def brand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly sales per currency by brand and product type, with subtotals."""
    inputs = Inputs(spark, folder)
    return reports.build_brand_rollup(weekly(inputs), inputs[DIM_PRODUCT])


TOP_PRODUCTS_SQL = f"""
WITH {WEEKLY_CTE}
SELECT w.marketplace, start_date, (row_number() OVER (week ORDER BY revenue DESC, child_asin))::INT AS sales_rank,
       child_asin, title, brand, revenue, revenue::DOUBLE / (sum(revenue) OVER week)::DOUBLE AS revenue_share
FROM weekly w LEFT JOIN dim_product p ON p.marketplace = w.marketplace AND p.asin = child_asin
WHERE revenue > 0 WINDOW week AS (PARTITION BY w.marketplace, start_date) QUALIFY sales_rank <= 10
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products by revenue per marketplace and week."""
    inputs = Inputs(spark, folder)
    return reports.get_top_products(weekly(inputs), inputs[DIM_PRODUCT])


ABC_CLASSIFICATION_SQL = f"""
WITH {WEEKLY_CTE}, ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(revenue) OVER best AS earned,
           sum(revenue) OVER (PARTITION BY marketplace) AS total
    FROM (SELECT marketplace, child_asin, sum(revenue)::DECIMAL(24,2) AS revenue FROM weekly GROUP BY ALL)
    WHERE revenue > 0 WINDOW best AS (PARTITION BY marketplace ORDER BY revenue DESC, child_asin)
)
SELECT marketplace, child_asin, revenue, sales_rank, earned::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN earned - revenue < 0.8 * total THEN 'A' WHEN earned - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
"""


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each marketplace's products as A, B or C by cumulative revenue share."""
    return reports.compute_abc_classification(weekly(Inputs(spark, folder)))


BUY_BOX_LOSSES_SQL = f"""
WITH {WEEKLY_CTE}
SELECT w.marketplace, w.child_asin, w.start_date, earlier.buy_box_percentage AS prior_buy_box_percentage,
       w.buy_box_percentage, earlier.units AS prior_units, w.units
FROM weekly w JOIN weekly earlier ON {_SAME_PRODUCT_CONDITION} AND earlier.start_date = w.start_date - 7
WHERE w.page_views > 0 AND earlier.page_views > 0 AND earlier.buy_box_percentage - w.buy_box_percentage >= 20
"""


def buy_box_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find week-over-week buy box share drops of at least 20 percentage points, with units for both weeks."""
    return reports.find_buy_box_losses(weekly(Inputs(spark, folder)))


SALES_ANOMALIES_SQL = f"""
WITH {WEEKLY_CTE}
SELECT w.marketplace, w.child_asin, w.start_date, w.units, median(earlier.units::DOUBLE) AS median_units,
       greatest(mad(earlier.units::DOUBLE), 1) AS spread, (w.units - median_units) / spread AS score
FROM weekly w JOIN weekly earlier ON {_SAME_PRODUCT_CONDITION} AND w.start_date - earlier.start_date BETWEEN 1 AND 91
GROUP BY 1, 2, 3, 4 HAVING count(earlier.units) >= 8 AND abs(score) > 5
"""


def sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers in each product's weekly units relative to its trailing median."""
    return reports.detect_sales_anomalies(weekly(Inputs(spark, folder)))


def _country_columns_sql(country: str) -> str:
    country_filter = f"FILTER (country = '{country.upper()}')"
    return f"""(sum(coalesce(units, 0)) {country_filter})::BIGINT AS {country}_units,
        (sum(coalesce(sessions, 0)) {country_filter})::BIGINT AS {country}_sessions,
        if({country}_sessions > 0, 100 * {country}_units / {country}_sessions, NULL) AS {country}_conversion_pct"""


COMPARE_COUNTRIES_SQL = f"""
WITH {WEEKLY_CTE}
SELECT seller_id, child_asin, {_country_columns_sql("us")}, {_country_columns_sql("ca")}
FROM weekly JOIN marketplaces USING (marketplace) WHERE country IN ('US', 'CA') GROUP BY 1, 2
"""


def compare_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return US and Canadian sales metrics per seller and product, pivoted by country."""
    inputs = Inputs(spark, folder)
    return reports.compare_countries(weekly(inputs), inputs[MARKETPLACES])


def approx_active_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of sold ASINs per marketplace and month, per month, and overall."""
    return reports.approx_active_asins(Inputs(spark, folder)[STG_SALES])


def approx_conversion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the weekly conversion rate per product type and month."""
    inputs = Inputs(spark, folder)
    return reports.approx_conversion_quantiles(weekly(inputs), inputs[DIM_PRODUCT])


SALES_RESTATEMENTS_SQL = """
SELECT marketplace, start_date, child_asin, len(v) AS versions, v[1].report AS first_report_id,
       v[-1].report AS last_report_id, v[1].units AS first_units, v[-1].units AS last_units,
       v[1].amount AS first_amount, v[-1].amount AS last_amount, v[1].sessions AS first_sessions,
       v[-1].sessions AS last_sessions
FROM (
    SELECT marketplace, start_date, child_asin,
           list({report: report_id, units: units_ordered, amount: ordered_product_sales_amount, sessions: sessions}
                ORDER BY loaded_at, report_id, id) AS v
    FROM stg_sales WHERE child_asin IS NOT NULL GROUP BY ALL
)
WHERE first_units IS DISTINCT FROM last_units OR first_amount IS DISTINCT FROM last_amount
   OR first_sessions IS DISTINCT FROM last_sessions
"""


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find product weeks whose metrics were restated by a later report."""
    return reconciliation.find_sales_restatements(Inputs(spark, folder)[STG_SALES])


RECONCILE_SALES_FACT_SQL = f"""
WITH {FIRST_STAGED_CTE}, staged AS (
    SELECT marketplace, start_date, count(*) AS n, sum(ordered_product_sales_amount) AS revenue
    FROM first_staged GROUP BY ALL
), fact AS (
    SELECT marketplace, start_date, count(*) AS n, sum(ordered_product_sales_amount) AS revenue,
           count(*) - count(DISTINCT [child_asin]) AS surplus
    FROM fct_sales GROUP BY ALL
)
SELECT marketplace, start_date, coalesce(staged.n, 0) AS staged_rows,
       coalesce(staged.revenue, 0)::DECIMAL(24,2) AS staged_revenue, coalesce(fact.n, 0) AS fact_rows,
       coalesce(fact.revenue, 0)::DECIMAL(24,2) AS fact_revenue, coalesce(surplus, 0) AS surplus_rows,
       CASE WHEN fact.n IS NULL THEN 'not_loaded' WHEN staged.n IS NULL THEN 'not_staged'
            WHEN surplus > 0 THEN 'repeated'
            WHEN (staged_rows, staged_revenue) = (fact_rows, fact_revenue) THEN 'equal' ELSE 'differs' END AS verdict
FROM staged FULL JOIN fact USING (marketplace, start_date)
"""


def reconcile_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the sales fact table with staging by week to detect double-counted revenue and unloaded weeks."""
    inputs = Inputs(spark, folder)
    return reconciliation.reconcile_sales_fact(inputs[STG_SALES], inputs[FCT_SALES])


WEEKLY_GROSS_MARGIN_SQL = f"""
WITH {WEEKLY_CTE}, sold AS (
    SELECT marketplace, child_asin, start_date, p.sku, units, revenue, ordered_product_sales_currency AS currency
    FROM weekly LEFT JOIN (
        SELECT marketplace, asin AS child_asin, first(sku ORDER BY product_id) AS sku FROM dim_product GROUP BY ALL
    ) p USING (marketplace, child_asin)
)
SELECT s.*, unit_cost, (units::BIGINT * unit_cost)::DECIMAL(24,2) AS cost,
       if(currency = CASE country WHEN 'US' THEN 'USD' WHEN 'CA' THEN 'CAD' END, revenue - cost, NULL)::DECIMAL(24,2)
           AS margin
FROM sold s LEFT JOIN marketplaces m ON m.marketplace = s.marketplace
LEFT JOIN supply_terms t ON t.marketplace = s.marketplace AND t.sku = s.sku AND valid_from <= start_date
QUALIFY row_number() OVER (PARTITION BY s.marketplace, child_asin, start_date ORDER BY valid_from DESC, t.id DESC) = 1
"""


def weekly_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly gross margin per product, using the unit cost effective at the start of each week."""
    inputs = Inputs(spark, folder)
    return reports.compute_gross_margins(
        weekly(inputs), inputs[DIM_PRODUCT], inputs[SUPPLY_TERMS], inputs[MARKETPLACES]
    )
