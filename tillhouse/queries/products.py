"""Catalog and listings loads, the product dimension, the identity map, and related reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import LISTINGS
from tillhouse.functions import numbers
from tillhouse.functions.sql import as_utc, literal, aliased_columns
from tillhouse.operators import identity
from tillhouse.operators.merges import upsert
from tillhouse.plans import catalog, listings
from tillhouse.queries.common import (
    AVAILABLE_EXPR,
    RUN_AT,
    RUN_TIME_SQL,
    WEEKLY_CTE,
    catalog_items,
    create_scratch_warehouse,
    to_utc_sql,
    weekly,
)
from tillhouse.reports import products as reports
from tillhouse.schemas import (
    PRODUCT_ATTRIBUTE_COLUMNS,
    CATALOG_RESPONSES,
    DIM_PRODUCT,
    IDENTITY_MAP,
    MARKETPLACES,
    PRODUCT_KEY,
    REPORT_FILES,
    STG_INVENTORY,
    STG_LISTINGS,
    STG_SALES,
)
from tillhouse.scratch import materialize
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.listings_reports import parse_listings_files

EXISTING_PRODUCT_ID = "IF(is_new, NULL, product_id) AS kept_product_id"


def refresh_catalog(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the catalog refresh and return the identity map; `kept_product_id` is null for newly assigned IDs."""
    warehouse, inputs = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, IDENTITY_MAP
    )
    result = catalog.refresh_catalog(
        warehouse, inputs[CATALOG_RESPONSES], inputs[MARKETPLACES], run_at
    )
    new_products_df = result.products.filter("is_new").selectExpr(
        "marketplace", "asin AS child_asin", "is_new"
    )
    return result.identity_map.join(
        new_products_df, list(IDENTITY_MAP.key), "left"
    ).selectExpr(
        "child_asin",
        "marketplace",
        "parent_asin",
        "product_id",
        EXISTING_PRODUCT_ID,
        "product_id IS NOT NULL AS resolved",
        "sku",
        "title",
        "brand",
    )


def failed_catalog_items(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the catalog refresh and return sold ASINs that were never fetched or whose latest fetch failed."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES, DIM_PRODUCT)
    warehouse.create(IDENTITY_MAP)
    return catalog.refresh_catalog(
        warehouse, inputs[CATALOG_RESPONSES], inputs[MARKETPLACES], run_at
    ).failures


def upsert_catalog_items(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert catalog items in two batches, split at the start of the UTC run date, and return the staging table."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    items_df = materialize(catalog_items(inputs), "catalog-items")
    midnight = literal(
        as_utc(run_at).replace(hour=0, minute=0, second=0, microsecond=0)
    )
    catalog.stage_catalog(warehouse, items_df.filter(f"fetched_at < {midnight}"))
    staging_df = catalog.stage_catalog(
        warehouse, items_df.filter(f"fetched_at >= {midnight}")
    )
    return staging_df.selectExpr("asin", "* EXCEPT (asin, response_id)")


def build_dim_product(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Merge all catalog items, including those without sales, into the product dimension and return it."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, DIM_PRODUCT)
    catalog.stage_catalog(
        warehouse, materialize(catalog_items(inputs), "catalog-items")
    )
    return catalog.build_dim_product(warehouse, run_at).selectExpr(
        "asin",
        "marketplace",
        "product_id",
        EXISTING_PRODUCT_ID,
        "is_new",
        "sku",
        *PRODUCT_ATTRIBUTE_COLUMNS,
        "updated_at",
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return a surrogate key for every product in the dimension or staged sales, preserving existing keys."""
    inputs = Inputs(spark, folder)
    active_products_df = identity.active_products(inputs[STG_SALES]).selectExpr(
        "marketplace", "child_asin AS asin"
    )
    products_df = upsert(
        inputs[DIM_PRODUCT].select(*PRODUCT_KEY, "product_id"),
        active_products_df,
        PRODUCT_KEY,
    )
    return identity.assign_product_ids(products_df).selectExpr(
        *PRODUCT_KEY, "product_id", "is_new"
    )


ONE_ROW_PER_ASIN_SQL = """
SELECT marketplace, child_asin, min(parent_asin) AS parent_asin
FROM (SELECT * FROM stg_sales QUALIFY start_date = max(start_date) OVER (PARTITION BY marketplace, child_asin))
WHERE child_asin IS NOT NULL GROUP BY ALL
"""


def one_row_per_asin(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per marketplace and sold ASIN, with the parent ASIN from its latest sales week."""
    return identity.latest_parents(Inputs(spark, folder)[STG_SALES]).drop("start_date")


RESOLVE_IDENTITY_SQL = f"""
SELECT sold.*, product_id, sku, title, brand
FROM ({ONE_ROW_PER_ASIN_SQL}) sold LEFT JOIN dim_product p ON p.marketplace = sold.marketplace AND p.asin = child_asin
"""


def resolve_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Left join sold ASINs to the product dimension; unmatched ASINs have null product columns."""
    inputs = Inputs(spark, folder)
    return identity.resolve_identity(
        identity.latest_parents(inputs[STG_SALES]), inputs[DIM_PRODUCT]
    )


BUILD_IDENTITY_MAP_SQL = f"""
WITH resolved AS ({RESOLVE_IDENTITY_SQL})
SELECT child_asin, marketplace, parent_asin, product_id, sku, title, brand, {RUN_TIME_SQL} AS updated_at FROM resolved
UNION ALL BY NAME
SELECT * REPLACE ({to_utc_sql("updated_at")} AS updated_at)
FROM identity_map ANTI JOIN resolved USING (marketplace, child_asin)
"""


def build_identity_map(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert every sold ASIN into the identity map and return the full table."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, IDENTITY_MAP
    )
    return catalog.build_identity_map(warehouse, run_at)


def active_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ASIN in staged sales and whether a valid catalog document has been fetched for it."""
    inputs = Inputs(spark, folder)
    return reports.get_fetch_states(
        identity.active_products(inputs[STG_SALES]), catalog_items(inputs)
    )


def refresh_listings(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the listings refresh and return SKU coverage and changes per marketplace."""
    warehouse, inputs = create_scratch_warehouse(
        spark, folder, STG_LISTINGS, DIM_PRODUCT, IDENTITY_MAP
    )
    return listings.refresh_listings(
        warehouse, inputs[REPORT_FILES], inputs[MARKETPLACES], run_at
    ).coverage


def upsert_listings(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert all landed listings into the staging table and return the full table."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_LISTINGS)
    listings.stage_listings(warehouse, inputs.reports(LISTINGS), run_at)
    return warehouse[STG_LISTINGS].read().selectExpr("sku", "* EXCEPT (id, sku)")


_SKU_UPDATE = f"""coalesce(new_sku, old.sku) AS sku,
    if(coalesce(new_sku, old.sku) IS DISTINCT FROM old.sku, {RUN_TIME_SQL}, {to_utc_sql("old.updated_at")}) AS updated_at,
    coalesce(new_sku, old.sku) IS DISTINCT FROM old.sku AS changed"""

BACKFILL_DIM_SKU_SQL = f"""
SELECT product_id, asin, marketplace, {_SKU_UPDATE}
FROM dim_product old
LEFT JOIN (SELECT marketplace, asin, min(sku) AS new_sku FROM stg_listings GROUP BY ALL) USING (marketplace, asin)
"""


def backfill_dim_sku(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill product SKUs from staged listings and return the dimension with changed rows flagged."""
    warehouse, _ = create_scratch_warehouse(spark, folder, DIM_PRODUCT, STG_LISTINGS)
    products_df = listings.backfill_dim_sku(warehouse, run_at).flagged
    return products_df.selectExpr(
        "product_id", "asin", "marketplace", "sku", "updated_at", "changed"
    )


BACKFILL_IDENTITY_SKU_SQL = f"""
SELECT child_asin, marketplace, product_id, {_SKU_UPDATE}
FROM identity_map old LEFT JOIN (SELECT product_id, sku AS new_sku FROM dim_product) USING (product_id)
"""


def backfill_identity_sku(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill identity map SKUs from the product dimension and return the map with changed rows flagged."""
    warehouse, _ = create_scratch_warehouse(spark, folder, DIM_PRODUCT, IDENTITY_MAP)
    identity_map_df = listings.backfill_identity_sku(warehouse, run_at).flagged
    return identity_map_df.selectExpr(
        "child_asin", "marketplace", "product_id", "sku", "updated_at", "changed"
    )


IDENTITY_RESOLUTION_SUMMARY_SQL = """
SELECT marketplace, count(*) AS total_asins, count(product_id) AS resolved, total_asins - resolved AS unresolved
FROM identity_map GROUP BY marketplace
"""


def identity_resolution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count resolved and unresolved ASINs in the identity map per marketplace."""
    return reports.summarize_identity_resolution(Inputs(spark, folder)[IDENTITY_MAP])


def _non_null_pct_sql(column: str) -> str:
    return (
        f"((2000 * count({column}) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4,1)"
    )


SKU_COVERAGE_SQL = f"""
SELECT marketplace, count(*) AS total_products, count(sku) AS with_sku, total_products - with_sku AS without_sku,
       {_non_null_pct_sql("sku")} AS coverage_pct
FROM dim_product GROUP BY marketplace
"""


def sku_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of products with a SKU per marketplace."""
    return reports.compute_sku_coverage(Inputs(spark, folder)[DIM_PRODUCT])


COVERAGE_PCT_SQL = f"""
SELECT marketplace, {", ".join(f"{_non_null_pct_sql(name)} AS {name}_pct" for name in ("sku", *PRODUCT_ATTRIBUTE_COLUMNS))}
FROM dim_product GROUP BY marketplace
"""


def coverage_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-null percentage of the SKU and each product attribute per marketplace."""
    coverage_exprs = {
        f"{name}_pct": numbers.coverage_pct(f"count({name})", "count(*)")
        for name in ("sku", *PRODUCT_ATTRIBUTE_COLUMNS)
    }
    return (
        Inputs(spark, folder)[DIM_PRODUCT]
        .groupBy("marketplace")
        .agg(*aliased_columns(**coverage_exprs))
    )


SKU_CONFLICTS_SQL = """
SELECT 'asin_with_many_skus' AS conflict_kind, marketplace, asin AS identifier, count(*) AS member_count,
       list(sku ORDER BY sku) AS members
FROM stg_listings WHERE asin IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'sku_on_many_products', marketplace, sku, count(*), list(asin ORDER BY asin)
FROM dim_product WHERE sku IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def sku_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ASINs listed under multiple SKUs and SKUs assigned to multiple products."""
    inputs = Inputs(spark, folder)
    return reports.find_sku_conflicts(inputs[STG_LISTINGS], inputs[DIM_PRODUCT])


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare landed listings with staging and return SKUs that were added, remapped, removed or changed status."""
    inputs = Inputs(spark, folder)
    return reports.listing_changes(
        parse_listings_files(inputs.reports(LISTINGS)).rows, inputs[STG_LISTINGS]
    )


def product_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each product's title, brand, type and parent with its validity interval."""
    return reports.product_attribute_history(catalog_items(Inputs(spark, folder)))


def product_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of ASINs connected by remapped or shared SKUs."""
    inputs = Inputs(spark, folder)
    return reports.product_identity_clusters(
        inputs[STG_LISTINGS], inputs[STG_INVENTORY], inputs[DIM_PRODUCT]
    )


def variation_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each product's root ASIN by following catalog parent links, flagging cycles."""
    return reports.variation_roots(catalog_items(Inputs(spark, folder)))


def match_unlinked_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best product match for each listing without an ASIN, comparing listing name to product title."""
    inputs = Inputs(spark, folder)
    return reports.match_unlinked_listings(inputs[STG_LISTINGS], inputs[DIM_PRODUCT])


PRODUCT_OVERVIEW_SQL = f"""
WITH {WEEKLY_CTE}, sold AS (
    SELECT marketplace, child_asin AS asin, sum(units) AS units, sum(revenue) AS revenue, sum(sessions) AS sessions,
           max(start_date) FILTER (units > 0) AS last_sold_week
    FROM weekly GROUP BY ALL
), dated AS (
    SELECT * FROM dim_product
    LEFT JOIN (SELECT marketplace, max(snapshot_date) AS stock_date FROM stg_inventory GROUP BY ALL) USING (marketplace)
)
SELECT product_id, marketplace, asin, title, coalesce(units, 0)::BIGINT AS units,
       coalesce(revenue, 0)::DECIMAL(24,2) AS revenue, coalesce(sessions, 0)::BIGINT AS sessions, last_sold_week,
       (SELECT count(*) FROM stg_listings l WHERE l.marketplace = p.marketplace AND l.asin = p.asin) AS listings,
       stock_date,
       (SELECT sum({AVAILABLE_EXPR})::BIGINT FROM stg_inventory s
        WHERE s.marketplace = p.marketplace AND s.asin = p.asin AND s.snapshot_date = p.stock_date
       ) AS available_quantity
FROM dated p LEFT JOIN sold USING (marketplace, asin)
"""


def product_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one dashboard row per product with its listing count, lifetime sales and current inventory."""
    inputs = Inputs(spark, folder)
    return reports.build_product_overview(
        inputs[DIM_PRODUCT], weekly(inputs), inputs[STG_LISTINGS], inputs[STG_INVENTORY]
    )
