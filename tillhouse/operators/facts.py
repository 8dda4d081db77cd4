"""Transform staged data into sales and inventory fact rows."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.operators.identity import (
    PRODUCT_COLUMNS,
    join_product_columns,
    with_product,
)
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import first_per_key, last_per_key, rows_to_insert
from tillhouse.schemas import (
    SALES_METRICS,
    SALES_WEEK_KEY,
    SKU_KEY,
    SNAPSHOT_KEY,
    SOLD_PRODUCT_KEY,
)

# When a week was staged more than once, deduplication keeps the first row in this order.
STAGING_ORDER = ("loaded_at", "report_id", "id")
SHORT_NAMES = {"units_ordered": "units", "ordered_product_sales_amount": "revenue"}


def first_staged(staged_sales: DataFrame) -> DataFrame:
    """Keep the first staged row per week, marketplace and ASIN. Null ASINs are deduplicated as one value."""
    return first_per_key(staged_sales, SALES_WEEK_KEY, STAGING_ORDER)


def weekly_sales(staged_sales: DataFrame) -> DataFrame:
    """Return one row per product and week, with `units` and `revenue`, as the input to all sales analytics.

    The number of weeks bounds each product's row count, so downstream per-product windows and arrays stay small.
    """
    return first_staged(
        staged_sales.filter("child_asin IS NOT NULL")
    ).withColumnsRenamed(SHORT_NAMES)


def find_unloaded_sales(staged_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Return all staged rows whose week and product are not in the fact table. The struct join key is null-safe."""
    join_key_sql = f"struct({comma_separated(SALES_WEEK_KEY)}) AS week_key"
    loaded_keys = fact.select(*SALES_WEEK_KEY).distinct().selectExpr(join_key_sql)
    # Fact keys compress so well that Spark would underestimate their size and broadcast far too many of them.
    staged = staged_sales.selectExpr("*", join_key_sql).hint("merge")
    return look_up(staged, loaded_keys, ["week_key"], "left_anti").drop("week_key")


def new_sales_facts(
    staged_sales: DataFrame,
    fact: DataFrame,
    by_asin: DataFrame,
    run_at: datetime,
    small: bool = False,
) -> DataFrame:
    """Build a fact row for each staged week and product not yet loaded. `by_asin` comes from `products_by_asin`."""
    new_rows = rows_to_insert(fact, staged_sales, SALES_WEEK_KEY, STAGING_ORDER)
    enriched = join_product_columns(new_rows, by_asin, small)
    return enriched.selectExpr(
        "* EXCEPT (loaded_at)", f"{literal(run_at)} AS loaded_at"
    )


def repair_sales_facts(
    without_sku: DataFrame, by_asin: DataFrame, small: bool = False
) -> DataFrame:
    """Backfill all product columns of SKU-less fact rows whose product now has a SKU, and flag them `repaired`."""
    lookup = by_asin.filter("sku IS NOT NULL").selectExpr(
        *SOLD_PRODUCT_KEY, f"struct({comma_separated(PRODUCT_COLUMNS)}) product"
    )
    return look_up(without_sku, lookup, SOLD_PRODUCT_KEY, small=small).selectExpr(
        f"* EXCEPT (product, {comma_separated(PRODUCT_COLUMNS)})",
        *(
            f"IF(product IS NULL, {name}, product.{name}) AS {name}"
            for name in PRODUCT_COLUMNS
        ),
        "product IS NOT NULL AS repaired",
    )


def sales_corrections(
    fact: DataFrame, staged_sales: DataFrame, products: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a fact row from the latest staged version of each product and week that is incorrect in the fact table.

    `correction` is 'doubled' if the fact table has duplicate rows, or 'restated' if its one row has different metrics.
    """
    metrics = f"struct({comma_separated(SALES_METRICS)})"
    existing = fact.groupBy(*SALES_WEEK_KEY).agg(
        *aliased_columns(held_rows="count(*)", held_figures=f"any_value({metrics})")
    )
    latest = last_per_key(
        staged_sales.filter("child_asin IS NOT NULL"), SALES_WEEK_KEY, STAGING_ORDER
    )
    mismatched = latest.join(existing.hint("merge"), list(SALES_WEEK_KEY)).filter(
        f"held_rows > 1 OR held_figures != {metrics}"
    )
    return with_product(mismatched, products).selectExpr(
        "* EXCEPT (loaded_at, held_rows, held_figures)",
        f"{literal(run_at)} AS loaded_at",
        "IF(held_rows > 1, 'doubled', 'restated') AS correction",
    )


def with_product_id_by_sku(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each row's `product_id` by SKU. An ASIN alone never matches.

    If several products share the SKU, prefer the one with the row's ASIN, then the one with the smallest ASIN. Both
    lookups have unique keys, so the joins cannot fan out, however many products share a SKU.
    """
    with_sku = products.filter("sku IS NOT NULL")
    by_sku_and_asin = with_sku.groupBy(*SKU_KEY, "asin").agg(
        *aliased_columns(exact_id="min(product_id)")
    )
    by_sku = with_sku.groupBy(*SKU_KEY).agg(
        *aliased_columns(usual_id="min(struct(asin, product_id)).product_id")
    )
    return look_up(
        look_up(inventory, by_sku, SKU_KEY), by_sku_and_asin, (*SKU_KEY, "asin")
    ).selectExpr(
        "* EXCEPT (exact_id, usual_id)", "coalesce(exact_id, usual_id) AS product_id"
    )


def inventory_facts(
    staged_inventory: DataFrame, products: DataFrame, run_at: datetime
) -> DataFrame:
    """Build one fact row per staged day and SKU, partitioned by the fact table's merge key."""
    resolved = first_per_key(
        with_product_id_by_sku(staged_inventory, products),
        SNAPSHOT_KEY,
        ["loaded_at", "id"],
    )
    return resolved.selectExpr(
        "* EXCEPT (id, loaded_at)",
        f"{hashed_id(*SNAPSHOT_KEY)} AS id",
        f"{literal(run_at)} AS loaded_at",
    )
