"""Product identity: surrogate keys for the dimension, the identity map of sold ASINs, and SKU propagation to both."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.joins import look_up
from tillhouse.operators.merges import first_per_key
from tillhouse.schemas import PRODUCT_KEY, SOLD_PRODUCT_KEY

# Product dimension columns that are denormalized onto sales rows.
PRODUCT_COLUMNS = ("product_id", "sku", "title", "brand")
MAX_ID_ATTEMPTS = 3


class DuplicateProductIdError(ValueError):
    """Raised when multiple products would share a `product_id`."""


def assign_product_ids(
    products: DataFrame, other_products: DataFrame | None = None
) -> DataFrame:
    """Assign an id to each `is_new` product and check that ids are unique, including against `other_products`.

    An id is a hash of the natural key, so it needs no sequence, is independent of ordering and partitioning, and is
    stable across warehouse rebuilds. On a collision, new products are rehashed with a different seed.
    """

    def assign_hashed_ids(df: DataFrame, condition: str, attempt: int) -> DataFrame:
        new_id = hashed_id(*PRODUCT_KEY, str(attempt))
        return df.selectExpr(
            "* EXCEPT (product_id)",
            f"IF({condition}, {new_id}, product_id) AS product_id",
        )

    products = assign_hashed_ids(products, "is_new", 0)
    for attempt in range(1, MAX_ID_ATTEMPTS + 1):
        ids = products.select("product_id")
        if other_products is not None:
            ids = ids.union(
                other_products.select("product_id").join(ids, "product_id", "left_semi")
            )
        collisions = (
            ids.groupBy("product_id")
            .agg(*aliased_columns(owners="count(*)"))
            .filter("owners > 1")
        )
        collision = collisions.first()
        if collision is None:
            return products
        flagged = products.join(collisions, "product_id", "left")
        products = assign_hashed_ids(flagged, "is_new AND owners > 1", attempt).drop(
            "owners"
        )
    raise DuplicateProductIdError(
        f"{collision.owners} products share the id {collision.product_id}."
    )


def active_products(staged_sales: DataFrame) -> DataFrame:
    """Return every distinct `(marketplace, child_asin)` ever reported, with or without sales."""
    return (
        staged_sales.filter("child_asin IS NOT NULL")
        .select(*SOLD_PRODUCT_KEY)
        .distinct()
    )


def products_by_asin(
    products: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Return the dimension keyed by `(marketplace, child_asin)`, keeping the smallest id for duplicate ASINs."""
    return first_per_key(products, PRODUCT_KEY, ["product_id"]).selectExpr(
        "marketplace", "asin child_asin", *columns
    )


def with_product(
    sales: DataFrame, products: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Left join product columns onto sales, replacing columns of the same name, such as a report's own SKU."""
    return join_product_columns(sales, products_by_asin(products, columns))


def join_product_columns(
    sales: DataFrame, by_asin: DataFrame, small: bool = False
) -> DataFrame:
    """Like `with_product`, but take a precomputed `products_by_asin` result and broadcast it if `small`."""
    return look_up(
        sales.drop(*by_asin.drop(*SOLD_PRODUCT_KEY).columns),
        by_asin,
        SOLD_PRODUCT_KEY,
        small=small,
    )


def latest_parents(staged_sales: DataFrame) -> DataFrame:
    """Return each sold ASIN's latest `start_date` and its parent in that week. Ties go to the smallest parent.

    For incremental updates, the result can replace its source rows and be combined with new ones.
    """
    sales = staged_sales.filter("child_asin IS NOT NULL")
    parents = sales.groupBy(*SOLD_PRODUCT_KEY, "parent_asin").agg(
        *aliased_columns(start_date="max(start_date)")
    )
    return first_per_key(
        parents, SOLD_PRODUCT_KEY, ["start_date DESC", "parent_asin NULLS LAST"]
    )


def resolve_identity(sold_asins: DataFrame, products: DataFrame) -> DataFrame:
    """Join the ASINs from `latest_parents` to their products. Unmatched ASINs are kept with a null `product_id`."""
    return sold_asins.drop("start_date").join(
        products_by_asin(products), list(SOLD_PRODUCT_KEY), "left"
    )


def apply_new_sku(df: DataFrame, run_at: datetime) -> DataFrame:
    """Set `sku` to `new_sku` where it is non-null and different, and flag those rows `changed`."""
    return df.selectExpr(
        "*", "new_sku IS NOT NULL AND new_sku IS DISTINCT FROM sku AS changed"
    ).selectExpr(
        "* EXCEPT (sku, new_sku, updated_at)",
        "IF(changed, new_sku, sku) AS sku",
        f"IF(changed, {literal(run_at)}, updated_at) AS updated_at",
    )


def with_listed_skus(
    products: DataFrame, listings: DataFrame, run_at: datetime
) -> DataFrame:
    """Assign each product its smallest listed SKU, regardless of listing status. Existing SKUs are never cleared."""
    min_skus = listings.groupBy(*PRODUCT_KEY).agg(*aliased_columns(new_sku="min(sku)"))
    return apply_new_sku(products.join(min_skus, list(PRODUCT_KEY), "left"), run_at)


def with_product_skus(
    identity_map: DataFrame, products: DataFrame, run_at: datetime
) -> DataFrame:
    """Copy the dimension's SKUs into the identity map by `product_id`. Existing SKUs are never cleared."""
    skus = products.filter("sku IS NOT NULL").selectExpr("product_id", "sku AS new_sku")
    resolved = identity_map.filter("product_id IS NOT NULL").join(
        skus, "product_id", "left"
    )
    # Null keys bypass the join to avoid skew: they can be most of the map, hash to one partition and never match.
    return apply_new_sku(
        resolved.unionByName(
            identity_map.filter("product_id IS NULL"), allowMissingColumns=True
        ),
        run_at,
    )
