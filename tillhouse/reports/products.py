"""Product identity reports: coverage, conflicts, history and families. `catalog_items` are parsed catalog documents."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import coverage_pct
from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.functions.stock import AVAILABLE_QUANTITY
from tillhouse.functions.text import words
from tillhouse.operators.graphs import find_roots, connected_components
from tillhouse.operators.joins import skew_join, look_up
from tillhouse.operators.merges import first_per_key, last_per_key
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.operators.similarity import find_best_matches
from tillhouse.reports.sales import SALES_AGGREGATES, compute_product_totals
from tillhouse.schemas import ARRIVAL_COLUMNS, PRODUCT_KEY, SKU_KEY, SOLD_PRODUCT_KEY
from tillhouse.scratch import materialize

FETCH_ORDER = ("fetched_at", "response_id")
TRACKED_ATTRIBUTES = ("title", "brand", "product_type", "parent_asin")


def summarize_identity_resolution(identity_map: DataFrame) -> DataFrame:
    """Count the sold ASINs that do and do not resolve to a product, per marketplace."""
    return identity_map.groupBy("marketplace").agg(
        *aliased_columns(
            total_asins="count(*)",
            resolved="count(product_id)",
            unresolved="count_if(product_id IS NULL)",
        )
    )


def compute_sku_coverage(products: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Count products with and without a SKU per marketplace, along with any `extra_aggregates`."""
    return products.groupBy("marketplace").agg(
        *aliased_columns(
            total_products="count(*)",
            with_sku="count(sku)",
            without_sku="count_if(sku IS NULL)",
            coverage_pct=coverage_pct("count(sku)", "count(*)"),
            **extra_aggregates,
        )
    )


def get_fetch_states(active_asins: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Return each active ASIN's number of `responses` and its `fetch_state`: 'ok', 'failed' or 'not_fetched'."""
    items_by_product = catalog_items.withColumnRenamed("asin", "child_asin").groupBy(
        *SOLD_PRODUCT_KEY
    )
    states = items_by_product.agg(
        *aliased_columns(
            fetch_state="IF(bool_or(readable), 'ok', 'failed')", responses="count(*)"
        )
    )
    active_states = active_asins.select(*SOLD_PRODUCT_KEY).join(
        states, list(SOLD_PRODUCT_KEY), "left"
    )
    return active_states.fillna({"fetch_state": "not_fetched", "responses": 0})


def find_failed_fetches(
    active_asins: DataFrame, catalog_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return active ASINs whose latest document is unreadable, with its `reason`, or 'not_fetched' if there is none.

    `response_id` and `failed_at` come from that document. `failures` counts the documents since `last_good_at`, the
    fetch time of the last readable one. `has_product` indicates whether the ASIN is in the product dimension anyway.
    """
    join_key = list(PRODUCT_KEY)
    fetch_order_expr = f"struct({comma_separated(FETCH_ORDER)})"
    last_success = (
        catalog_items.filter("readable")
        .groupBy(*join_key)
        .agg(*aliased_columns(good=f"max({fetch_order_expr})"))
    )
    failures = (
        look_up(catalog_items.filter("NOT readable"), last_success, join_key)
        .filter(f"good IS NULL OR {fetch_order_expr} > good")
        .groupBy(*join_key)
        .agg(
            *aliased_columns(
                last=f"max(struct({comma_separated(FETCH_ORDER)}, reason))",
                failures="count(*)",
            )
        )
    )
    return (
        active_asins.selectExpr("marketplace", "child_asin AS asin")
        .join(last_success, join_key, "left")
        .join(failures, join_key, "left")
        .filter("good IS NULL OR last IS NOT NULL")
        .join(
            products.selectExpr(*join_key, "true AS is_held").distinct(),
            join_key,
            "left",
        )
        .selectExpr(
            *join_key,
            "coalesce(last.reason, 'not_fetched') AS reason",
            "last.response_id",
            "last.fetched_at AS failed_at",
            "good.fetched_at AS last_good_at",
            "coalesce(failures, 0) AS failures",
            "is_held IS TRUE AS has_product",
        )
    )


def find_sku_conflicts(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return ASINs listed under multiple SKUs and SKUs mapped to multiple products, with the conflicting `members`."""

    def select_candidates(
        conflict_kind: str, df: DataFrame, identifier_column: str, member_column: str
    ) -> DataFrame:
        return df.filter(f"{identifier_column} IS NOT NULL").selectExpr(
            f"'{conflict_kind}' AS conflict_kind",
            "marketplace",
            f"{identifier_column} AS identifier",
            f"{member_column} AS member",
        )

    return (
        select_candidates("asin_with_many_skus", listings, "asin", "sku")
        .union(select_candidates("sku_on_many_products", products, "sku", "asin"))
        .groupBy("conflict_kind", "marketplace", "identifier")
        .agg(
            *aliased_columns(
                member_count="count(*)", members="sort_array(collect_list(member))"
            )
        )
        .filter("member_count > 1")
    )


def listing_changes(landed_rows: DataFrame, staged_listings: DataFrame) -> DataFrame:
    """Diff landed listings against staging to find SKUs that are 'added', 'moved' to another ASIN, or change 'status'.

    Staged SKUs missing from a marketplace's landed listings are reported as 'vanished'; the upsert never deletes them.
    """
    incoming = last_per_key(landed_rows, SKU_KEY, ARRIVAL_COLUMNS).selectExpr(
        *SKU_KEY, "struct(asin, status) AS new"
    )
    incoming = materialize(incoming, "listings")
    staged_in_scope = look_up(
        staged_listings,
        incoming.select("marketplace").distinct(),
        ["marketplace"],
        "left_semi",
    )
    return (
        staged_in_scope.selectExpr(*SKU_KEY, "struct(asin, status) AS old")
        .join(incoming, list(SKU_KEY), "full")
        .selectExpr(
            *SKU_KEY,
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'vanished'
                    WHEN old.asin IS DISTINCT FROM new.asin THEN 'moved'
                    WHEN old.status IS DISTINCT FROM new.status THEN 'status' END AS change_kind""",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in ("asin", "status")
                for side in ("old", "new")
            ),
        )
        .filter("change_kind IS NOT NULL")
    )


def product_attribute_history(catalog_items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's title, brand, type and parent, which the dimension overwrites."""
    ordering = OrderingSpec(PRODUCT_KEY, FETCH_ORDER)
    states = catalog_items.filter("readable").selectExpr(
        *PRODUCT_KEY,
        *FETCH_ORDER,
        f"struct({comma_separated(TRACKED_ATTRIBUTES)}) AS state",
    )
    # Slicing samples its input first, so materialize the few parsed fields to avoid a second pass over the documents.
    sliced_states = ordering.sliced(materialize(states, "catalog-states"))
    versions = ordering.scan(sliced_states, neighbours=["state"]).filter(
        "state IS DISTINCT FROM previous_state"
    )
    versions = materialize(
        versions.drop("previous_state", "next_state"), "catalog-versions"
    )
    return ordering.scan(
        versions, sums={"number": "1"}, neighbours=["fetched_at"]
    ).selectExpr(
        *PRODUCT_KEY,
        "int(number) AS version_no",
        "state.*",
        "fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
    )


def product_identity_clusters(*tables: DataFrame) -> DataFrame:
    """Cluster ASINs into connected components linked by shared SKUs, using every row that has both identifiers.

    Each linked ASIN is returned with its cluster's minimum ASIN, ASIN count and SKU count. Each SKU is first mapped
    to its minimum ASIN, so only the few ambiguous SKUs produce edges for the iterative step.
    """
    sku_asin_pairs = (
        reduce(DataFrame.union, (table.select(*SKU_KEY, "asin") for table in tables))
        .dropna()
        .distinct()
    )
    min_asin_per_sku = sku_asin_pairs.groupBy(*SKU_KEY).agg(
        *aliased_columns(anchor="min(asin)")
    )
    links = materialize(
        look_up(sku_asin_pairs, min_asin_per_sku, SKU_KEY)
        .groupBy(*PRODUCT_KEY, "anchor")
        .count(),
        "links",
    )
    edges = links.filter("asin != anchor").selectExpr(
        "marketplace", "asin AS high", "anchor AS low"
    )
    clustered_asins = (
        links.groupBy(*PRODUCT_KEY)
        .agg(*aliased_columns(anchored_skus="sum(IF(asin = anchor, count, 0))"))
        .join(
            connected_components(edges).withColumnRenamed("node", "asin"),
            list(PRODUCT_KEY),
            "left",
        )
        .selectExpr("*", "coalesce(component, asin) AS cluster_asin")
    )
    cluster_key = ["marketplace", "cluster_asin"]
    cluster_sizes = clustered_asins.groupBy(*cluster_key).agg(
        *aliased_columns(asin_count="count(*)", sku_count="sum(anchored_skus)")
    )
    return look_up(clustered_asins, cluster_sizes, cluster_key).select(
        *PRODUCT_KEY, "cluster_asin", "asin_count", "sku_count"
    )


def variation_roots(catalog_items: DataFrame) -> DataFrame:
    """Return each product's root ASIN and depth from the latest documents, flagging `in_cycle` if it has no root."""
    latest_items = last_per_key(
        catalog_items.filter("readable"), PRODUCT_KEY, FETCH_ORDER
    )
    return find_roots(
        latest_items.selectExpr("marketplace", "asin AS node", "parent_asin AS parent")
    ).selectExpr(
        "marketplace",
        "node AS asin",
        "root AS root_asin",
        "depth",
        "root IS NULL AS in_cycle",
    )


def match_unlinked_listings(
    listings: DataFrame, products: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match listings without an ASIN to the product whose title has the highest word overlap with their name."""
    unlinked_listings = listings.filter("asin IS NULL")
    matches = find_best_matches(
        unlinked_listings.selectExpr(
            "id", "marketplace", "sku AS label", f"{words('item_name')} AS words"
        ),
        products.selectExpr(
            "product_id AS id",
            "marketplace",
            "asin AS label",
            f"{words('title')} AS words",
        ),
        Fraction(str(threshold)),
    )
    best_matches = first_per_key(
        matches, ["marketplace", "label"], ["similarity DESC", "match"]
    )
    return best_matches.withColumnsRenamed({"label": "sku", "match": "suggested_asin"})


def build_product_overview(
    products: DataFrame,
    sales_by_week: DataFrame,
    listings: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Build one dashboard row per product: lifetime sales, listing count, and stock at its marketplace's last snapshot.

    Each input is aggregated to one row per product before the join, so multiple SKUs never fan out the sales rows.
    """
    join_key = list(PRODUCT_KEY)
    latest_dates = inventory.groupBy("marketplace").agg(
        *aliased_columns(snapshot_date="max(snapshot_date)")
    )
    latest_dates = materialize(latest_dates, "snapshot-days")
    latest_inventory = skew_join(
        inventory, latest_dates, ["marketplace", "snapshot_date"], ["sku"], "left_semi"
    )
    sales_totals = compute_product_totals(
        sales_by_week, last_sold_week="max(IF(units > 0, start_date, NULL))"
    )
    return (
        skew_join(products, latest_dates, ["marketplace"], ["product_id"], "left")
        .join(sales_totals.withColumnRenamed("child_asin", "asin"), join_key, "left")
        .join(
            listings.groupBy(*join_key).agg(*aliased_columns(listings="count(*)")),
            join_key,
            "left",
        )
        .join(
            latest_inventory.groupBy(*join_key).agg(
                *aliased_columns(available_quantity=f"sum({AVAILABLE_QUANTITY})")
            ),
            join_key,
            "left",
        )
        .selectExpr(
            "product_id",
            *join_key,
            "title",
            *SALES_AGGREGATES,
            "last_sold_week",
            "listings",
            "snapshot_date AS stock_date",
            "available_quantity",
        )
        .fillna(0, [*SALES_AGGREGATES, "listings"])
    )
