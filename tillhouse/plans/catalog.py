"""Load catalog documents into catalog staging, the product dimension and the identity map."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.archive_keys import catalog_key
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.identity import assign_product_ids, resolve_identity
from tillhouse.operators.joins import is_broadcastable, broadcast_if_small
from tillhouse.operators.marketplaces import Marketplaces, filter_marketplaces
from tillhouse.operators.merges import last_per_key, upsert
from tillhouse.plans.archiving import (
    FILE_STATS_AGGREGATES,
    FileStats,
    archive_files,
    responses_to_files,
    quarantine_files,
)
from tillhouse.plans.overlap import run_concurrently
from tillhouse.plans.sold_products import sold_products
from tillhouse.reports.products import (
    FETCH_ORDER,
    find_failed_fetches,
    get_fetch_states,
    summarize_identity_resolution,
)
from tillhouse.schemas import (
    PRODUCT_ATTRIBUTE_COLUMNS,
    DIM_PRODUCT,
    IDENTITY_MAP,
    PRODUCT_KEY,
    QUARANTINE,
    STG_CATALOG,
    STG_SALES,
)
from tillhouse.scratch import materialize, materialize_observed, materialized_briefly
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CatalogRefresh:
    """Refresh result: active ASINs, their staged or rejected `items`, the dimension (with `is_new`) and identity map."""

    active: DataFrame
    items: DataFrame
    products: DataFrame
    identity_map: DataFrame

    @property
    def fetches(self) -> DataFrame:
        """Counts of active ASINs per marketplace: `loaded`, `failed` (only unreadable documents) and `not_fetched`."""
        states = {"loaded": "ok", "failed": "failed", "not_fetched": "not_fetched"}
        counts = {
            name: f"count_if(fetch_state = '{state}')" for name, state in states.items()
        }
        return (
            get_fetch_states(self.active, self.items)
            .groupBy("marketplace")
            .agg(*aliased_columns(**counts))
        )

    @property
    def failures(self) -> DataFrame:
        """The ASINs to refetch, as reported by `find_failed_fetches`."""
        return find_failed_fetches(self.active, self.items, self.products)

    @property
    def resolution(self) -> DataFrame:
        return summarize_identity_resolution(self.identity_map)


def quarantine_items(warehouse: Warehouse, items: DataFrame) -> None:
    """Quarantine the unreadable documents among the parsed catalog items."""
    quarantine_files(warehouse, responses_to_files(items))


def to_staging_rows(items: DataFrame) -> DataFrame:
    """Map the readable catalog items to the catalog staging schema."""
    return items.filter("readable").selectExpr(
        *PRODUCT_KEY,
        *PRODUCT_ATTRIBUTE_COLUMNS,
        "payload AS raw_response",
        f"{catalog_key()} AS s3_key",
        "fetched_at AS updated_at",
        "response_id",
    )


def stage_catalog(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Upsert each product's latest readable document from materialized `items`, including nulls, and return the table.

    Incoming and existing rows are compared by fetch time, so load order does not matter. Only documents that are newer
    than the existing row are written.
    """
    staging = warehouse[STG_CATALOG].create()
    incoming = to_staging_rows(items)
    key = list(PRODUCT_KEY)
    existing = (
        staging.read()
        .select(*key, "updated_at", "response_id")
        .join(incoming.select(*key), key, "left_semi")
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    latest = last_per_key(
        combined, key, ["updated_at", "response_id", "raw_response IS NULL"]
    )
    staging.upsert(latest.filter("raw_response IS NOT NULL"))
    return staging.read()


def build_dim_product(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Overwrite the dimension's attributes from catalog staging, and return it with `is_new` set on inserted products.

    Ids and SKUs are preserved, and `updated_at` is set to `run_at` for every staged product.
    """
    dimension = warehouse[DIM_PRODUCT]
    staged = (
        warehouse[STG_CATALOG]
        .read()
        .selectExpr(
            *PRODUCT_KEY, *PRODUCT_ATTRIBUTE_COLUMNS, f"{literal(run_at)} AS updated_at"
        )
    )
    return dimension.replace(
        assign_product_ids(upsert(dimension.read(), staged, PRODUCT_KEY)),
        flags=["is_new"],
    )


def update_products(warehouse: Warehouse, product_keys: DataFrame) -> None:
    """Like `build_dim_product`, but upsert only the given products and set `updated_at` to their fetch time."""
    dimension = warehouse[DIM_PRODUCT]
    key = list(PRODUCT_KEY)
    staged = (
        warehouse[STG_CATALOG]
        .read()
        .select(*key, *PRODUCT_ATTRIBUTE_COLUMNS, "updated_at")
        .join(product_keys, key, "left_semi")
    )
    matched, unmatched = (
        dimension.read().join(product_keys, key, how)
        for how in ("left_semi", "left_anti")
    )
    with materialized_briefly(upsert(matched, staged, key), "products") as merged:
        dimension.upsert(assign_product_ids(merged, unmatched))


def build_identity_map(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Upsert every sold ASIN with its current product into the identity map, and return the map."""
    identity_map = warehouse[IDENTITY_MAP]
    resolved = resolve_identity(sold_products(warehouse), warehouse[DIM_PRODUCT].read())
    updates = resolved.selectExpr("*", f"{literal(run_at)} AS updated_at")
    return identity_map.replace(upsert(identity_map.read(), updates, IDENTITY_MAP.key))


def _find_newer_documents(
    responses: DataFrame, active: DataFrame, staged: DataFrame
) -> tuple[DataFrame, FileStats]:
    """Return the active products' documents that were fetched after the staged version, along with their stats.

    Documents are selected on metadata alone. Payloads are then read only from the earliest selected fetch time onward.
    """
    key = list(PRODUCT_KEY)
    selected = (
        responses.join(
            active.selectExpr("marketplace", "child_asin AS asin"), key, "left_semi"
        )
        .join(
            staged.selectExpr(*key, "struct(fetched_at, response_id) AS staged"),
            key,
            "left",
        )
        .filter("staged IS NULL OR struct(fetched_at, response_id) > staged")
    )
    selected, metrics = materialize_observed(
        selected.selectExpr("response_id", "fetched_at landed_at"),
        "wanted",
        **FILE_STATS_AGGREGATES,
    )
    file_stats = FileStats(**vars(metrics))
    response_ids = selected.select("response_id")
    new_documents = responses.filter(file_stats.reaches("fetched_at")).join(
        broadcast_if_small(response_ids, file_stats.id_bytes),
        "response_id",
        "left_semi",
    )
    return (
        new_documents
        if is_broadcastable(file_stats.id_bytes)
        else materialize(new_documents, "documents")
    ), file_stats


def _parse_documents(
    documents: DataFrame, extent: FileStats
) -> tuple[DataFrame, int, int]:
    """Parse and materialize the documents, returning the items and the observed readable and unreadable counts."""
    items = parse_catalog_items(documents)
    if not extent.id_bytes:
        return items.limit(0), 0, 0
    items, metrics = materialize_observed(
        items, "catalog-items", good="count_if(readable)", bad="count_if(NOT readable)"
    )
    return items, metrics.good, metrics.bad


def refresh_catalog(
    warehouse: Warehouse,
    responses: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
    upkeep: Iterable[Callable[[], object]] = (),
) -> CatalogRefresh:
    """Archive and stage the documents for the marketplaces' sold ASINs, then update the dimension and identity map.

    Unreadable documents are quarantined without failing the job. The refresh is incremental: it reads only documents
    newer than their product's staged version, since no others could replace it, and only the sales weeks staged since
    the last refresh. Parsing runs concurrently with archiving, but staging waits for archiving to finish. The `upkeep`
    maintenance tasks start as soon as the dimension is written.
    """
    warehouse.require(STG_SALES, DIM_PRODUCT, IDENTITY_MAP)
    active = filter_marketplaces(sold_products(warehouse), marketplaces)
    staged = (
        warehouse[STG_CATALOG]
        .create()
        .read()
        .selectExpr(*PRODUCT_KEY, "updated_at AS fetched_at", "response_id")
    )
    new_documents, file_stats = _find_newer_documents(responses, active, staged)
    (items, readable_count, unreadable_count), _ = run_concurrently(
        warehouse.spark,
        partial(_parse_documents, new_documents, file_stats),
        lambda: archive_files(warehouse, responses_to_files(new_documents), file_stats),
    )

    def build_tables() -> tuple[DataFrame, DataFrame]:
        if readable_count:
            stage_catalog(warehouse, items)
        products = build_dim_product(warehouse, run_at)
        identity_map, *_ = run_concurrently(
            warehouse.spark, partial(build_identity_map, warehouse, run_at), *upkeep
        )
        return products, identity_map

    def quarantine_unreadable() -> None:
        warehouse.create(QUARANTINE)
        if unreadable_count:
            quarantine_items(warehouse, items)

    tables, _ = run_concurrently(warehouse.spark, build_tables, quarantine_unreadable)
    parse_results = items.select(*PRODUCT_KEY, *FETCH_ORDER, "readable", "reason")
    return CatalogRefresh(
        active, parse_results.union(staged.selectExpr("*", "true", "NULL")), *tables
    )
