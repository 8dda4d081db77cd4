"""Load listings reports into staging and propagate their SKUs to the product dimension and the identity map.

Each step writes only the changed rows and passes their keys to the next step.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.feeds import LISTINGS
from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.identity import (
    apply_new_sku,
    with_listed_skus,
    with_product_skus,
)
from tillhouse.operators.joins import (
    filter_at_least,
    broadcast_size_sql,
    broadcast_if_small,
)
from tillhouse.operators.marketplaces import (
    Marketplaces,
    marketplace_outcomes,
    filter_marketplaces,
)
from tillhouse.operators.merges import last_per_key
from tillhouse.plans.archiving import (
    FILE_STATS_AGGREGATES,
    FileStats,
    archive_files,
    quarantine_rejected,
)
from tillhouse.plans.overlap import (
    WriteBarrier,
    open_gate,
    run_concurrently,
    submit_action,
)
from tillhouse.reports.products import compute_sku_coverage
from tillhouse.schemas import (
    ARRIVAL_COLUMNS,
    DIM_PRODUCT,
    IDENTITY_MAP,
    LISTING_COLUMNS,
    PRODUCT_KEY,
    PROCESSED_LISTING_FILES,
    SKU_KEY,
    STG_LISTINGS,
)
from tillhouse.scratch import materialize_observed
from tillhouse.sources.inputs import get_landed_reports
from tillhouse.sources.listings_reports import parse_listings_files
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class StagedListings:
    """The `parsed` reports and the existing staging rows they `replaced`."""

    parsed: ParsedFiles
    replaced: DataFrame

    @property
    def products(self) -> DataFrame:
        """The keys of the products that the reported SKUs map to, before or after this load."""
        return (
            self.parsed.rows.select(*PRODUCT_KEY)
            .union(self.replaced.select(*PRODUCT_KEY))
            .distinct()
        )


@dataclass(frozen=True)
class SkuUpdate:
    """A table's `rows` after a SKU update, and its `changes`: the key, `product_id` and `new_sku` of updated rows."""

    rows: DataFrame
    changes: DataFrame

    @classmethod
    def none(cls, table: Table) -> "SkuUpdate":
        rows = table.read()
        return cls(
            rows,
            rows.selectExpr(*table.spec.key, "product_id", "sku AS new_sku").limit(0),
        )

    @property
    def flagged(self) -> DataFrame:
        """All rows, with a boolean `changed` column."""
        joined = self.rows.join(
            self.changes, self.changes.drop("new_sku").columns, "left"
        )
        return joined.selectExpr(*self.rows.columns, "new_sku IS NOT NULL AS changed")


@dataclass(frozen=True)
class ListingsRefresh:
    """Refresh result: the parse result of each file and the SKU updates to the dimension and the identity map."""

    verdicts: DataFrame
    products: SkuUpdate
    identity_map: SkuUpdate
    requested: Marketplaces

    @property
    def marketplaces(self) -> DataFrame:
        """An `ok` flag per marketplace, true if it has a readable file."""
        return marketplace_outcomes(
            self.requested, self.verdicts.filter("reason IS NULL")
        )

    @property
    def coverage(self) -> DataFrame:
        """SKU coverage per marketplace, with the number of SKUs this run changed in the dimension and identity map."""
        map_changes = self.identity_map.changes.selectExpr(
            "marketplace", "true AS in_map"
        )
        changes = map_changes.union(
            self.products.changes.selectExpr("marketplace", "false")
        ).groupBy("marketplace")
        counts = {
            "dim_updated": "count_if(NOT in_map)",
            "map_updated": "count_if(in_map)",
        }
        coverage = compute_sku_coverage(self.products.rows).join(
            changes.agg(*aliased_columns(**counts)), "marketplace", "left"
        )
        return coverage.fillna(0, list(counts))


def _deduplicate_skus(staging: Table) -> DataFrame:
    """Return the latest row of each duplicated SKU, with its earliest `loaded_at`.

    Only a migrated table can contain duplicates, and its first upsert removes them, so later runs skip the check.
    """
    existing, key = staging.read(), list(SKU_KEY)
    if staging.version().upserts or not staging.version().batches:
        return existing.limit(0)
    duplicate_keys = (
        existing.groupBy(*key)
        .agg(*aliased_columns(copies="count(*)", loaded_at="min(loaded_at)"))
        .filter("copies > 1")
    )
    duplicate_keys, metrics = materialize_observed(
        duplicate_keys.drop("copies"), "repeated-skus", size=broadcast_size_sql(*key)
    )
    duplicate_rows = existing.drop("loaded_at").join(
        broadcast_if_small(duplicate_keys, metrics.size), key
    )
    return (
        last_per_key(duplicate_rows, key, ["updated_at", "id"])
        if metrics.size
        else existing.limit(0)
    )


def stage_listings(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    order: Iterable[str] = tuple(ARRIVAL_COLUMNS),
    gate: WriteBarrier = open_gate,
) -> StagedListings:
    """Upsert each reported SKU's last row by `order`, preserving its `id` and earliest `loaded_at`.

    Only those two values are taken from the existing rows, so their raw records are not read.
    """
    staging = warehouse[STG_LISTINGS]
    key = list(SKU_KEY)
    run_at_sql = literal(run_at)

    def parse_files() -> ParsedFiles:
        lazy_parsed = parse_listings_files(files)
        gate()
        return lazy_parsed.materialized(key=key)

    parsed, deduplicated = run_concurrently(
        warehouse.spark, parse_files, lambda: _deduplicate_skus(staging)
    )
    reported_keys = broadcast_if_small(parsed.rows.select(*key), parsed.tally.key_bytes)
    replaced = staging.read().join(reported_keys, key, "left_semi")
    preserved_values = replaced.groupBy(*key).agg(
        *aliased_columns(
            id="max_by(id, struct(updated_at, id))", loaded_at="min(loaded_at)"
        )
    )
    updates = (
        last_per_key(parsed.rows, key, order)
        .join(preserved_values, key, "left")
        .selectExpr(
            *LISTING_COLUMNS,
            "s3_key",
            f"coalesce(id, {hashed_id(*key)}) AS id",
            f"coalesce(loaded_at, {run_at_sql}) AS loaded_at",
            f"{run_at_sql} AS updated_at",
        )
        .unionByName(deduplicated.join(reported_keys, key, "left_anti"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: staging.upsert(updates),
        lambda: quarantine_rejected(warehouse, parsed),
    )
    return StagedListings(parsed, replaced)


def _upsert_changed_skus(
    table: Table, flagged_rows: DataFrame, run_at: datetime
) -> SkuUpdate:
    """Upsert the rows flagged as `changed`. Change detection itself needs only keys and SKUs.

    An upsert replaces all rows with a given key, so rows that share a changed row's key are rewritten along with it.
    """
    key = list(table.spec.key)
    row_key = [*table.spec.key, "product_id"]
    changes = (
        flagged_rows.filter("changed").selectExpr(*row_key, "sku AS new_sku").distinct()
    )
    changes, metrics = materialize_observed(
        changes, "sku-changes", size=broadcast_size_sql(*key, "new_sku")
    )
    if not metrics.size:
        return SkuUpdate.none(table)
    changes = broadcast_if_small(changes, metrics.size)
    table.upsert(
        apply_new_sku(
            table.read().join(changes, key, "left_semi").join(changes, row_key, "left"),
            run_at,
        )
    )
    return SkuUpdate(table.read(), changes)


def backfill_dim_sku(
    warehouse: Warehouse, run_at: datetime, product_keys: DataFrame | None = None
) -> SkuUpdate:
    """Backfill product SKUs from listings staging, optionally limited to the given `(marketplace, asin)` keys."""
    join_inputs = [warehouse[spec].read() for spec in (DIM_PRODUCT, STG_LISTINGS)]
    if product_keys is not None:
        product_keys, metrics = materialize_observed(
            product_keys, "listed-products", size=broadcast_size_sql(*PRODUCT_KEY)
        )
        join_inputs = [
            df.join(
                broadcast_if_small(product_keys, metrics.size),
                list(PRODUCT_KEY),
                "left_semi",
            )
            for df in join_inputs
        ]
    return _upsert_changed_skus(
        warehouse[DIM_PRODUCT], with_listed_skus(*join_inputs, run_at), run_at
    )


def backfill_identity_sku(
    warehouse: Warehouse, run_at: datetime, dim_update: SkuUpdate | None = None
) -> SkuUpdate:
    """Copy product SKUs into the identity map, optionally limited to those changed by `dim_update`."""
    identity_map = warehouse[IDENTITY_MAP]
    products = (
        warehouse[DIM_PRODUCT].read()
        if dim_update is None
        else dim_update.changes.withColumnRenamed("new_sku", "sku")
    )
    return _upsert_changed_skus(
        identity_map, with_product_skus(identity_map.read(), products, run_at), run_at
    )


def _table_versions(warehouse: Warehouse) -> list[str]:
    return [
        f"{spec.name}@{warehouse[spec].version().number}"
        for spec in (STG_LISTINGS, DIM_PRODUCT, IDENTITY_MAP)
    ]


def refresh_listings(
    warehouse: Warehouse,
    report_files: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
) -> ListingsRefresh:
    """Archive and stage the marketplaces' listings reports and, if any was readable, propagate the SKUs.

    Reports processed by an earlier run keep their result and are skipped, unless an unprocessed one landed before them.

    Each refresh ends by recording the versions at which the three tables are in sync. If those are unchanged, the next
    refresh compares only the products in its own reports. After an interrupted run or a write by another job, it
    compares all products.
    """
    warehouse.require(STG_LISTINGS, DIM_PRODUCT, IDENTITY_MAP)
    processed_table = warehouse[PROCESSED_LISTING_FILES].create()
    key = list(PROCESSED_LISTING_FILES.key)
    in_sync = processed_table.version().built_from == _table_versions(warehouse)
    landed = filter_marketplaces(
        get_landed_reports(report_files, LISTINGS), marketplaces
    )
    unprocessed = landed.select(*key).join(processed_table.read(), key, "left_anti")
    files, metrics = materialize_observed(
        filter_at_least(landed, "landed_at", unprocessed, "min(landed_at)"),
        "landed",
        **FILE_STATS_AGGREGATES,
    )

    def read_file_results() -> DataFrame:
        return processed_table.read().join(landed, key, "left_semi")

    newly_processed = processed_table.read().limit(0)
    listed_products = None
    if metrics.id_bytes:
        wait_for_archive = submit_action(
            warehouse.spark,
            lambda: archive_files(warehouse, files, FileStats(**vars(metrics))),
        ).result
        staged = stage_listings(warehouse, files, run_at, gate=wait_for_archive)
        newly_processed = staged.parsed.files.join(
            processed_table.read(), key, "left_anti"
        )
        listed_products = staged.products if staged.parsed.tally.accepted else None

    if listed_products is not None or not (
        in_sync or read_file_results().filter("reason IS NULL").isEmpty()
    ):
        dim_update = backfill_dim_sku(
            warehouse, run_at, listed_products if in_sync else None
        )
        map_update = backfill_identity_sku(
            warehouse, run_at, dim_update if in_sync else None
        )
        in_sync = True
    else:
        dim_update = SkuUpdate.none(warehouse[DIM_PRODUCT])
        map_update = SkuUpdate.none(warehouse[IDENTITY_MAP])
    processed_table.replace(
        newly_processed, [], built_from=_table_versions(warehouse) if in_sync else None
    )
    return ListingsRefresh(read_file_results(), dim_update, map_update, marketplaces)
