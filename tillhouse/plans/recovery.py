"""Rebuild the warehouse from the raw archive alone. Invalid files are quarantined without blocking the rest."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.feeds import CATALOG, FEEDS, INVENTORY, LISTINGS, SALES
from tillhouse.functions.sql import aliased_columns
from tillhouse.plans.catalog import (
    build_dim_product,
    build_identity_map,
    quarantine_items,
    stage_catalog,
)
from tillhouse.plans.inventory import build_inventory_fact
from tillhouse.plans.listings import backfill_dim_sku, stage_listings
from tillhouse.plans.loading import insert_if_absent
from tillhouse.plans.overlap import run_concurrently
from tillhouse.plans.sales_fact import build_sales_fact
from tillhouse.plans.setup import create_tables
from tillhouse.reports.archive import first_failures, load_summary
from tillhouse.reports.sales import summarize_sales
from tillhouse.schemas import (
    DIM_PRODUCT,
    FCT_INVENTORY,
    FCT_SALES,
    SALES_WEEK_KEY,
    STG_INVENTORY,
    STG_LISTINGS,
    STG_SALES,
    TableSpec,
)
from tillhouse.scratch import materialize
from tillhouse.sources.archive import (
    SALES_REPLAY_ORDER,
    ARCHIVE_ARRIVAL_ORDER,
    Archive,
    get_archived_files,
    parse_archived_sales,
    to_catalog_responses,
    read_archive,
)
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.inventory_reports import parse_inventory_files
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReplayResult:
    """The load status of each archived file and the rows that the replay inserted into staging."""

    verdicts: DataFrame
    inserted: DataFrame

    @property
    def summary(self) -> DataFrame:
        return load_summary(self.verdicts, self.inserted)

    @property
    def failures(self) -> DataFrame:
        return first_failures(self.verdicts)

    def succeeded(self) -> bool:
        """Return whether at least one file was found and all files loaded."""
        return self.summary.first().ok


def _replay_files(
    warehouse: Warehouse,
    spec: TableSpec,
    parsed: ParsedFiles,
    run_at: datetime,
    **dedup_options
) -> ReplayResult:
    parsed = parsed.materialized(spec.partition_date)
    staged = insert_if_absent(
        warehouse.create(spec),
        spec,
        parsed,
        run_at,
        parsed.tally.dates,
        **dedup_options
    )
    return ReplayResult(staged.verdicts, staged.inserted)


def replay_sales(
    warehouse: Warehouse, archive: Archive, run_at: datetime, plain_files: bool = False
) -> ReplayResult:
    """Stage missing (week, product) rows from the archived sales files, preferring the first file by object key.

    The archive has no report ids, so unlike a regular load this deduplicates by week.
    """
    parsed = parse_archived_sales(
        read_archive(warehouse.spark, archive, SALES), plain_files
    )
    return _replay_files(
        warehouse,
        STG_SALES,
        parsed,
        run_at,
        key=SALES_WEEK_KEY,
        order=SALES_REPLAY_ORDER,
    )


def replay_inventory(
    warehouse: Warehouse, archive: Archive, run_at: datetime
) -> ReplayResult:
    """Stage missing (day, SKU) rows from the archived inventory reports, preferring the earliest archived file."""
    files_df = get_archived_files(
        read_archive(warehouse.spark, archive, INVENTORY), INVENTORY
    )
    parsed = parse_inventory_files(files_df.filter("is_valid"))
    return _replay_files(
        warehouse, STG_INVENTORY, parsed, run_at, order=ARCHIVE_ARRIVAL_ORDER
    )


def replay_product_identity(
    warehouse: Warehouse, archive: Archive, run_at: datetime
) -> DataFrame:
    """Rebuild catalog and listings staging, then rebuild and return the product dimension with its SKUs."""
    warehouse.create(STG_LISTINGS, DIM_PRODUCT)
    objects_df = read_archive(warehouse.spark, archive, CATALOG, LISTINGS)

    def replay_catalog() -> None:
        items_df = materialize(
            parse_catalog_items(to_catalog_responses(objects_df)), "catalog-items"
        )
        run_concurrently(
            warehouse.spark,
            partial(stage_catalog, warehouse, items_df),
            partial(quarantine_items, warehouse, items_df),
        )
        build_dim_product(warehouse, run_at)

    def replay_listings() -> None:
        stage_listings(
            warehouse,
            get_archived_files(objects_df, LISTINGS).filter("is_valid"),
            run_at,
            ARCHIVE_ARRIVAL_ORDER,
        )

    run_concurrently(warehouse.spark, replay_catalog, replay_listings)
    return backfill_dim_sku(warehouse, run_at).rows


def rebuild_warehouse(
    warehouse: Warehouse, archive: Archive, run_at: datetime, plain_files: bool = False
) -> DataFrame:
    """Replay all feeds, build the identity map and both fact tables, and summarize each marketplace with sales."""
    objects_df = read_archive(warehouse.spark, archive, *FEEDS)
    create_tables(warehouse)
    replays = (
        partial(replay_sales, plain_files=plain_files),
        replay_inventory,
        replay_product_identity,
    )
    run_concurrently(
        warehouse.spark,
        *(partial(replay, warehouse, objects_df, run_at) for replay in replays)
    )
    builds = (build_identity_map, build_sales_fact, build_inventory_fact)
    run_concurrently(
        warehouse.spark, *(partial(build, warehouse, run_at) for build in builds)
    )

    sales_aggregates = {
        "rows_with_product": "count(product_id)",
        "rows_with_sku": "count(sku)",
    }
    inventory_aggregates = {
        "inventory_rows": "count(*)",
        "inventory_resolved": "count(product_id)",
    }
    sales_df = summarize_sales(warehouse[FCT_SALES].read(), **sales_aggregates)
    inventory_df = (
        warehouse[FCT_INVENTORY]
        .read()
        .groupBy("marketplace")
        .agg(*aliased_columns(**inventory_aggregates))
    )
    return sales_df.join(inventory_df, "marketplace", "left").fillna(
        0, list(inventory_aggregates)
    )
