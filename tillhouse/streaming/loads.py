"""Streaming ingestion of reports and catalog documents.

Like the batch loads, each stream first archives the raw bytes. Disable `archive` if another process already does so.
"""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import INVENTORY, SALES
from tillhouse.plans.archiving import (
    archive_files,
    responses_to_files,
    quarantine_rejected,
)
from tillhouse.plans.catalog import quarantine_items, stage_catalog, update_products
from tillhouse.plans.inventory import build_inventory_fact
from tillhouse.plans.loading import with_lineage
from tillhouse.plans.overlap import run_concurrently
from tillhouse.plans.raw_files import ingest_new_files
from tillhouse.plans.sales import index_reports, find_report_weeks
from tillhouse.schemas import (
    ARRIVAL_COLUMNS,
    DIM_PRODUCT,
    FCT_INVENTORY,
    PRODUCT_KEY,
    SEEN_FILES,
    STG_INVENTORY,
    STG_SALES,
)
from tillhouse.scratch import materialize
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.inputs import get_landed_reports
from tillhouse.sources.inventory_reports import parse_inventory_files
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.sales_reports import parse_sales_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import upsert_first_by_key, start


def _merge_reports(
    warehouse: Warehouse,
    parsed: ParsedFiles,
    merge_batch: Callable[[ParsedFiles, datetime], None],
) -> None:
    """Materialize a batch so it is parsed once, then concurrently merge its rows and quarantine its rejected files."""
    batch = parsed.materialized("report_date")
    now = datetime.now(timezone.utc)
    run_concurrently(
        warehouse.spark,
        lambda: merge_batch(batch, now),
        lambda: quarantine_rejected(warehouse, batch),
    )


def stream_sales(
    warehouse: Warehouse,
    report_files: DataFrame,
    interval: str | None = None,
    archive: bool = True,
) -> StreamingQuery:
    """Stage sales reports for any week and marketplace, keeping the earliest-arriving row per report key."""
    staging_table = warehouse[STG_SALES].create()

    def merge_batch(batch: ParsedFiles, now: datetime) -> None:
        upsert_first_by_key(
            staging_table,
            with_lineage(batch.rows, now),
            ARRIVAL_COLUMNS,
            find_report_weeks(warehouse, batch.files),
        )
        index_reports(warehouse)

    def process_batch(files_df: DataFrame) -> None:
        if archive:
            archive_files(warehouse, files_df)
        _merge_reports(warehouse, parse_sales_files(files_df), merge_batch)

    return start(
        get_landed_reports(report_files, SALES), staging_table, process_batch, interval
    )


def stream_inventory(
    warehouse: Warehouse,
    report_files: DataFrame,
    interval: str | None = None,
    archive: bool = True,
) -> StreamingQuery:
    """Stage the earliest-arriving inventory row per day and SKU, and rebuild the affected fact rows."""
    warehouse.require(DIM_PRODUCT)
    staging_table = warehouse[STG_INVENTORY].create()
    fact_table = warehouse[FCT_INVENTORY].create()

    def merge_batch(batch: ParsedFiles, now: datetime) -> None:
        upsert_first_by_key(
            staging_table,
            with_lineage(batch.rows, now),
            ARRIVAL_COLUMNS,
            batch.tally.dates,
        )
        build_inventory_fact(
            warehouse,
            now,
            batch.tally.dates,
            batch.rows.select("marketplace").distinct(),
        )

    def process_batch(files_df: DataFrame) -> None:
        if archive:
            archive_files(warehouse, files_df)
        _merge_reports(warehouse, parse_inventory_files(files_df), merge_batch)

    return start(
        get_landed_reports(report_files, INVENTORY), fact_table, process_batch, interval
    )


def stream_catalog(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: str | None = None,
    archive: bool = True,
) -> StreamingQuery:
    """Update the product dimension from each product's latest parseable document, as tracked in catalog staging."""

    def merge_batch(items_df: DataFrame) -> None:
        stage_catalog(warehouse, items_df)
        update_products(warehouse, items_df.filter("readable").select(*PRODUCT_KEY))

    def process_batch(batch_df: DataFrame) -> None:
        if archive:
            archive_files(warehouse, responses_to_files(batch_df))
        items_df = materialize(parse_catalog_items(batch_df), "catalog-items")
        run_concurrently(
            warehouse.spark,
            lambda: merge_batch(items_df),
            lambda: quarantine_items(warehouse, items_df),
        )

    return start(responses, warehouse[DIM_PRODUCT].create(), process_batch, interval)


def watch_folder(warehouse: Warehouse, folder: str, interval: str) -> StreamingQuery:
    """Run `ingest_new_files` on a folder every `interval`, such as '5 minutes', until the query is stopped.

    Spark's file source would miss overwritten and empty files and never retry failed ones, so a rate source is used
    purely as a polling timer.
    """
    timer_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def poll_folder(_batch_df: DataFrame) -> None:
        ingest_new_files(warehouse, folder, datetime.now(timezone.utc))

    return start(timer_df, warehouse[SEEN_FILES].create(), poll_folder, interval)
