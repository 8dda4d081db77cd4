"""Queries for parsing landed reports and catalog documents into typed rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import INVENTORY, LISTINGS, SALES
from tillhouse.functions import text
from tillhouse.functions.payloads import is_gzip
from tillhouse.operators.identity import active_products
from tillhouse.operators.joins import look_up
from tillhouse.plans.archiving import quarantine_files
from tillhouse.plans.loading import with_lineage
from tillhouse.queries.common import RUN_AT, catalog_items, create_scratch_warehouse
from tillhouse.reports import archive
from tillhouse.schemas import (
    PRODUCT_ATTRIBUTE_COLUMNS,
    CATALOG_RESPONSES,
    INVENTORY_COLUMNS,
    LINEAGE_COLUMNS,
    LISTING_COLUMNS,
    PRODUCT_KEY,
    SALES_COLUMNS,
    STG_SALES,
)
from tillhouse.scratch import materialize
from tillhouse.sources.catalog_items import FIRST_VALUE_PATHS, parse_catalog_items
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.inventory_reports import INVENTORY_HEADERS, parse_inventory_files
from tillhouse.sources.listings_reports import parse_listings_files
from tillhouse.sources.parsed import REJECTED_PAYLOAD_EXPR
from tillhouse.sources.sales_reports import parse_sales_files, read_sales_reports
from tillhouse.sources.tsv import read_tsv_cells, read_tsv_files, read_tsv_records

RECORD_KEY = ("file_id", "row_pos")


def scan_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gzip flag, rejection reason, row count and distinct ASIN count of each landed sales report."""
    return read_sales_reports(Inputs(spark, folder).reports(SALES)).selectExpr(
        "file_id",
        "marketplace",
        "report_date",
        f"{is_gzip('payload')} AS is_gzip",
        "reason",
        "rows_parsed",
        "nvl2(reason, NULL, coalesce(array_size(array_distinct(array_compact(elements.childAsin))), 0)) AS asins",
    )


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all landed sales reports and quarantine any that cannot be fully loaded, recording the reason."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    reports = read_sales_reports(inputs.reports(SALES))
    file_statuses = materialize(
        reports.selectExpr("* EXCEPT (elements, payload)", REJECTED_PAYLOAD_EXPR),
        "verdicts",
    )
    quarantine_files(warehouse, file_statuses)
    return file_statuses.selectExpr(
        "file_id", "marketplace", "reason IS NULL AS ok", "reason", "rows_parsed"
    )


def flatten_sales_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid sales report into one typed row per array element."""
    return parse_sales_files(Inputs(spark, folder).reports(SALES)).rows.selectExpr(
        *RECORD_KEY, "report_id", *SALES_COLUMNS
    )


def attach_lineage(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Add lineage columns (report, document, archive key and checksum) to each landed sales row."""
    sales = parse_sales_files(Inputs(spark, folder).reports(SALES)).rows
    return with_lineage(sales, run_at).selectExpr(
        *RECORD_KEY, "marketplace", "child_asin", *LINEAGE_COLUMNS
    )


def scan_tsv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell of the landed inventory and listings reports, with the column name from its file's header."""
    cells = read_tsv_cells(Inputs(spark, folder).reports(INVENTORY, LISTINGS))
    return cells.selectExpr(*RECORD_KEY, "column_name", "cell")


def unreadable_tsv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed inventory and listings reports that yield no cells because they cannot be decompressed."""
    files = read_tsv_files(Inputs(spark, folder).reports(INVENTORY, LISTINGS))
    return files.filter("reason IS NOT NULL").selectExpr(
        "file_id", "feed", "marketplace", "report_date", "reason"
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and cleaned values of non-empty report cells that are changed by text cleaning."""
    cells = scan_tsv_reports(spark, folder).selectExpr(
        "*", f"{text.clean_text('cell')} AS cleaned"
    )
    return cells.filter("cell != '' AND cleaned IS DISTINCT FROM cell")


def safe_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw quantity string in the landed inventory reports, with its parsed value and count."""
    quantity_headers = [
        header
        for name, header in INVENTORY_HEADERS.items()
        if INVENTORY_COLUMNS[name] == "int"
    ]
    value_counts = (
        read_tsv_cells(Inputs(spark, folder).reports(INVENTORY), quantity_headers)
        .groupBy("cell")
        .count()
    )
    return value_counts.selectExpr(
        "cell", f"{text.safe_int('cell')} AS quantity", "count AS cells"
    )


def raw_record_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each landed inventory and listings record as a JSON object, keeping all columns untrimmed."""
    records = read_tsv_records(Inputs(spark, folder).reports(INVENTORY, LISTINGS)).rows
    return records.selectExpr(
        *RECORD_KEY, "to_json(map_from_arrays(names, cells)) AS raw_response"
    )


def normalize_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed inventory reports into cleaned, typed rows."""
    return parse_inventory_files(
        Inputs(spark, folder).reports(INVENTORY)
    ).rows.selectExpr(*RECORD_KEY, *INVENTORY_COLUMNS)


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed listings reports into cleaned SKU-to-ASIN mappings, each with its source record."""
    return parse_listings_files(
        Inputs(spark, folder).reports(LISTINGS)
    ).rows.selectExpr(*RECORD_KEY, *LISTING_COLUMNS)


def report_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct headers of landed reports and the expected columns missing from each."""
    return archive.report_header_drift(
        Inputs(spark, folder).reports(INVENTORY, LISTINGS)
    )


def scan_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog documents for sold ASINs, flagging whether each can be parsed."""
    inputs = Inputs(spark, folder)
    active_keys = active_products(inputs[STG_SALES]).withColumnRenamed(
        "child_asin", "asin"
    )
    parse_statuses = parse_catalog_items(inputs[CATALOG_RESPONSES]).select(
        "response_id", *PRODUCT_KEY, "readable"
    )
    return look_up(parse_statuses, active_keys, PRODUCT_KEY, "left_semi")


def flatten_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each catalog document into product attribute columns."""
    items = catalog_items(Inputs(spark, folder))
    return items.selectExpr(
        "response_id", "asin", "marketplace", "readable", *PRODUCT_ATTRIBUTE_COLUMNS
    )


def first_array_value(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot attributes taken from an array's first element into one row per readable catalog document and attribute."""
    items = catalog_items(Inputs(spark, folder)).filter("readable")
    return items.unpivot("response_id", list(FIRST_VALUE_PATHS), "attribute", "value")


def resolve_parent_asin(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalog documents per product and parent ASIN."""
    items_with_parent = catalog_items(Inputs(spark, folder)).filter(
        "parent_asin IS NOT NULL"
    )
    return (
        items_with_parent.groupBy(*PRODUCT_KEY, "parent_asin")
        .count()
        .withColumnRenamed("count", "documents")
    )
