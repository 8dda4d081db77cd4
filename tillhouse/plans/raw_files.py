"""Incremental ingestion into staging from a folder of raw files that follows the archive layout.

The folder listing is anti-joined with `seen_files` before any file content is read. A file is skipped only if its key,
timestamp and size match the recorded values, so new and modified files are picked up regardless of how old their dates
are. Files are recorded last and staging is idempotent, so an interrupted run can safely be rerun.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.feeds import CATALOG, FEEDS, INVENTORY, LISTINGS, SALES, Feed
from tillhouse.functions.archive_keys import with_key_parts
from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.operators.merges import rows_to_insert
from tillhouse.plans.catalog import to_staging_rows, quarantine_items
from tillhouse.plans.listings import stage_listings
from tillhouse.plans.loading import StagingResult, insert_if_absent
from tillhouse.plans.overlap import run_concurrently
from tillhouse.plans.sales import stage_parsed_sales
from tillhouse.schemas import (
    PRODUCT_KEY,
    SALES_WEEK_KEY,
    SEEN_FILES,
    SKU_KEY,
    SNAPSHOT_KEY,
    STG_CATALOG,
    STG_INVENTORY,
    STG_LISTINGS,
    STG_SALES,
    TableSpec,
)
from tillhouse.scratch import materialize, materialize_observed
from tillhouse.sources.archive import (
    DELIVERY_ID_EXPR,
    FILE_METADATA_COLUMNS,
    Archive,
    get_archived_files,
    to_catalog_responses,
    list_archive,
    open_listed,
    with_manifest_ids,
)
from tillhouse.sources.catalog_items import parse_catalog_items
from tillhouse.sources.inventory_reports import parse_inventory_files
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.sales_reports import flatten_sales_reports, read_sales_reports
from tillhouse.sources.warehouse import Warehouse

# Sort order for deduplicating rows that share a key within one run.
KEY_ORDER = ("s3_key", "row_pos")
# `loaded_as` values in `seen_files`: whether a file was staged by period or by report id.
BY_PERIOD, BY_REPORT = "period", "report"


@dataclass(frozen=True)
class _FeedLoad:
    """A feed's file statuses (`verdicts`), parsed `rows`, and rows that added a key (`first`). All have `file_id`."""

    verdicts: DataFrame
    rows: DataFrame
    first: DataFrame

    @property
    def events(self) -> DataFrame:
        """Per-file statuses and row counts.

        Rows are pre-aggregated because aggregating them together with a string column would sort them all.
        """
        flags_df = self.rows.selectExpr("file_id", "true AS is_row").union(
            self.first.selectExpr("file_id", "false")
        )
        counts_df = flags_df.groupBy("file_id").agg(
            *aliased_columns(parsed="count_if(is_row)", added="count_if(NOT is_row)")
        )
        statuses_df = self.verdicts.selectExpr(
            "file_id", "reason", "0L AS parsed", "0L AS added"
        )
        return statuses_df.unionByName(counts_df, allowMissingColumns=True)


def _filter_new_files(warehouse: Warehouse, listing_df: DataFrame) -> DataFrame:
    """Return the listed files that have a valid key and are not in `seen_files`. The listing must have `loaded_as`."""
    files_df = with_key_parts(listing_df).filter("is_valid")
    files_df = files_df.selectExpr(
        *SEEN_FILES.key, "feed", "marketplace", f"{DELIVERY_ID_EXPR} AS file_id"
    )
    return files_df.join(
        warehouse[SEEN_FILES].create().read(), list(SEEN_FILES.key), "left_anti"
    )


def _record(
    warehouse: Warehouse, files_df: DataFrame, statuses_df: DataFrame, run_at: datetime
) -> None:
    processed_df = files_df.join(statuses_df.select("file_id", "reason"), "file_id")
    warehouse[SEEN_FILES].append(
        processed_df.selectExpr("*", f"{literal(run_at)} AS loaded_at")
    )


def _stage_first_per_key(
    warehouse: Warehouse,
    spec: TableSpec,
    key: tuple[str, ...],
    parsed: ParsedFiles,
    run_at: datetime,
) -> _FeedLoad:
    parsed = parsed.materialized(spec.partition_date)
    staged = insert_if_absent(
        warehouse, spec, parsed, run_at, parsed.tally.dates, key, KEY_ORDER
    )
    return _FeedLoad(parsed.files, parsed.rows, staged.inserted)


def _load_sales(
    warehouse: Warehouse, objects: DataFrame, run_at: datetime
) -> _FeedLoad:
    parsed = flatten_sales_reports(
        read_sales_reports(get_archived_files(objects, SALES))
    )
    return _stage_first_per_key(warehouse, STG_SALES, SALES_WEEK_KEY, parsed, run_at)


def _load_inventory(
    warehouse: Warehouse, objects: DataFrame, run_at: datetime
) -> _FeedLoad:
    parsed = parse_inventory_files(get_archived_files(objects, INVENTORY))
    return _stage_first_per_key(warehouse, STG_INVENTORY, SNAPSHOT_KEY, parsed, run_at)


def _load_listings(
    warehouse: Warehouse, objects: DataFrame, run_at: datetime
) -> _FeedLoad:
    staged = stage_listings(
        warehouse, get_archived_files(objects, LISTINGS), run_at, KEY_ORDER
    )
    rows_df = staged.parsed.rows
    return _FeedLoad(
        staged.parsed.files,
        rows_df,
        rows_to_insert(staged.replaced, rows_df, SKU_KEY, KEY_ORDER),
    )


def _load_catalog(
    warehouse: Warehouse, objects: DataFrame, run_at: datetime
) -> _FeedLoad:
    """Upsert catalog items. Each product has one file, which is treated as current regardless of its timestamp."""
    staging = warehouse[STG_CATALOG]
    existing_df = staging.read()
    items_df = materialize(
        parse_catalog_items(to_catalog_responses(objects)), "catalog-items"
    )
    run_concurrently(
        warehouse.spark,
        lambda: staging.upsert(to_staging_rows(items_df)),
        lambda: quarantine_items(warehouse, items_df),
    )
    files_df = items_df.withColumnRenamed("response_id", "file_id")
    return _FeedLoad(
        files_df,
        files_df.filter("readable"),
        files_df.filter("readable").join(existing_df, list(PRODUCT_KEY), "anti"),
    )


_LOADS = {
    SALES: _load_sales,
    INVENTORY: _load_inventory,
    LISTINGS: _load_listings,
    CATALOG: _load_catalog,
}


def ingest_new_files(
    warehouse: Warehouse, archive: Archive, run_at: datetime
) -> DataFrame:
    """Stage the new and modified files of all four feeds. Each file is loaded in full or not at all.

    Sales (per week) and inventory (per day) keep the first row for each key; listings and catalog keep the last. Within
    a run, files are ordered by object key. Failed files are quarantined and retried on the next run.

    Returns one row per file read, with `loaded`, the failure `reason`, `rows_parsed` and `keys_added`.
    """
    warehouse.create(STG_SALES, STG_INVENTORY, STG_LISTINGS, STG_CATALOG)
    listing_df = list_archive(warehouse.spark, archive, *FEEDS).selectExpr(
        "*", f"'{BY_PERIOD}' AS loaded_as"
    )
    new_files_df, metrics = materialize_observed(
        _filter_new_files(warehouse, listing_df), "new-files", feeds="collect_set(feed)"
    )

    def load_feed(feed: Feed) -> _FeedLoad:
        feed_files_df = new_files_df.filter(f"feed = '{feed.name}'")
        load = _LOADS[feed](warehouse, open_listed(archive, feed_files_df), run_at)
        _record(
            warehouse, feed_files_df, load.verdicts.filter("reason IS NULL"), run_at
        )
        return load

    empty_load = _FeedLoad(
        *[new_files_df.selectExpr("file_id", "string(NULL) AS reason").limit(0)] * 3
    )
    loads = run_concurrently(
        warehouse.spark,
        *(partial(load_feed, feed) for feed in FEEDS if feed.name in metrics.feeds),
    )
    events_df = reduce(
        DataFrame.union, (load.events for load in loads), empty_load.events
    )
    aggregates = aliased_columns(
        reason="max(reason)", rows_parsed="sum(parsed)", keys_added="sum(added)"
    )
    outcomes_df = (
        events_df.groupBy("file_id")
        .agg(*aggregates)
        .fillna(0, ["rows_parsed", "keys_added"])
    )
    return new_files_df.join(outcomes_df, "file_id").selectExpr(
        *FILE_METADATA_COLUMNS,
        "file_id",
        "feed",
        "marketplace",
        "reason IS NULL AS loaded",
        "reason",
        "rows_parsed",
        "keys_added",
    )


def _with_manifest_digest(
    listing_df: DataFrame, manifest: DataFrame | None
) -> DataFrame:
    """Add a `loaded_as` column that changes whenever the manifest entries for the file's key change."""
    if manifest is None:
        return listing_df.selectExpr("*", f"'{BY_REPORT}' AS loaded_as")
    hash_columns = (
        name
        for name in ("report_id", "document_id", "file_checksum")
        if name in manifest.columns
    )
    digests_df = manifest.groupBy("s3_key").agg(
        *aliased_columns(
            digest=f"sum(CAST(xxhash64({comma_separated(hash_columns)}) AS decimal(20)))"
        )
    )
    loaded_as_expr = f"concat_ws(':', '{BY_REPORT}', digest) AS loaded_as"
    return listing_df.join(digests_df, "s3_key", "left").selectExpr(
        *FILE_METADATA_COLUMNS, loaded_as_expr
    )


def ingest_sales_files(
    warehouse: Warehouse, archive: Archive, manifest: DataFrame | None, run_at: datetime
) -> StagingResult:
    """Stage the sales files for all weeks, using the ids from a manifest.

    With its real report id, a redelivered week is staged as a restatement. Files missing from the manifest get an id
    derived from the file name. Only the sales prefix is listed, and keys that do not match the layout are skipped.
    A staged or quarantined file is reprocessed only if the file or its manifest entries have changed.
    """
    warehouse.require(STG_SALES)
    listing_df = _with_manifest_digest(
        list_archive(warehouse.spark, archive, SALES), manifest
    )
    new_files_df = materialize(_filter_new_files(warehouse, listing_df), "new-files")
    reports_df = with_manifest_ids(
        read_sales_reports(
            get_archived_files(open_listed(archive, new_files_df), SALES)
        ),
        manifest,
    )
    staged = stage_parsed_sales(
        warehouse, flatten_sales_reports(reports_df), run_at, KEY_ORDER
    )
    _record(warehouse, new_files_df, staged.verdicts, run_at)
    return staged


def has_staged_sales_files(warehouse: Warehouse) -> bool:
    """Return whether `ingest_sales_files` has ever loaded a file successfully."""
    return (
        not warehouse[SEEN_FILES]
        .read()
        .filter(f"startswith(loaded_as, '{BY_REPORT}') AND reason IS NULL")
        .isEmpty()
    )
