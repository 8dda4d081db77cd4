"""Queries for writing, auditing and replaying the raw archive.

The archive is read from `archive_folder` if provided, otherwise from the `archive_objects` table in `folder`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CATALOG, FEEDS, INVENTORY, LISTINGS, SALES, Feed
from tillhouse.functions import archive_keys, numbers, payloads
from tillhouse.plans import recovery
from tillhouse.plans.archiving import archive_files, responses_to_files
from tillhouse.queries.common import RUN_AT, create_scratch_warehouse, to_utc_sql
from tillhouse.reports import archive as reports
from tillhouse.reports import reconciliation
from tillhouse.schemas import (
    ARCHIVE_MANIFEST,
    ARCHIVE_OBJECTS,
    PRODUCT_ATTRIBUTE_COLUMNS,
    CATALOG_RESPONSES,
    INVENTORY_COLUMNS,
    JOB_EVENTS,
    SALES_COLUMNS,
    SALES_WEEK_KEY,
    STG_SALES,
)
from tillhouse.scratch import materialize
from tillhouse.sources.archive import Archive, parse_archived_sales, read_archive
from tillhouse.sources.inputs import Inputs


def _resolve_archive(
    spark: SparkSession, folder: str, archive_folder: str | None
) -> Archive:
    return archive_folder or Inputs(spark, folder)[ARCHIVE_OBJECTS]


def _read_archive_objects(
    spark: SparkSession, folder: str, archive_folder: str | None, *feeds: Feed
) -> DataFrame:
    return read_archive(spark, _resolve_archive(spark, folder, archive_folder), *feeds)


def _read_deliveries(inputs: Inputs) -> DataFrame:
    catalog_files = responses_to_files(inputs[CATALOG_RESPONSES])
    return inputs.reports(SALES, INVENTORY, LISTINGS).unionByName(
        catalog_files, allowMissingColumns=True
    )


_FEEDS_CTE = f"""feeds (feed, prefix, category) AS (
    VALUES {", ".join(f"('{feed.name}', '{feed.prefix}', '{feed.title}')" for feed in FEEDS)}
)"""
_DELIVERIES_CTE = f"""{_FEEDS_CTE}, deliveries AS (
    SELECT feed, file_id AS source_id, landed_at, payload,
           prefix || marketplace || strftime(report_date, '/%Y/%m/%d/') || if(
               feed = 'sales',
               concat_ws('_', 'amazon_sales_traffic', marketplace, report_date, report_date + 6)
                   || if(starts_with(hex(payload), '1F8B'), '.json.gz', '.json'),
               concat_ws('_', feed, marketplace, report_id) || '.tsv') AS s3_key
    FROM report_files JOIN feeds USING (feed) WHERE feed != 'catalog'
    UNION ALL
    SELECT 'catalog', response_id, fetched_at, encode(payload),
           '{CATALOG.prefix}' || marketplace || '/' || asin || '.json'
    FROM catalog_responses
)"""

ARCHIVE_KEY_SQL = (
    f"WITH {_DELIVERIES_CTE} SELECT feed, source_id, s3_key FROM deliveries"
)


def archive_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive key for each landed report and catalog document."""
    return _read_deliveries(Inputs(spark, folder)).selectExpr(
        "feed", "file_id AS source_id", "s3_key"
    )


ARCHIVE_RAW_FILES_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT feed, source_id, s3_key, octet_length(d.payload) AS size_bytes, sha256(d.payload) AS file_checksum,
       lead(source_id) OVER arrival IS NULL AS is_current,
       CASE coalesce(lag(d.payload) OVER arrival, stored.payload) = d.payload
            WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'new' END AS change_kind
FROM deliveries d LEFT JOIN archive_objects stored USING (s3_key)
WINDOW arrival AS (PARTITION BY s3_key ORDER BY landed_at, source_id)
"""


def archive_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all landed payloads and return the manifest, classifying each delivery as new, changed or unchanged."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    archive_files(warehouse, _read_deliveries(inputs))
    return reports.classify_overwrites(
        warehouse[ARCHIVE_MANIFEST].read(), inputs[ARCHIVE_OBJECTS]
    ).selectExpr(
        "feed",
        "file_id AS source_id",
        "s3_key",
        "size_bytes",
        "file_checksum",
        "is_current",
        "change_kind",
    )


LIST_RAW_FILES_SQL = f"""
WITH {_FEEDS_CTE}
SELECT s3_key, {to_utc_sql("modified_at")} AS modified_at, octet_length(payload) AS size_bytes, feed
FROM archive_objects LEFT JOIN feeds ON starts_with(s3_key, prefix)
"""


def list_raw_files(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """List all archived files, including empty ones, with their modification time, size and feed."""
    feed_expr = f"{archive_keys.feed_from_key('s3_key')} AS feed"
    return _read_archive_objects(spark, folder, archive_folder).selectExpr(
        "* EXCEPT (payload)", feed_expr
    )


def parse_archive_path(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Parse the feed, marketplace, period and IDs from each archive key."""
    return archive_keys.with_key_parts(
        _read_archive_objects(spark, folder, archive_folder).select("s3_key")
    )


FILE_CHECKSUM_SQL = (
    "SELECT s3_key, sha256(payload) AS file_checksum FROM archive_objects"
)


def file_checksum(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Compute the SHA-256 checksum of each archived file."""
    checksum_expr = f"{payloads.file_checksum('payload')} AS file_checksum"
    return _read_archive_objects(spark, folder, archive_folder).selectExpr(
        "s3_key", checksum_expr
    )


SYNTHETIC_REPORT_ID_SQL = f"""
SELECT s3_key, 's3:' || replace(string_split(s3_key, '/')[-1], '.json.gz', '') AS report_id
FROM archive_objects WHERE starts_with(s3_key, '{SALES.prefix}')
"""


def synthetic_report_id(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return the synthetic report ID assigned to each archived sales file's rows during replay."""
    report_id_expr = f"{archive_keys.synthetic_report_id('s3_key')} AS report_id"
    return _read_archive_objects(spark, folder, archive_folder, SALES).selectExpr(
        "s3_key", report_id_expr
    )


def _size_label_sql(size_expr: str) -> str:
    return f"""CASE WHEN {size_expr} < 1024 THEN {size_expr} || ' B'
        WHEN {size_expr} < 1024 ** 2 THEN printf('%.1f KB', round_even({size_expr} * 10 / 1024, 0) / 10)
        WHEN {size_expr} < 1024 ** 3 THEN printf('%.1f MB', round_even({size_expr} * 10 / 1024 ** 2, 0) / 10)
        ELSE printf('%.2f GB', round_even({size_expr} * 100 / 1024 ** 3, 0) / 100) END AS size_label"""


FORMAT_SIZE_SQL = f"""
SELECT s3_key, octet_length(payload) AS size_bytes, {_size_label_sql("size_bytes")} FROM archive_objects
"""


def format_size(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return the size of each archived file in bytes and as a human-readable label."""
    size_label_expr = f"{numbers.format_size('size_bytes')} AS size_label"
    return _read_archive_objects(spark, folder, archive_folder).selectExpr(
        "s3_key", "size_bytes", size_label_expr
    )


ARCHIVE_AUDIT_SQL = f"""
WITH {_FEEDS_CTE}
SELECT coalesce(feeds.category, 'TOTAL') AS category, count(s3_key) AS files,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS total_bytes, {_size_label_sql("total_bytes")},
       files > 0 AS has_files
FROM feeds LEFT JOIN archive_objects ON starts_with(s3_key, prefix) GROUP BY ROLLUP (feeds.category)
"""


def archive_audit(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Summarize file count and total bytes per feed. Run this before a recovery to check the archive's contents."""
    return reports.archive_audit(
        _read_archive_objects(spark, folder, archive_folder, *FEEDS)
    )


LATEST_RAW_FILES_SQL = f"""
SELECT (row_number() OVER (ORDER BY modified_at DESC, s3_key))::INT AS recency_rank, s3_key,
       strftime({to_utc_sql("modified_at")}, '%Y-%m-%d %H:%M') AS modified_minute, octet_length(payload) AS size_bytes,
       {_size_label_sql("size_bytes")}
FROM archive_objects WHERE starts_with(s3_key, '{SALES.prefix}') QUALIFY recency_rank <= 5
"""


def latest_raw_files(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return the five most recently archived sales files."""
    return reports.get_latest_raw_files(
        _read_archive_objects(spark, folder, archive_folder, SALES)
    )


VERIFY_ARCHIVE_CHECKSUMS_SQL = f"""
SELECT s3_key, logged_checksum, sha256(payload) AS stored_checksum,
       CASE WHEN payload IS NULL THEN 'missing' WHEN logged_checksum IS NULL THEN 'unlogged'
            WHEN logged_checksum = stored_checksum THEN 'intact' ELSE 'altered' END AS verdict
FROM archive_objects FULL JOIN (
    SELECT s3_key, arg_max(file_checksum, seq) AS logged_checksum
    FROM job_events WHERE s3_key IS NOT NULL AND file_checksum IS NOT NULL GROUP BY ALL
) USING (s3_key)
WHERE logged_checksum IS NOT NULL OR starts_with(s3_key, '{SALES.prefix}') OR starts_with(s3_key, '{INVENTORY.prefix}')
"""


def verify_archive_checksums(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Verify archived files against the job log's checksums, flagging missing, altered and unlogged files."""
    return reports.verify_archive_checksums(
        _read_archive_objects(spark, folder, archive_folder),
        Inputs(spark, folder)[JOB_EVENTS],
    )


def replay_sales(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild and return the sales staging table using only the archive."""
    warehouse, _ = create_scratch_warehouse(spark, folder)
    result = recovery.replay_sales(
        warehouse, _resolve_archive(spark, folder, archive_folder), run_at
    )
    return result.inserted.selectExpr(*SALES_COLUMNS, "report_id", "s3_key")


def load_summary(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return file and row counts for a dry run of a sales replay into an empty table."""
    parsed = parse_archived_sales(
        _read_archive_objects(spark, folder, archive_folder, SALES)
    ).materialized()
    return reports.load_summary(
        parsed.files, parsed.rows.select(*SALES_WEEK_KEY).distinct()
    )


def first_failures(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return the first 20 files that a replay cannot load, with a count of the remaining failures."""
    file_statuses = parse_archived_sales(
        _read_archive_objects(spark, folder, archive_folder, SALES)
    ).files
    return reports.first_failures(
        materialize(file_statuses.select("s3_key", "reason").dropna(), "failures")
    )


def reconcile_replay_with_staging(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Return the discrepancies between an archive replay and the sales staging table."""
    archived_sales = parse_archived_sales(
        _read_archive_objects(spark, folder, archive_folder, SALES)
    ).rows
    return reconciliation.reconcile_replay_with_staging(
        archived_sales, Inputs(spark, folder)[STG_SALES]
    )


def replay_inventory(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild and return the inventory staging table using only the archive."""
    warehouse, _ = create_scratch_warehouse(spark, folder)
    result = recovery.replay_inventory(
        warehouse, _resolve_archive(spark, folder, archive_folder), run_at
    )
    return result.inserted.selectExpr(*INVENTORY_COLUMNS, "report_id", "s3_key")


def replay_product_identity(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild and return the product dimension, including SKUs, using only archived catalog and listings files."""
    warehouse, _ = create_scratch_warehouse(spark, folder)
    products = recovery.replay_product_identity(
        warehouse, _resolve_archive(spark, folder, archive_folder), run_at
    )
    return products.selectExpr(
        "asin", "marketplace", "product_id", "sku", *PRODUCT_ATTRIBUTE_COLUMNS
    )


def rebuild_warehouse(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild the entire warehouse from the archive and return its totals per marketplace."""
    warehouse, _ = create_scratch_warehouse(spark, folder)
    return recovery.rebuild_warehouse(
        warehouse, _resolve_archive(spark, folder, archive_folder), run_at
    )
