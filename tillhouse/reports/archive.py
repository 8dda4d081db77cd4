"""Reports on the contents and integrity of the raw archive. `objects` comes from `sources.archive.read_archive`."""

from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS, INVENTORY, LISTINGS, SALES
from tillhouse.functions.archive_keys import feed_from_key
from tillhouse.functions.dates import format_utc_minute
from tillhouse.functions.numbers import format_size, sum_or_zero
from tillhouse.functions.payloads import file_checksum
from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.operators.ordered import OrderingSpec, top_ranked
from tillhouse.sources.archive import filter_by_feed_prefix
from tillhouse.sources.inventory_reports import INVENTORY_HEADERS
from tillhouse.sources.listings_reports import LISTINGS_HEADERS
from tillhouse.sources.tsv import read_tsv_headers


def _compute_stored_checksums(objects: DataFrame) -> DataFrame:
    """Compute each file's checksum at read time, so that joins never shuffle the payloads."""
    return objects.selectExpr(
        "s3_key", f"{file_checksum('payload')} AS stored_checksum"
    )


def archive_audit(objects: DataFrame) -> DataFrame:
    """Return file and byte counts for each of the four feeds, including empty feeds, plus a total row."""
    placeholder_rows = objects.sparkSession.sql(
        f"VALUES {comma_separated(f'({literal(feed.name)}, NULL)' for feed in FEEDS)}"
    )
    title_expr = f"decode(feed, {comma_separated(f'{literal(feed.name)}, {literal(feed.title)}' for feed in FEEDS)})"
    return (
        filter_by_feed_prefix(objects, *FEEDS)
        .selectExpr(f"{feed_from_key('s3_key')} AS feed", "size_bytes")
        .union(placeholder_rows)
        .selectExpr(f"explode(array({title_expr}, 'TOTAL')) AS category", "size_bytes")
        .groupBy("category")
        .agg(
            *aliased_columns(
                files="count(size_bytes)", total_bytes=sum_or_zero("size_bytes")
            )
        )
        .selectExpr(
            "*", f"{format_size('total_bytes')} AS size_label", "files > 0 AS has_files"
        )
    )


def get_latest_raw_files(objects: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently modified sales files, as a freshness check on the archive."""
    file_metadata = filter_by_feed_prefix(objects, SALES).drop("payload")
    return top_ranked(
        file_metadata, ("-unix_micros(modified_at)", "s3_key"), limit, "recency_rank"
    ).selectExpr(
        "recency_rank",
        "s3_key",
        f"{format_utc_minute('modified_at')} AS modified_minute",
        "size_bytes",
        f"{format_size('size_bytes')} AS size_label",
    )


def classify_overwrites(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Compare each manifest file with the version it overwrites, and flag the latest file per key as `is_current`.

    `change_kind` is 'new', 'same' or 'changed'. `objects` is the state of the archive before these files landed.
    """
    landing_order = OrderingSpec(("s3_key",), ("landed_at", "file_id"))
    prior_checksum = "coalesce(previous_file_checksum, stored_checksum)"
    return (
        landing_order.scan(landing_order.sliced(manifest), neighbours=["file_checksum"])
        .join(_compute_stored_checksums(objects), "s3_key", "left")
        .selectExpr(
            *manifest.columns,
            "next_file_checksum IS NULL AS is_current",
            f"nvl2({prior_checksum}, IF({prior_checksum} = file_checksum, 'same', 'changed'), 'new') AS change_kind",
        )
    )


def verify_archive_checksums(objects: DataFrame, events: DataFrame) -> DataFrame:
    """Classify logged files and archived sales and inventory files as 'intact', 'altered', 'missing' or 'unlogged'."""
    logged_checksums = (
        events.filter("s3_key IS NOT NULL AND file_checksum IS NOT NULL")
        .groupBy("s3_key")
        .agg(*aliased_columns(logged_checksum="max_by(file_checksum, seq)"))
    )
    return (
        logged_checksums.join(_compute_stored_checksums(objects), "s3_key", "full")
        .filter(
            f"logged_checksum IS NOT NULL OR {feed_from_key('s3_key')} IN ('{SALES.name}', '{INVENTORY.name}')"
        )
        .selectExpr(
            "*",
            """CASE WHEN stored_checksum IS NULL THEN 'missing'
                    WHEN logged_checksum IS NULL THEN 'unlogged'
                    WHEN stored_checksum = logged_checksum THEN 'intact' ELSE 'altered' END AS verdict""",
        )
    )


def load_summary(file_results: DataFrame, inserted_rows: DataFrame) -> DataFrame:
    """Summarize a replay in one row. `ok` is true only if at least one file was processed and none failed."""
    totals = file_results.agg(
        *aliased_columns(
            files_processed="count(*)",
            files_succeeded="count_if(reason IS NULL)",
            files_failed="count(reason)",
            rows_parsed=sum_or_zero("IF(reason IS NULL, rows_parsed, 0)"),
        )
    )
    return totals.withColumn(
        "rows_inserted", inserted_rows.selectExpr("count(*)").scalar()
    ).selectExpr(
        "*",
        "rows_parsed - rows_inserted AS duplicates_skipped",
        "files_processed > 0 AND files_failed = 0 AS ok",
    )


def first_failures(file_results: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` failed files in key order, with their reasons and the count of remaining failures."""
    failures = file_results.filter("reason IS NOT NULL").select("s3_key", "reason")
    remaining_count = failures.selectExpr(f"greatest(count(*) - {limit}, 0)").scalar()
    return top_ranked(failures, ("s3_key",), limit, "failure_rank").withColumn(
        "more_failures", remaining_count
    )


def report_header_drift(files: DataFrame) -> DataFrame:
    """Return the distinct headers of landed inventory and listings reports, with the expected columns each is missing.

    A missing column does not fail a load: it silently produces nulls, or no rows if it is the SKU column.
    """
    inventory_columns, listings_columns = (
        f"array({comma_separated(map(literal, sorted(headers.values())))})"
        for headers in (INVENTORY_HEADERS, LISTINGS_HEADERS)
    )
    expected_columns = (
        f"IF(feed = '{LISTINGS.name}', {listings_columns}, {inventory_columns})"
    )
    return (
        read_tsv_headers(files)
        .filter("header IS NOT NULL")
        .selectExpr(
            "*",
            "array_join(header, '\\t') AS header_line",
            f"array_join(array_except({expected_columns}, header), ',') AS missing_columns",
        )
        .groupBy("feed", "header_line", "missing_columns")
        .agg(
            *aliased_columns(
                files="count(*)",
                marketplace_count="count(DISTINCT marketplace)",
                first_date="min(report_date)",
                last_date="max(report_date)",
            )
        )
    )
