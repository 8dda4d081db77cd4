"""Read the raw archive as a source, converting archived files back to the input table schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CATALOG, INVENTORY, LISTINGS, SALES, Feed
from tillhouse.functions.archive_keys import with_key_parts
from tillhouse.functions.numbers import hashed_id
from tillhouse.functions.payloads import file_checksum, is_gzip
from tillhouse.operators.merges import last_per_key
from tillhouse.schemas import PRODUCT_KEY
from tillhouse.sources.folders import list_folder, with_payloads
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.sales_reports import flatten_sales_reports, read_sales_reports

# An archive directory path, or a DataFrame with one row per archived file.
Archive = DataFrame | str

# Sort orders for deduplicating archived rows that share a key.
SALES_REPLAY_ORDER = ("s3_key", "row_pos")
ARCHIVE_ARRIVAL_ORDER = ("landed_at", "s3_key", "row_pos")

FILE_METADATA_COLUMNS = ("s3_key", "modified_at", "size_bytes")
# The id includes `modified_at`, so an overwritten file counts as a new delivery.
DELIVERY_ID_EXPR = hashed_id("s3_key", "modified_at")


def list_archive(spark: SparkSession, archive: Archive, *feeds: Feed) -> DataFrame:
    """Return the `FILE_METADATA_COLUMNS` of each archived file, optionally filtered to `feeds`.

    Listing a directory does not open any files.
    """
    if isinstance(archive, DataFrame):
        return read_archive(spark, archive, *feeds).select(*FILE_METADATA_COLUMNS)
    return list_folder(spark, archive, [feed.prefix for feed in feeds] or [""])


def open_listed(archive: Archive, listing: DataFrame) -> DataFrame:
    """Read the `FILE_METADATA_COLUMNS` and `payload` of the files in `listing`, a subset of `list_archive` output."""
    if isinstance(archive, DataFrame):
        return read_archive(listing.sparkSession, archive).join(
            listing.select("s3_key"), "s3_key", "left_semi"
        )
    return with_payloads(listing.select(*FILE_METADATA_COLUMNS), archive)


def read_archive(spark: SparkSession, archive: Archive, *feeds: Feed) -> DataFrame:
    """Read the `FILE_METADATA_COLUMNS` and `payload` of each archived file, optionally filtered to `feeds`."""
    if isinstance(archive, DataFrame):
        objects = filter_by_feed_prefix(archive, *feeds) if feeds else archive
        return objects.selectExpr(
            "s3_key",
            "modified_at",
            "bigint(octet_length(payload)) AS size_bytes",
            "payload",
        )
    return open_listed(archive, list_archive(spark, archive, *feeds))


def filter_by_feed_prefix(objects: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter objects to the given feeds, using a predicate that can be pushed down to the scan."""
    return objects.filter(
        " OR ".join(f"startswith(s3_key, '{feed.prefix}')" for feed in feeds)
    )


def get_archived_files(objects: DataFrame, feed: Feed) -> DataFrame:
    """Return a report feed's objects with `is_valid` and the landed-file columns, parsed from their S3 keys."""
    return with_key_parts(filter_by_feed_prefix(objects, feed)).selectExpr(
        "* EXCEPT (modified_at, size_bytes, asin)",
        f"{DELIVERY_ID_EXPR} AS file_id",
        "start_date AS report_date",
        "string(NULL) AS document_id",
        "modified_at AS landed_at",
        f"{file_checksum('payload')} AS file_checksum",
    )


def parse_archived_sales(objects: DataFrame, plain_files: bool = False) -> ParsedFiles:
    """Parse archived `.json.gz` sales reports, and also `.json` reports if `plain_files` is set.

    A replay is stricter than a regular load: a file is also rejected if it has a `.json.gz` extension but is not
    gzipped, or if it yields no rows because it is empty or its key is invalid.
    """
    has_gzip_suffix = "endswith(s3_key, '.json.gz')"
    json_objects = objects.filter(
        f"{has_gzip_suffix} OR endswith(s3_key, '.json')"
        if plain_files
        else has_gzip_suffix
    )
    reports = read_sales_reports(get_archived_files(json_objects, SALES)).selectExpr(
        "* EXCEPT (reason)",
        f"""CASE WHEN {has_gzip_suffix} AND NOT {is_gzip("payload")} THEN 'bad_gzip'
                 WHEN reason IN ('bad_gzip', 'bad_json') THEN reason
                 WHEN NOT is_valid OR rows_parsed = 0 THEN 'no rows parsed'
                 ELSE reason END AS reason""",
    )
    return flatten_sales_reports(reports)


def with_manifest_ids(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Look up each file's `report_id` and `document_id` in the manifest by `s3_key`; unmatched files keep their ids.

    If the manifest has a `file_checksum` column, it is part of the join key. Duplicate entries resolve to the latest,
    ordered by `landed_at` and `file_id` if those columns are present.
    """
    if manifest is None:
        return files
    id_columns = ("report_id", "document_id")
    join_key, order_by = (
        [name for name in candidates if name in manifest.columns]
        for candidates in (
            ("s3_key", "file_checksum"),
            ("landed_at", "file_id", *id_columns),
        )
    )
    manifest_ids = last_per_key(manifest, join_key, order_by).selectExpr(
        *join_key, "struct(report_id, document_id) AS known"
    )
    return files.join(manifest_ids, join_key, "left").selectExpr(
        "* EXCEPT (known, report_id, document_id)",
        *(f"coalesce(known.{name}, {name}) AS {name}" for name in id_columns),
    )


def recover_manifest(landed_files: DataFrame, job_events: DataFrame) -> DataFrame:
    """Rebuild a missing manifest from the latest landed file per key and checksum, falling back to job events."""
    manifest_columns = ("s3_key", "file_checksum", "report_id", "document_id")
    event_entries = job_events.select(*manifest_columns, "seq").dropna()
    all_entries = landed_files.select(
        *manifest_columns, "landed_at", "file_id"
    ).unionByName(event_entries, allowMissingColumns=True)
    return last_per_key(
        all_entries, ["s3_key", "file_checksum"], ["landed_at", "file_id", "seq"]
    ).select(*manifest_columns)


def to_report_files(objects: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Convert files in the archive layout to the `report_files` schema so that the regular loads can ingest them.

    S3 keys contain neither a document id nor a sales report id. Unless `manifest` supplies them, they default to the
    checksum and the file name, respectively.
    """
    files = with_key_parts(
        filter_by_feed_prefix(objects, SALES, INVENTORY, LISTINGS)
    ).filter("is_valid")
    files = files.selectExpr(
        "*",
        f"{file_checksum('payload')} AS file_checksum",
        "file_checksum AS document_id",
    )
    return with_manifest_ids(files, manifest).selectExpr(
        f"{DELIVERY_ID_EXPR} AS file_id",
        "feed",
        "marketplace",
        "start_date AS report_date",
        "report_id",
        "document_id",
        "modified_at AS landed_at",
        "payload",
    )


def to_catalog_responses(objects: DataFrame) -> DataFrame:
    """Convert catalog documents in the archive layout to the `catalog_responses` schema."""
    documents = with_key_parts(filter_by_feed_prefix(objects, CATALOG)).filter(
        "is_valid"
    )
    return documents.selectExpr(
        f"{DELIVERY_ID_EXPR} AS response_id",
        *PRODUCT_KEY,
        "modified_at AS fetched_at",
        "string(payload) AS payload",
    )
