"""Archive the raw bytes of delivered files and quarantine invalid files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.feeds import CATALOG
from tillhouse.functions.archive_keys import catalog_key
from tillhouse.functions.payloads import file_checksum
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import broadcast_size_sql, broadcast_if_small
from tillhouse.operators.merges import last_per_key, rows_to_insert
from tillhouse.schemas import ARCHIVE_MANIFEST, QUARANTINE
from tillhouse.sources.folders import write_payloads
from tillhouse.sources.parsed import ParsedFiles, ensure_parallelism
from tillhouse.sources.warehouse import Warehouse

# Aggregates for `FileStats`. A job can collect them as observed metrics during a write it already performs.
FILE_STATS_AGGREGATES = {
    "id_bytes": broadcast_size_sql(),
    "first_micros": "coalesce(min(unix_micros(landed_at)), 0)",
}


@dataclass(frozen=True)
class FileStats:
    """Statistics for a batch of files: the size of their ids (0 for an empty batch) and the earliest landing time."""

    id_bytes: int
    first_micros: int

    def reaches(self, timestamp_column: str) -> str:
        """Return a SQL predicate matching timestamps at or after the earliest landing time."""
        return f"{timestamp_column} >= timestamp_micros({self.first_micros})"


def responses_to_files(responses: DataFrame) -> DataFrame:
    """Map catalog responses to the landed-file schema so they can be archived and quarantined like files."""
    return responses.selectExpr(
        "* EXCEPT (response_id, fetched_at, payload)",
        "response_id AS file_id",
        f"'{CATALOG.name}' AS feed",
        "fetched_at AS landed_at",
        "binary(payload) AS payload",
        f"{catalog_key()} AS s3_key",
        f"{file_checksum('payload')} AS file_checksum",
    )


def archive_files(
    warehouse: Warehouse, files: DataFrame, file_stats: FileStats | None = None
) -> None:
    """Write the payloads of files missing from the manifest to their archive keys, then add them to the manifest.

    Archive keys are unversioned, so only the latest delivery per key is kept. Deliveries from earlier runs are included
    in that comparison, which uses metadata only, so retrying an old file never overwrites a newer one.
    """
    manifest = warehouse[ARCHIVE_MANIFEST].create()
    key = list(ARCHIVE_MANIFEST.key)
    file_stats = file_stats or FileStats(
        *files.agg(*aliased_columns(**FILE_STATS_AGGREGATES)).first()
    )
    if not file_stats.id_bytes:
        return
    delivery_columns = (*key, "s3_key", "landed_at")
    archived = (
        manifest.read()
        .filter(file_stats.reaches("landed_at"))
        .selectExpr(*delivery_columns, "false AS is_new")
    )
    deliveries = archived.union(files.selectExpr(*delivery_columns, "true"))
    latest = last_per_key(deliveries, ["s3_key"], ["landed_at", "file_id"]).selectExpr(
        "*", "true AS is_current"
    )
    new_deliveries = (
        latest.union(deliveries.selectExpr("*", "false"))
        .groupBy(*key)
        .agg(
            *aliased_columns(
                is_new="bool_and(is_new)", is_current="bool_or(is_current)"
            )
        )
        .filter("is_new")
    )
    entries = (
        ensure_parallelism(files)
        .join(broadcast_if_small(new_deliveries, file_stats.id_bytes), key)
        .selectExpr(
            "* EXCEPT (payload)",
            "octet_length(payload) AS size_bytes",
            "IF(is_current, payload, NULL) AS payload",
        )
    )
    manifest.append(write_payloads(entries, warehouse.archive_folder))


def quarantine_files(warehouse: Warehouse, file_results: DataFrame) -> None:
    """Quarantine each file that has a rejection `reason`, along with its payload. Retries add no duplicates."""
    quarantine = warehouse[QUARANTINE].create()
    quarantine.append(
        rows_to_insert(
            quarantine.read(), file_results.filter("reason IS NOT NULL"), QUARANTINE.key
        )
    )


def quarantine_rejected(warehouse: Warehouse, parsed: ParsedFiles) -> None:
    """Run `quarantine_files` on materialized files, skipping the read if none were rejected."""
    warehouse.create(QUARANTINE)
    if parsed.tally.rejected:
        quarantine_files(warehouse, parsed.files)
