"""Read input tables from a folder, where each table is a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feed
from tillhouse.functions.archive_keys import report_key
from tillhouse.functions.payloads import file_checksum
from tillhouse.functions.sql import comma_separated, literal
from tillhouse.schemas import REPORT_FILES, TableSpec


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def reports(self, *feeds: Feed) -> DataFrame:
        """Return the landed report files for the given feeds. See `get_landed_reports`."""
        return get_landed_reports(self[REPORT_FILES], *feeds)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        # By default Spark would ignore a file that is copied in with a modification time over a week old.
        reader = self.spark.readStream.schema(spec.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a folder; a glob may also match a single file.
        return reader.parquet(f"{self.folder}/{{{spec.name}.parquet}}")


def get_landed_reports(report_files_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter report files to the given feeds and add the archive key and checksum used for row-level lineage."""
    return report_files_df.filter(
        f"feed IN ({comma_separated(literal(feed.name) for feed in feeds)})"
    ).selectExpr(
        "*", f"{report_key()} AS s3_key", f"{file_checksum('payload')} AS file_checksum"
    )
