"""Common result of all report readers: rows from valid files and a parse status per file, computed in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.joins import broadcast_size_sql
from tillhouse.scratch import materialize_observed

# Only rejected files keep their payload after parsing, so that it can be quarantined.
REJECTED_PAYLOAD_EXPR = "IF(reason IS NULL, NULL, payload) AS payload"


def ensure_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition the files across all cores if the scan has too few partitions.

    Spark sizes scan tasks by bytes on disk, but one megabyte of compressed reports can mean a second of parsing or a
    thousand files to write. Large inputs already have enough splits and are not shuffled. Counting partitions would
    trigger any shuffle in `files_df`, so apply joins after this call.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.isStreaming or 2 * files_df.rdd.getNumPartitions() > num_cores
        else files_df.repartition(num_cores)
    )


@dataclass(frozen=True)
class ParseStats:
    """Metrics observed while materializing parsed files: file counts by status, distinct dates and key size in bytes.

    If requested, `marketplaces` lists the marketplaces with at least one accepted file.
    """

    accepted: int
    rejected: int
    dates: list[date]
    key_bytes: int
    marketplaces: list[str] | None = None


@dataclass(frozen=True)
class ParsedFiles:
    """Parser output. `lines` has one row per record, plus one with a null `row_pos` per rejected or empty file.

    Every line includes its file's columns. `is_row` is the SQL predicate that selects the lines to load. `tally` holds
    the parse statistics once the lines are materialized.
    """

    lines: DataFrame
    file_columns: tuple[str, ...]
    is_row: str = "row_pos IS NOT NULL"
    tally: ParseStats | None = None

    @property
    def files(self) -> DataFrame:
        """One row per file, with `reason` (null if accepted) and `rows_parsed` (null if rejected)."""
        return self.lines.filter("row_pos = 0 OR row_pos IS NULL").selectExpr(
            *self.file_columns
        )

    @property
    def rows(self) -> DataFrame:
        return self.lines.filter(self.is_row)

    def materialized(
        self,
        date_expr: str = "date(NULL)",
        key: Sequence[str] = (),
        names: bool = False,
    ) -> "ParsedFiles":
        """Materialize the parsed lines for reuse, collecting statistics on `date_expr` and the `key` columns.

        Set `names` to also collect the marketplace names, but only when their cardinality is known to be low.
        """
        is_first_line = "coalesce(row_pos, 0) = 0"
        optional_metrics = (
            {
                "marketplaces": f"collect_set(IF({is_first_line} AND reason IS NULL, marketplace, NULL))"
            }
            if names
            else {}
        )
        lines_df, metrics = materialize_observed(
            self.lines,
            "parsed",
            accepted=f"count_if({is_first_line} AND reason IS NULL)",
            rejected=f"count_if({is_first_line} AND reason IS NOT NULL)",
            dates=f"sort_array(collect_set({date_expr}))",
            key_bytes=broadcast_size_sql(*key),
            **optional_metrics,
        )
        return replace(self, lines=lines_df, tally=ParseStats(**vars(metrics)))
