"""Versioned Parquet tables stored under a root directory on any file system that Spark can write to.

Plain Parquet has no MERGE, and an in-place overwrite loses rows if the job fails partway. Each batch is therefore
written to a new folder and committed through a small version file listing the table's folders. As a result, writes are
atomic, a merge can read the table it overwrites, and a DataFrame stays pinned to the snapshot it was read from.
Data is never deleted. A write that conflicts with a concurrent commit fails, unless it is an append to a `shared` table.
"""

import json
import threading
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import comma_separated, literal
from tillhouse.schemas import TableSpec, typed
from tillhouse.sources.hadoop import HadoopFileSystem, UniqueFolder

# Compaction thresholds: maximum folders per partition (or unpartitioned table), and maximum upsert batches.
MAX_FOLDERS, MAX_UPSERTS = 64, 16
_OPEN = "is_open"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


@dataclass(frozen=True)
class TableVersion:
    """Snapshot metadata: the table's data folders, plus an optional adopted table minus its overwritten partitions.

    Rows in each `upserts` batch supersede all earlier rows with the same key. A derived table can use `built_from` to
    record which `batches` of its source table it has processed.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    replaced_dates: list[str] = field(default_factory=list)
    built_from: list[str] | None = None
    replaced_open_dates: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)

    @property
    def batches(self) -> list[str]:
        managed_batches = sorted({folder.partition("/")[0] for folder in self.folders})
        return [self.adopted, *managed_batches] if self.adopted else managed_batches

    def dates_beyond(
        self, processed_batches: Collection[str] | None
    ) -> list[date] | None:
        """Return the partition dates with rows from unprocessed batches, or None if any date could be affected."""
        processed = set(processed_batches or ())
        if processed_batches is None or (
            self.adopted and self.adopted not in processed
        ):
            return None
        return sorted(
            {
                _parse_partition_date(folder)
                for folder in self.folders
                if folder.partition("/")[0] not in processed
            }
        )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _prune_partitions(
    folders: Sequence[str], dates: Collection[date] | None, only_open: bool
) -> list[str]:
    date_set = set(dates or ())
    matching = (
        folders
        if dates is None
        else [
            folder
            for folder in folders
            if date_set and _parse_partition_date(folder) in date_set
        ]
    )
    return [
        folder for folder in matching if not only_open or f"/{_OPEN}=true/" in folder
    ]


class Table:
    """A versioned Parquet table. Threads within a job synchronize on its `lock`."""

    def __init__(
        self, spark: SparkSession, files: HadoopFileSystem, root: str, spec: TableSpec
    ):
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.lock = threading.RLock()
        self._spark = spark
        self._files = files
        self._seen = TableVersion()

    def exists(self) -> bool:
        return self._seen.number > 0 or self._files.exists(self._version_file(1))

    def version(self) -> TableVersion:
        """Return the latest version, listing the versions folder only if the cached version is stale."""
        if self._files.exists(self._version_file(self._seen.number + 1)):
            latest_file = max(
                name
                for name in self._files.names(f"{self.path}/_versions")
                if name.endswith(".json")
            )
            self._seen = TableVersion(
                **json.loads(self._files.read(f"{self.path}/_versions/{latest_file}"))
            )
        if not self._seen.number:
            raise MissingTableError(
                f"Table {self.spec.name} does not exist at {self.path}; set up the warehouse."
            )
        return self._seen

    def create(self, adopt: str | None = None) -> "Table":
        """Create the table if it does not exist, either empty or backed by the external Parquet table at `adopt`.

        An adopted table is never copied or modified, and must remain at its original path.
        """
        with self.lock:
            if not self.exists():
                self._commit(
                    TableVersion(adopted=adopt and self._files.qualified(adopt))
                )
        return self

    def create_from(self, rows: DataFrame) -> "Table":
        """Atomically create the table from a copy of `rows` if it does not exist."""
        with self.lock:
            if not self.exists():
                self._commit(TableVersion(folders=self._write(rows)))
        return self

    def read(
        self,
        dates: Collection[date] | None = None,
        marketplace: str | None = None,
        only_open: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by date, marketplace or open status.

        Pruned partitions are not listed.
        """
        version = self.version()
        folders = _prune_partitions(version.folders, dates, only_open)
        dfs = [self._scan(folders)] if folders or not version.adopted else []
        if version.adopted:
            is_replaced = f"{self.on_dates(version.replaced_dates)} OR {self.on_dates(version.replaced_open_dates, True)}"
            adopted_df = self._spark.read.schema(self.spec.ddl).parquet(version.adopted)
            adopted_df = adopted_df.filter(
                f"{self.on_dates(dates, only_open)} AND NOT ({is_replaced})"
            )
            dfs.append(self._conform(adopted_df) if self.spec.derived else adopted_df)
        df = reduce(DataFrame.union, dfs)
        if version.upserts:
            upserts_df = (
                self._newest(version.upserts)
                if len(version.upserts) > 1
                else self._scan(version.upserts)
            )
            df = (
                df.join(upserts_df, list(self.spec.key), "left_anti")
                .select(*upserts_df.columns)
                .union(upserts_df)
            )
        return (
            df
            if marketplace is None
            else df.filter(f"marketplace = {literal(marketplace)}")
        )

    def append(self, rows: DataFrame, one_date: bool = False) -> DataFrame:
        """Append `rows` and return them as stored, so `count()` reflects what was written. An empty batch is a no-op."""
        start_version = self.version()
        folders = self._write(rows, one_date=one_date)
        if folders:
            with self.lock:
                base_version = self.version() if self.spec.shared else start_version
                self._commit(
                    replace(base_version, folders=base_version.folders + folders)
                )
                self._compact()
        return self._scan(folders)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows` using merge-on-read: supersede all stored rows with matching keys without rewriting the rest.

        Intended for unpartitioned tables with non-null keys.
        """
        with self.lock:
            base_version = self.version()
            if not base_version.batches:
                self.replace(rows)
            elif folders := self._write(rows):
                self._commit(
                    replace(base_version, upserts=base_version.upserts + folders)
                )
                if len(base_version.upserts) >= MAX_UPSERTS:
                    self.replace(self.read())

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[date] | None = None,
        *,
        one_date: bool = False,
        only_open: bool = False,
        flags: Sequence[str] = (),
        built_from: list[str] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table, or only the given date partitions, and return the written rows.

        `only_open` limits the overwrite to the open rows of those partitions.
        `one_date` indicates that all rows have the same date, which avoids the shuffle by partition date.
        `flags` names boolean columns, such as "this row changed", that are returned with the written rows but are not
        part of the table schema; they let a job report its changes without recomputing the merge.
        """
        with self.lock:
            base_version = self.version()
            folders = self._write(rows, flags, one_date)
            if dates is None:
                new_version = TableVersion(
                    base_version.number, folders, built_from=built_from
                )
            else:
                retained_folders = set(base_version.folders) - set(
                    _prune_partitions(base_version.folders, dates, only_open)
                )
                new_version = replace(
                    base_version,
                    folders=sorted([*retained_folders, *folders]),
                    built_from=built_from,
                )
                if base_version.adopted:
                    field_name = (
                        "replaced_open_dates" if only_open else "replaced_dates"
                    )
                    new_version = replace(
                        new_version,
                        **{
                            field_name: sorted(
                                {*getattr(base_version, field_name), *map(str, dates)}
                            )
                        },
                    )
            if new_version != base_version:
                self._commit(new_version)
                self._compact()
        return self._scan(folders, flags)

    def dates_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition dates in `rows`. Dates have low cardinality, so collecting them is safe."""
        return sorted(
            day for (day,) in rows.select(self.spec.partition_date).distinct().collect()
        )

    def on_dates(
        self, dates: Collection[date | str] | None, only_open: bool = False
    ) -> str:
        """Build a SQL predicate for the given partition dates (all if None), optionally limited to open rows."""
        date_literals = comma_separated(f"DATE '{day}'" for day in dates or ())
        date_predicate = (
            f"{self.spec.partition_date} IN ({date_literals})"
            if dates
            else str(dates is None)
        )
        return (
            f"({date_predicate} AND ({self.spec.open_rows or False}))"
            if only_open
            else f"({date_predicate})"
        )

    def unused_folders(self) -> list[str]:
        """List the folders of overwritten or uncommitted batches. These are safe to delete while no job is running."""
        referenced_folders = {*self.version().folders, *self.version().upserts}
        batches = [
            name for name in self._files.names(self.path) if name.startswith("batch=")
        ]
        folders = [
            folder for batch in batches for folder in self._partitions(batch) or [batch]
        ]
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in referenced_folders
        ]

    def _newest(self, upserts: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest upsert batch that contains the key."""
        numbered_dfs = (
            self._scan([folder]).selectExpr("*", f"{i} AS _number")
            for i, folder in enumerate(upserts)
        )
        rank_expr = f"rank() OVER (PARTITION BY {comma_separated(self.spec.key)} ORDER BY _number DESC) AS _rank"
        return (
            reduce(DataFrame.union, numbered_dfs)
            .selectExpr("*", rank_expr)
            .filter("_rank = 1")
            .drop("_number", "_rank")
        )

    def _compact(self) -> None:
        """Compact partitions that exceed `MAX_FOLDERS`. After a commit conflict, the next write retries."""
        version = self._seen
        folder_counts = Counter(folder.partition("/")[2] for folder in version.folders)
        folders_to_compact = [
            folder
            for folder in version.folders
            if folder_counts[folder.partition("/")[2]] > MAX_FOLDERS
        ]
        if folders_to_compact:
            compacted_folders = self._write(self._scan(folders_to_compact))
            with suppress(FileExistsError):
                self._commit(
                    replace(
                        version,
                        folders=sorted(
                            {*version.folders, *compacted_folders}
                            - set(folders_to_compact)
                        ),
                    )
                )

    def _conform(self, rows: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
        """Cast `rows` to the table schema, computing derived columns and filling missing columns with null."""
        source_exprs = {name: name for name in rows.columns} | self.spec.derived
        cast_exprs = (
            f"CAST({source_exprs.get(name, 'NULL')} AS {dtype}) {name}"
            for name, dtype in self.spec.columns.items()
        )
        return rows.selectExpr(*cast_exprs, *flags)

    def _write(
        self, rows: DataFrame, flags: Sequence[str] = (), one_date: bool = False
    ) -> list[str]:
        """Write a batch to a unique folder and return its data folders. The folder is removed if the batch is empty."""
        batch = UniqueFolder(self._files, f"{self.path}/batch=b")
        rows = self._conform(rows, flags)
        date_col = self.spec.partition_date
        if date_col:
            partition_cols = [_OPEN, date_col] if self.spec.open_rows else [date_col]
            rows = (
                rows.selectExpr("*", f"{self.spec.open_rows} AS {_OPEN}")
                if self.spec.open_rows
                else rows
            )
            # Rebalancing splits large partitions and merges small ones; sorting enables data skipping by marketplace.
            output_df = rows if one_date else rows.hint("rebalance", *partition_cols)
            output_df.sortWithinPartitions(
                *partition_cols, "marketplace"
            ).write.partitionBy(*partition_cols).parquet(batch.path)
            folders = self._partitions(batch.name)
        else:
            rows.write.parquet(batch.path)
            folders = [batch.name] if self._files.has_rows(batch.path) else []
        if not folders:
            batch.discard()
        return folders

    def _partitions(self, folder: str) -> list[str]:
        subfolders = [
            f"{folder}/{name}"
            for name in self._files.names(f"{self.path}/{folder}")
            if "=" in name
        ]
        has_date_partitions = not self.spec.open_rows or _OPEN in folder
        return (
            subfolders
            if has_date_partitions
            else [
                leaf for subfolder in subfolders for leaf in self._partitions(subfolder)
            ]
        )

    def _scan(self, folders: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
        read_spec = TableSpec(
            self.spec.name, self.spec.columns | typed("boolean", *flags)
        )
        if not folders:
            null_exprs = comma_separated(
                f"CAST(NULL AS {dtype}) {name}"
                for name, dtype in read_spec.columns.items()
            )
            return self._spark.sql(f"SELECT {null_exprs} LIMIT 0")
        reader = self._spark.read.schema(read_spec.ddl).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*read_spec.columns)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010}.json"

    def _commit(self, pending_version: TableVersion) -> None:
        version = replace(pending_version, number=pending_version.number + 1)
        self._files.create(
            self._version_file(version.number), json.dumps(asdict(version)).encode()
        )
        self._seen = version


class Warehouse:
    """Provides access to the tables under `root` and the raw archive, which defaults to `root/archive`."""

    def __init__(
        self, spark: SparkSession, root: str, archive_folder: str | None = None
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self._tables: dict[str, Table] = {}
        self.root = self._files.qualified(root)
        self.archive_folder = (
            self._files.qualified(archive_folder)
            if archive_folder
            else f"{self.root}/archive"
        )

    def __getitem__(self, spec: TableSpec) -> Table:
        return self._tables.setdefault(
            spec.name, Table(self.spark, self._files, self.root, spec)
        )

    def create(self, *specs: TableSpec) -> "Warehouse":
        """Create an empty table for each spec whose table does not exist."""
        for spec in specs:
            self[spec].create()
        return self

    def create_archive(self) -> None:
        """Create the default archive folder. A custom folder is not created, so a misconfigured path is not masked."""
        if self.archive_folder == f"{self.root}/archive":
            self._files.make_folder(self.archive_folder)

    def require(self, *specs: TableSpec) -> None:
        """Fail fast with `MissingTableError` if any of the tables is missing."""
        missing_tables = [spec.name for spec in specs if not self[spec].exists()]
        if missing_tables:
            raise MissingTableError(
                f"The warehouse at {self.root} lacks {comma_separated(missing_tables)}; set it up first."
            )
