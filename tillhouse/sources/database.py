"""Relational database source and sink for any DB-API driver whose database supports `ON CONFLICT`.

Spark's JDBC sink can only insert, so a task retried after executor loss would write duplicate rows. Here each task
either upserts or transactionally replaces its own shards; both operations are idempotent.
"""

import itertools
import json
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from operator import itemgetter, length_hint
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import format_utc_timestamp
from tillhouse.functions.sql import comma_separated
from tillhouse.operators.merges import first_per_key
from tillhouse.schemas import TableSpec

# Indexed column holding a hash of each published row's key, so any number of tasks can read even, disjoint splits.
SHARD = "publish_shard"
SHARDS = 1024
ROWS_PER_STATEMENT = 200
ROWS_PER_FETCH = 10_000
ROWS_PER_COMMIT = 50_000
# Per-task buffer limits before a transaction begins: statement count and approximate characters of bound values.
STATEMENTS_AHEAD = 1000
CHARACTERS_AHEAD = 64 * 2**20
# Each task sorts its rows in this many partitions, so its sorting overlaps with other tasks' writes.
PARTS_PER_TASK = 16
# Metadata table in the target database that stores fingerprints of the published data.
FINGERPRINTS = "publish_fingerprints"

_SQL_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}
_NATIVE_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}


def _serialize_column_expr(name: str, kind: str) -> str:
    """Serialize dates, timestamps and decimals as ISO text, which all databases parse consistently."""
    if kind == "timestamp":
        return f"concat({format_utc_timestamp(name)}, '+00:00') AS {name}"
    return name if kind in _NATIVE_TYPES else f"string({name}) AS {name}"


def serialize_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the table's serialized columns, followed by the shard column."""
    column_exprs = (
        _serialize_column_expr(name, kind) for name, kind in spec.columns.items()
    )
    return rows.selectExpr(
        *column_exprs,
        f"int(pmod(xxhash64({comma_separated(spec.key)}), {SHARDS})) AS {SHARD}",
    )


class _Statement(NamedTuple):
    text: str
    values: list
    rows: int = 0


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to rows of Python values. Nulls bypass the conversion to avoid coercing integers to floats."""
    records = np.full((batch.num_rows, batch.num_columns), None, object)
    for index, column in enumerate(batch.columns):
        not_null = (
            column.is_valid().to_numpy(zero_copy_only=False)
            if column.null_count
            else slice(None)
        )
        records[not_null, index] = column.drop_null().to_numpy(zero_copy_only=False)
    return records


def _build_insert_statements(
    statement: str, placeholder: str, records: np.ndarray
) -> Iterator[_Statement]:
    """Yield multi-row INSERT statements from a template in which `{}` marks the VALUES list."""
    row_template = f"({comma_separated([placeholder] * records.shape[1])})"
    for start in range(0, len(records), ROWS_PER_STATEMENT):
        rows = records[start : start + ROWS_PER_STATEMENT]
        yield _Statement(
            statement.format(comma_separated([row_template] * len(rows))),
            rows.ravel().tolist(),
            len(rows),
        )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Split each batch at shard boundaries and yield `(shard, records)` pairs."""
    for batch in filter(len, batches):
        shards = batch[SHARD].to_numpy()
        boundaries = np.flatnonzero(np.diff(shards)) + 1
        yield from zip(
            shards[[0, *boundaries]].tolist(),
            np.split(_batch_to_records(batch), boundaries),
        )


def _execute_changes(connection, changes: Iterable[Iterable[_Statement]]) -> None:
    """Execute each change (a group of statements) atomically.

    Statements are buffered before their transaction begins, because the database may block all other tasks until it
    ends. Only a change that exceeds the buffer is generated while its transaction is open.
    """
    cursor = connection.cursor()
    pending = []
    row_count = 0
    char_count = 0

    def flush(commit: bool) -> None:
        for sql, values, _ in pending:
            cursor.execute(sql, values)
        if commit:
            connection.commit()
        pending.clear()

    for change in changes:
        in_transaction = False
        for statement in change:
            pending.append(statement)
            row_count += statement.rows
            char_count += sum(map(length_hint, statement.values))
            if len(pending) >= STATEMENTS_AHEAD or char_count >= CHARACTERS_AHEAD:
                flush(commit=False)
                in_transaction, char_count = True, 0
        if in_transaction or row_count >= ROWS_PER_COMMIT:
            flush(commit=True)
            row_count = char_count = 0
    flush(commit=True)


def _write_partitions(
    df: DataFrame,
    connect: Callable[[], Any],
    build_changes: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable[_Statement]]],
) -> None:
    """Execute the changes that `build_changes` generates for each partition. A commit may follow any change."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            _execute_changes(connection, build_changes(batches))
        yield pa.record_batch({"done": [True]})

    df.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


@dataclass(frozen=True)
class Database:
    """Database client. `connect` opens a connection in the calling process; at most `connections` are open at once."""

    connect: Callable[[], Any] = field(repr=False)
    placeholder: str
    connections: int
    column_types: Mapping[str, str] = field(default_factory=dict)

    def _execute(self, statement: str, params: Sequence = ()) -> list[tuple]:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(statement.replace("?", self.placeholder), params)
            results = cursor.fetchall() if cursor.description else []
            connection.commit()
        return results

    def create_table(self, spec: TableSpec, unique: bool = True) -> None:
        """Create the table if it does not exist. If `unique` is set, use its natural key as the primary key."""
        types = {**_SQL_TYPES, **self.column_types}
        columns = comma_separated(
            f"{name} {types.get(kind.partition('(')[0], kind)}"
            for name, kind in spec.columns.items()
        )
        primary_key = f", PRIMARY KEY ({comma_separated(spec.key)})" if unique else ""
        index_columns = comma_separated(filter(None, [SHARD, spec.partition_date]))
        self._execute(
            f"CREATE TABLE IF NOT EXISTS {spec.name} ({columns}, {SHARD} INTEGER{primary_key})"
        )
        self._execute(
            f"CREATE INDEX IF NOT EXISTS {spec.name}_by_shard ON {spec.name} ({index_columns})"
        )
        self._execute(
            f"CREATE TABLE IF NOT EXISTS {FINGERPRINTS} (table_name TEXT PRIMARY KEY, by_date TEXT)"
        )

    def fingerprints(self, spec: TableSpec) -> dict[str, str | None]:
        """Return the fingerprints last stored by `note_fingerprints`, or an empty dict if the table is now empty."""
        has_rows = f"EXISTS (SELECT 1 FROM {spec.name})"
        stored = self._execute(
            f"SELECT by_date FROM {FINGERPRINTS} WHERE table_name = ? AND {has_rows}",
            [spec.name],
        )
        return json.loads(stored[0][0]) if stored else {}

    def note_fingerprints(
        self, spec: TableSpec, by_date: Mapping[str, str | None]
    ) -> None:
        on_conflict = (
            "ON CONFLICT (table_name) DO UPDATE SET by_date = excluded.by_date"
        )
        self._execute(
            f"INSERT INTO {FINGERPRINTS} VALUES (?, ?) {on_conflict}",
            [spec.name, json.dumps(by_date)],
        )

    def upsert(self, rows: DataFrame, spec: TableSpec) -> None:
        """Insert new keys and update changed rows. Tasks write disjoint keys, so they cannot deadlock.

        The input is deduplicated by key, keeping the first row when ordered by the table's columns.
        """
        non_key_columns = [name for name in spec.columns if name not in spec.key]
        old, new = (
            comma_separated(f"{alias}.{name}" for name in non_key_columns)
            for alias in (spec.name, "excluded")
        )
        statement = f"""INSERT INTO {spec.name} ({comma_separated(spec.columns)}, {SHARD}) VALUES {{}}
            ON CONFLICT ({comma_separated(spec.key)}) DO UPDATE SET {comma_separated(f"{name} = excluded.{name}" for name in non_key_columns)}
            WHERE ({old}) IS DISTINCT FROM ({new})"""
        placeholder = self.placeholder

        def build_changes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[_Statement]]:
            return (
                [insert]
                for batch in batches
                for insert in _build_insert_statements(
                    statement, placeholder, _batch_to_records(batch)
                )
            )

        partitioned_df = serialize_rows(rows, spec).repartition(self.connections, SHARD)
        _write_partitions(
            first_per_key(partitioned_df, [*spec.key, SHARD], spec.columns),
            self.connect,
            build_changes,
        )

    def replace(
        self, rows: DataFrame, spec: TableSpec, dates: Sequence[date] | None = None
    ) -> None:
        """Overwrite the table, or only `dates`, with `rows`, keeping duplicates. Each shard is replaced atomically."""
        date_filter = (
            ""
            if dates is None
            else f" AND {spec.partition_date} IN ({comma_separated(f"'{day}'" for day in dates)})"
        )
        delete = (
            f"DELETE FROM {spec.name} WHERE {SHARD} = {self.placeholder}{date_filter}"
        )
        placeholder = self.placeholder
        insert = f"INSERT INTO {spec.name} ({comma_separated(spec.columns)}, {SHARD}) VALUES {{}}"

        def build_changes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Iterator[_Statement]]:
            for shard, chunks in itertools.groupby(
                _split_batches_by_shard(batches), itemgetter(0)
            ):
                data_chunks = (
                    records[~records[:, -1].astype(bool), :-1] for _, records in chunks
                )
                inserts = (
                    statement
                    for records in data_chunks
                    for statement in _build_insert_statements(
                        insert, placeholder, records
                    )
                )
                yield itertools.chain([_Statement(delete, [shard])], inserts)

        # Add a marker row per shard so that shards with no new rows still have their old rows deleted.
        markers_df = rows.sparkSession.range(SHARDS).selectExpr(
            f"int(id) AS {SHARD}", "true AS is_marker"
        )
        output_df = serialize_rows(rows, spec).unionByName(
            markers_df, allowMissingColumns=True
        )
        sorted_df = output_df.repartition(
            self.connections * PARTS_PER_TASK, SHARD
        ).sortWithinPartitions(SHARD)
        _write_partitions(
            sorted_df.coalesce(self.connections), self.connect, build_changes
        )

    def read(
        self, spark: SparkSession, spec: TableSpec, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read a published table in parallel with its declared types, optionally selecting only `columns`."""
        declared_types = {name: spec.columns[name] for name in columns or spec.columns}
        wire_types = {
            name: kind if kind in _NATIVE_TYPES else "string"
            for name, kind in declared_types.items()
        }
        schema = pa.schema(
            {name: _NATIVE_TYPES[kind] for name, kind in wire_types.items()}
        )
        select_list = comma_separated(
            f"CAST({name} AS TEXT)" if kind == "string" else name
            for name, kind in wire_types.items()
        )
        statement = (
            f"SELECT {select_list} FROM {spec.name} WHERE {SHARD} = {self.placeholder}"
        )
        connect = self.connect

        def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_struct_array(
                pa.array(records, pa.struct(schema))
            )

        def fetch_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                cursor, buffer = connection.cursor(), []
                for shard in (
                    shard for batch in batches for shard in batch["id"].to_pylist()
                ):
                    cursor.execute(statement, (shard,))
                    while records := cursor.fetchmany(ROWS_PER_FETCH):
                        buffer += map(tuple, records)
                        if len(buffer) >= ROWS_PER_FETCH:
                            yield to_record_batch(buffer)
                            buffer = []
                if buffer:
                    yield to_record_batch(buffer)

        shards_df = spark.range(SHARDS, numPartitions=self.connections)
        raw_df = shards_df.mapInArrow(
            fetch_shards,
            comma_separated(f"{name} {kind}" for name, kind in wire_types.items()),
        )
        return raw_df.selectExpr(
            *(
                f"CAST({name} AS {kind}) AS {name}"
                for name, kind in declared_types.items()
            )
        )


def _connect_sqlite(path: str) -> sqlite3.Connection:
    """Connect with a page cache that fits a whole transaction. New databases use large pages to reduce writes."""
    connection = sqlite3.connect(path, timeout=3600)
    connection.executescript("PRAGMA page_size = 16384; PRAGMA cache_size = -65536")
    return connection


def database_from_url(url: str, connections: int | None = None) -> Database:
    """Create a `Database` from a `postgresql://...` or `sqlite:<path>` URL.

    PostgreSQL requires psycopg2 on every node. A SQLite file must be on a file system shared by all executors.
    """
    scheme, _, path = url.partition(":")
    if scheme == "sqlite":
        connect = partial(_connect_sqlite, path)
        return Database(
            connect,
            placeholder="?",
            connections=connections or 4,
            column_types={"decimal": "TEXT"},
        )
    if scheme in ("postgres", "postgresql"):
        try:
            import psycopg2
        except ImportError as error:
            raise ImportError(
                "Publishing to PostgreSQL needs the psycopg2 package."
            ) from error
        return Database(
            partial(psycopg2.connect, url),
            placeholder="%s",
            connections=connections or 8,
        )
    raise ValueError(
        f"Unknown kind of database: {scheme!r}. Use postgresql://... or sqlite:<path>."
    )
