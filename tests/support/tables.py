"""Helpers to convert small tables between Python lists, Parquet, Spark and DuckDB, and to compare them."""

import functools
import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.schemas import TableSpec
from tillhouse.sources.warehouse import Warehouse

INPUT_TABLES = (
    schemas.MARKETPLACES,
    schemas.REPORT_FILES,
    schemas.CATALOG_RESPONSES,
    schemas.ARCHIVE_OBJECTS,
    schemas.JOB_EVENTS,
    schemas.SUPPLY_TERMS,
    *schemas.EXPORTED_TABLES,
)
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the spec's schema. Missing columns are filled with nulls."""
    columns = {
        name: ARROW_TYPES[data_type]
        for name, data_type in spec.columns.items()
        if name not in spec.derived
    }
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def create_df(
    spark: SparkSession, layout: TableSpec | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a TableSpec and dicts, or from a DDL schema such as 'id int, name string' and tuples."""
    if isinstance(layout, str):
        layout = TableSpec(
            "rows", dict(column.split() for column in layout.split(", "))
        )
        rows = [dict(zip(layout.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(layout, rows))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


@functools.cache
def read_tables(folder: str) -> SimpleNamespace:
    return SimpleNamespace(
        **{
            s.name: to_dicts(pq.read_table(f"{folder}/{s.name}.parquet"))
            for s in INPUT_TABLES
        }
    )


def read_archive_files(warehouse: Warehouse) -> dict[str, bytes]:
    """Return the contents of each file in the warehouse's raw archive, by archive key."""
    root = Path(warehouse.archive_folder.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_archive_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the modification time of each file in the warehouse's raw archive."""
    root = Path(warehouse.archive_folder.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        return to_dicts(pa.table(connection.sql(statement)))


def to_dicts(table: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Return rows as dicts, converting Spark and Arrow timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, pa.Table):
        return list(table)
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = to_dicts(df.selectExpr(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _normalize_value(column: str, value):
    if column == "raw_response" and value and value.startswith("{"):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sorted_rows(
    rows: list[dict], exact_columns: list[str], float_columns: list[str]
) -> list[tuple[tuple, tuple]]:
    split_rows = [
        (
            tuple(_normalize_value(c, row[c]) for c in exact_columns),
            tuple(row[c] for c in float_columns),
        )
        for row in rows
    ]
    return sorted(
        split_rows,
        key=lambda parts: [
            (value is not None, value) for part in parts for value in part
        ],
    )


def _is_close(left: float | None, right: float | None) -> bool:
    return left == right or (
        None not in (left, right)
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    )


def assert_same_rows(
    actual, expected, ignore: Iterable[str] = (), layout: Iterable[str] | None = None
) -> None:
    """Assert that the rows are equal as multisets, comparing every column of `actual` that is not in `ignore`.

    If `layout` is given, `actual` must have exactly those columns. JSON formatting in `raw_response` is ignored.
    """
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert (
        layout is None or not actual or sorted(actual[0]) == sorted(layout)
    ), f"the columns are {list(actual[0])}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = [name for name in (actual[0] if actual else ()) if name not in ignore]
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    exact_columns = [name for name in columns if name not in float_columns]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, exact_columns, float_columns),
        _sorted_rows(expected, exact_columns, float_columns),
    ):
        rows_match = actual_row[0] == expected_row[0] and all(
            map(_is_close, actual_row[1], expected_row[1])
        )
        assert (
            rows_match
        ), f"{exact_columns + float_columns}\n     got {actual_row}\nexpected {expected_row}"
