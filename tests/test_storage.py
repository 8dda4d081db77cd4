"""Tests for warehouse tables, raw file folders, database sinks and scratch storage."""

import sqlite3
from contextlib import closing, nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import assert_same_rows, create_df, to_dicts, to_sorted_tuples
from tillhouse.plans.publishing import publish
from tillhouse.plans.setup import create_tables
from tillhouse.schemas import (
    DIM_PRODUCT,
    EXPORTED_TABLES,
    FCT_INVENTORY,
    FCT_SALES,
    STG_CATALOG,
    STG_SALES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from tillhouse.scratch import materialize, get_scratch_root
from tillhouse.sources import database as sink
from tillhouse.sources import warehouse as storage
from tillhouse.sources.database import Database, database_from_url
from tillhouse.sources.folders import read_folder, write_folder
from tillhouse.sources.warehouse import MissingTableError, Warehouse

NOTES_TABLE = TableSpec(
    "notes",
    {"day": "date", "marketplace": "string", "note": "string"},
    partition_date="day",
)
MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
ROWS = [(MONDAY, "", None), (MONDAY, "a/b=c%", ""), (TUESDAY, "US", "x")]


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES_TABLE.ddl, rows)


@pytest.fixture(params=["written", "adopted"])
def table(request, empty_warehouse, notes, tmp_path):
    if request.param == "written":
        return empty_warehouse[NOTES_TABLE].create_from(notes(*ROWS))
    notes(*ROWS).write.parquet(str(tmp_path / "export"))
    return empty_warehouse[NOTES_TABLE].create(adopt=str(tmp_path / "export"))


def test_missing_table_error_includes_table_names(empty_warehouse):
    with pytest.raises(MissingTableError, match="lacks stg_sales, dim_product"):
        empty_warehouse.create(NOTES_TABLE).require(NOTES_TABLE, STG_SALES, DIM_PRODUCT)
    with pytest.raises(MissingTableError, match="stg_sales"):
        empty_warehouse[STG_SALES].read()


def test_create_tables_from_export_is_idempotent(empty_warehouse, inputs):
    warehouse = create_tables(create_tables(empty_warehouse, inputs), inputs)
    for spec in WAREHOUSE_TABLES:
        assert warehouse[spec].read().dtypes == list(spec.columns.items())
    for spec in EXPORTED_TABLES:
        assert_same_rows(warehouse[spec].read(), inputs[spec], ignore=spec.derived)
    assert warehouse[STG_CATALOG].read().isEmpty()


def test_read_filters_by_date_and_marketplace(table):
    assert to_sorted_tuples(table.read()) == ROWS
    assert to_sorted_tuples(table.read([TUESDAY])) == ROWS[2:]
    assert to_sorted_tuples(table.read([MONDAY], "a/b=c%")) == ROWS[1:2]
    assert to_sorted_tuples(table.read([])) == []


def test_append_returns_and_persists_new_rows(spark, empty_warehouse, table, notes):
    assert table.append(notes(*ROWS[1:])).count() == 2
    assert to_sorted_tuples(
        Warehouse(spark, empty_warehouse.root)[NOTES_TABLE].create().read()
    ) == sorted(ROWS + ROWS[1:])


def test_empty_append_writes_no_files(table, notes, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    assert table.append(notes()).count() == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(table):
    snapshot_df = table.read()
    tuesday_files = table.read([TUESDAY]).inputFiles()
    updated_df = table.read([MONDAY]).selectExpr(
        "day", "marketplace", "'new' AS note", "marketplace = '' AS marked"
    )
    assert to_sorted_tuples(
        table.replace(updated_df, [MONDAY], flags=["marked"]), "marked"
    ) == [(False,), (True,)]
    assert to_sorted_tuples(table.read(), "note") == [("new",), ("new",), ("x",)]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert to_sorted_tuples(snapshot_df) == ROWS


def test_replace_with_empty_df_clears_partition_or_table(table, notes):
    table.replace(notes(), [MONDAY])
    assert to_sorted_tuples(table.read()) == ROWS[2:]
    table.replace(notes())
    assert to_sorted_tuples(table.read()) == []


def test_failed_write_leaves_table_unchanged(table, notes):
    failing_df = notes(*ROWS).selectExpr(
        "day", "marketplace", "IF(note = 'x', raise_error('lost'), note) AS note"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
    assert to_sorted_tuples(table.read()) == ROWS


@pytest.mark.parametrize(
    ("shared", "write"), [(False, "append"), (True, "append"), (True, "replace")]
)
def test_concurrent_write_conflicts_unless_appending_to_shared_table(
    spark, tmp_path, notes, shared, write
):
    writer, other_writer = (
        Warehouse(spark, str(tmp_path))[replace(NOTES_TABLE, shared=shared)].create()
        for _ in range(2)
    )
    is_allowed = shared and write == "append"
    with patch.object(writer, "_write", wraps=writer._write) as mock_write:
        mock_write.side_effect = (
            lambda *_, **__: other_writer.append(notes(ROWS[0])) and DEFAULT
        )
        with nullcontext() if is_allowed else pytest.raises(FileExistsError):
            getattr(writer, write)(notes(ROWS[1]))
    assert to_sorted_tuples(writer.read()) == ROWS[: 1 + is_allowed]


def test_replaced_folders_are_listed_as_unused_but_not_deleted(empty_warehouse, notes):
    table = empty_warehouse[NOTES_TABLE].create_from(notes(*ROWS))
    table.replace(notes(ROWS[0]), [MONDAY])
    (unused_folder,) = table.unused_folders()
    assert (
        unused_folder.endswith(f"day={MONDAY}")
        and Path(unused_folder.removeprefix("file:")).exists()
    )
    assert not any(
        unused_folder.removeprefix("file:") in path
        for path in table.read().inputFiles()
    )


def test_partition_is_compacted_when_max_folders_exceeded(
    empty_warehouse, notes, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    table = empty_warehouse[NOTES_TABLE].create_from(notes(*ROWS))
    tuesday_files = table.read([TUESDAY]).inputFiles()
    for _ in range(3):
        table.append(notes(ROWS[1]))
        assert len(table.version().folders) <= 3
    assert (
        to_sorted_tuples(table.read()) == sorted(ROWS + ROWS[1:2] * 3)
        and table.read([TUESDAY]).inputFiles() == tuesday_files
    )


def test_upsert_writes_incrementally_until_max_upserts_exceeded(
    spark, empty_warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_UPSERTS", 2)
    spec = TableSpec("prices", {"price": "int", "sku": "string"}, ("sku",))
    table = empty_warehouse[spec].create_from(
        create_df(spark, spec.ddl, [(1, "a"), (2, "a"), (3, "b"), (4, "c")])
    )
    base_files = set(table.read().inputFiles())
    table.upsert(create_df(spark, spec.ddl, [(5, "a"), (6, "b"), (7, "b")]))
    table.upsert(create_df(spark, spec.ddl, [(None, "a")]))
    assert to_sorted_tuples(table.read()) == [(None, "a"), (4, "c"), (6, "b"), (7, "b")]
    assert base_files < set(table.read().inputFiles())
    table.upsert(create_df(spark, spec.ddl, [(8, "d")]))
    assert (
        table.read().count() == 5
        and not table.version().upserts
        and len(table.version().folders) == 1
    )


def test_folder_round_trip_preserves_bytes(spark, tmp_path):
    objects = [
        ("_hidden/.x", b"1"),
        ("a/b/c/d/e/f/g/h/deep.gz", b"\x00\xff"),
        ("empty", b""),
        ("é %20:*[x]", b"2"),
    ]
    for _ in range(2):
        write_folder(
            create_df(spark, "s3_key string, payload binary", objects),
            f"file:{tmp_path}/raw #1",
        )
    assert (
        to_sorted_tuples(read_folder(spark, f"{tmp_path}/raw #1"), "s3_key", "payload")
        == objects
    )


def test_unsafe_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = [
        "../outside",
        "a/../../outside",
        "/absolute",
        "a//b",
        "nul\0",
        "a/b/" + "x" * 300,
        "a/b/" + "deep/" * 2000 + "z",
    ]
    objects = sorted(
        (key, key.encode())
        for key in [*keys, "0" * 64 + ".escaped", "0" * 64 + ".escaped-key"]
    )
    write_folder(
        create_df(spark, "s3_key string, payload binary", objects), f"{tmp_path}/raw"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]
    assert (
        to_sorted_tuples(read_folder(spark, f"{tmp_path}/raw"), "s3_key", "payload")
        == objects
    )
    assert to_sorted_tuples(
        read_folder(spark, f"{tmp_path}/raw", ["a/b/", "absent/"]), "s3_key"
    ) == sorted(zip(keys[-2:]))


def test_missing_folder_raises_and_paths_are_fully_qualified(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), f"{tmp_path}/mistyped")
    assert warehouse.archive_folder == f"file:{tmp_path}/mistyped"
    with pytest.raises(FileNotFoundError, match="mistyped"):
        read_folder(spark, create_tables(warehouse).archive_folder)


@pytest.mark.parametrize(
    "spec", [DIM_PRODUCT, FCT_INVENTORY], ids=lambda spec: spec.name
)
def test_database_round_trip_preserves_rows(spark, warehouse, tmp_path, spec):
    database = database_from_url(f"sqlite:{tmp_path}/db")
    df = warehouse[spec].read()
    database.create_table(spec)
    database.upsert(df, spec)
    assert_same_rows(database.read(spark, spec), df)


def test_database_upsert_updates_and_inserts_without_deleting(spark, tmp_path):
    spec = TableSpec("prices", {"sku": "string", "note": "string"}, ("sku",))
    database = database_from_url(f"sqlite:{tmp_path}/db")
    for rows in ([("a", "old"), ("A", "kept")], [("a", None), ("a ", "new")]):
        database.create_table(spec)
        database.upsert(create_df(spark, spec.ddl, rows), spec)
    with closing(sqlite3.connect(tmp_path / "db")) as connection:
        assert dict(connection.execute("SELECT sku, note FROM prices")) == {
            "a": None,
            "A": "kept",
            "a ": "new",
        }


def test_sales_fact_publishes_only_changed_weeks_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    database = database_from_url(f"sqlite:{tmp_path}/db", connections=2)
    fact_table = warehouse[FCT_SALES]
    original_df, (updated_week, deleted_week, *_) = (
        fact_table.read(),
        fact_table.dates_of(fact_table.read()),
    )

    def publish_and_get_weeks() -> list:
        with patch.object(
            Database, "replace", autospec=True, side_effect=Database.replace
        ) as mock_replace:
            publish(warehouse, database, [FCT_SALES])
        assert_same_rows(database.read(spark, FCT_SALES), to_dicts(fact_table.read()))
        return [week for call in mock_replace.call_args_list for week in call.args[3]]

    assert publish_and_get_weeks() == fact_table.dates_of(original_df)
    fact_table.replace(
        fact_table.read([updated_week]).replace("", None), [updated_week, deleted_week]
    )
    assert publish_and_get_weeks() == [updated_week, deleted_week]

    # Simulate an interruption after publishing a week but before saving its fingerprint, then revert that week.
    fact_table.replace(
        original_df.filter(fact_table.on_dates([deleted_week])), [deleted_week]
    )
    should_save = iter([True, False])
    save_fingerprints = Database.note_fingerprints
    with patch.object(
        Database,
        "note_fingerprints",
        lambda *args: next(should_save) and save_fingerprints(*args),
    ):
        publish(warehouse, database, [FCT_SALES])
    fact_table.replace(fact_table.read([]), [deleted_week])
    assert publish_and_get_weeks() == [deleted_week] and publish_and_get_weeks() == []


def test_task_does_not_hold_database_lock_while_waiting_for_rows(
    spark, tmp_path, monkeypatch
):
    spec = TableSpec("counts", {"n": "bigint", "big": "bigint"}, ("n",))
    df = spark.range(3000).selectExpr(
        "id AS n", f"IF(id % 3 = 0, NULL, {2**63 - 1} - id) AS big"
    )
    database = database_from_url(f"sqlite:{tmp_path}/db", connections=1)
    database.create_table(spec, unique=False)
    monkeypatch.setattr(sink, "ROWS_PER_COMMIT", 500)

    def iter_batches_with_lock_check(output_df):
        for batch in output_df.toArrow().to_batches(max_chunksize=100):
            with closing(
                sqlite3.connect(tmp_path / "db", timeout=0)
            ) as other_connection:
                other_connection.execute("BEGIN IMMEDIATE")
            yield batch

    with patch.object(type(df), "mapInArrow", autospec=True) as mock_map_in_arrow:
        database.replace(df, spec)
    output_df, write_partition, _ = mock_map_in_arrow.call_args.args
    for _ in range(2):
        list(write_partition(iter_batches_with_lock_check(output_df)))
    assert sorted(map(tuple, database.read(spark, spec).collect())) == sorted(
        map(tuple, df.collect())
    )
    assert to_sorted_tuples(database.read(spark, spec, ["n"])) == to_sorted_tuples(
        df, "n"
    )


def test_change_exceeding_statement_buffer_is_streamed_atomically(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "STATEMENTS_AHEAD", 2)

    def generate_statements(value: int, should_fail: bool):
        yield from [sink._Statement("INSERT INTO numbers VALUES (?)", [value], 1)] * 5
        assert connection.in_transaction
        if should_fail:
            raise OSError("lost")

    with closing(sqlite3.connect(tmp_path / "db")) as connection:
        connection.execute("CREATE TABLE numbers (n INTEGER)")
        with pytest.raises(OSError, match="lost"):
            sink._execute_changes(
                connection,
                [
                    generate_statements(1, should_fail=False),
                    generate_statements(2, should_fail=True),
                ],
            )
        connection.rollback()
        assert connection.execute("SELECT n FROM numbers").fetchall() == [(1,)] * 5


def test_publish_detects_value_moved_to_null_column(
    spark, empty_warehouse, notes, tmp_path
):
    spec = replace(NOTES_TABLE, key=("day",))
    database = database_from_url(f"sqlite:{tmp_path}/db")
    for row in ((MONDAY, "x", None), (MONDAY, None, "x")):
        empty_warehouse[spec].create().replace(notes(row))
        with patch("tillhouse.plans.publishing.MIRRORED_TABLES", [spec]):
            publish(empty_warehouse, database, [spec])
        assert to_sorted_tuples(database.read(spark, spec)) == [row]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
