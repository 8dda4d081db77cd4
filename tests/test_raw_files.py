"""Tests for listing, writing and incrementally loading folders of raw files. All test files are synthetic."""

import os
import threading
import time
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from pyarrow import fs

from tests.support import brute_force
from tests.support.loads import MALFORMED_PAYLOAD, VALID_PAYLOAD, SimulatedCrash
from tests.support.odd_tables import NOW
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_tables,
    to_sorted_tuples,
)
from tillhouse import schemas
from tillhouse.feeds import SALES
from tillhouse.plans import raw_files
from tillhouse.sources import folders
from tillhouse.streaming.loads import watch_folder

STAGING_TABLES = {
    "sales": (schemas.STG_SALES, schemas.SALES_COLUMNS),
    "inventory": (schemas.STG_INVENTORY, schemas.INVENTORY_COLUMNS),
    "listings": (schemas.STG_LISTINGS, schemas.LISTING_COLUMNS),
    "catalog": (
        schemas.STG_CATALOG,
        [*schemas.PRODUCT_KEY, *schemas.PRODUCT_ATTRIBUTE_COLUMNS],
    ),
}
CATALOG_DOCUMENT_KEY = "amazon/catalog/US/A1.json"


def sales_key(marketplace: str) -> str:
    return f"{SALES.prefix}{marketplace}/2026/03/08/amazon_sales_traffic_{marketplace}_2026-03-08_2026-03-14.json"


def write_file_with_mtime(path: Path, content: bytes, seconds: int = 1000) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (seconds, seconds))


def test_incremental_load_matches_reference_after_crash(
    spark, empty_warehouse, odd, tmp_path
):
    states = brute_force.build_folder_states(read_tables(odd))
    folder = f"{tmp_path}/raw"
    expected_files, expected_rows = brute_force.simulate_folder_loads(*states)

    folders.write_folder(
        create_df(spark, "s3_key string, payload binary", states[0].items()), folder
    )
    first_run = raw_files.ingest_new_files(empty_warehouse, folder, NOW)
    columns = ("s3_key", "loaded", "rows_parsed")
    assert_same_rows(
        first_run.select(*columns, "keys_added"),
        [file for file in expected_files if file["run"] == 1],
    )

    folders.write_folder(
        create_df(spark, "s3_key string, payload binary", states[1].items()), folder
    )
    with patch.object(raw_files, "_record", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        raw_files.ingest_new_files(empty_warehouse, folder, NOW)
    second_run = raw_files.ingest_new_files(empty_warehouse, folder, NOW)
    assert_same_rows(
        second_run.select(*columns),
        [file for file in expected_files if file["run"] == 2],
    )

    for feed, (spec, columns) in STAGING_TABLES.items():
        assert_same_rows(
            empty_warehouse[spec].read().select(*columns, "s3_key"), expected_rows[feed]
        )
    quarantined_keys = {
        key
        for (key,) in to_sorted_tuples(
            empty_warehouse[schemas.QUARANTINE].read(), "s3_key"
        )
    }
    assert quarantined_keys == {
        file["s3_key"] for file in expected_files if not file["loaded"]
    }


def test_ingest_skips_loaded_files_but_rereads_failed_and_backdated_files(
    empty_warehouse, tmp_path
):
    def run_ingest() -> dict[str, bool]:
        with patch.object(
            raw_files, "open_listed", wraps=raw_files.open_listed
        ) as open_spy:
            files = dict(
                to_sorted_tuples(
                    raw_files.ingest_new_files(empty_warehouse, str(raw_dir), NOW),
                    "s3_key",
                    "loaded",
                )
            )
        assert {
            key
            for call in open_spy.call_args_list
            for (key,) in to_sorted_tuples(call.args[1], "s3_key")
        } == set(files)
        return files

    raw_dir = tmp_path / "raw"
    write_file_with_mtime(
        raw_dir / CATALOG_DOCUMENT_KEY, b'{"summaries": [{"brand": "Old"}]}'
    )
    write_file_with_mtime(raw_dir / "amazon/catalog/US/A2.json", b"")
    write_file_with_mtime(raw_dir / "amazon/catalog/stray.txt", b"{}")
    assert run_ingest() == {
        CATALOG_DOCUMENT_KEY: True,
        "amazon/catalog/US/A2.json": False,
    }
    assert run_ingest() == {"amazon/catalog/US/A2.json": False}
    write_file_with_mtime(
        raw_dir / CATALOG_DOCUMENT_KEY, b'{"summaries": [{"brand": "New"}]}', seconds=5
    )
    write_file_with_mtime(raw_dir / "amazon/catalog/US/A2.json", b"{}")
    assert (
        run_ingest() == {CATALOG_DOCUMENT_KEY: True, "amazon/catalog/US/A2.json": True}
        and run_ingest() == {}
    )
    assert to_sorted_tuples(empty_warehouse[schemas.STG_CATALOG].read(), "brand") == [
        (None,),
        ("New",),
    ]
    assert empty_warehouse[schemas.QUARANTINE].read().count() == 1


def test_manifest_reload_reads_only_files_with_changed_ids(
    spark, empty_warehouse, tmp_path
):
    warehouse = empty_warehouse.create(schemas.STG_SALES)
    for marketplace, content in (
        ("US", VALID_PAYLOAD),
        ("CA", VALID_PAYLOAD),
        ("MX", MALFORMED_PAYLOAD),
    ):
        write_file_with_mtime(tmp_path / "raw" / sales_key(marketplace), content)

    def run_ingest(report_id: str) -> list:
        manifest = create_df(
            spark,
            "s3_key string, report_id string, document_id string",
            [(sales_key("US"), report_id, "D")],
        )
        with patch.object(
            raw_files, "open_listed", wraps=raw_files.open_listed
        ) as open_spy:
            raw_files.ingest_sales_files(warehouse, f"{tmp_path}/raw", manifest, NOW)
        return [
            marketplace
            for (marketplace,) in to_sorted_tuples(
                open_spy.call_args.args[1], "marketplace"
            )
        ]

    assert [run_ingest(report_id) for report_id in ("R1", "R1", "R2")] == [
        ["CA", "MX", "US"],
        [],
        ["US"],
    ]
    assert warehouse[schemas.STG_SALES].read().count() == 6


def test_watch_folder_loads_files_as_they_arrive(empty_warehouse, tmp_path):
    (tmp_path / "raw").mkdir()
    query = watch_folder(empty_warehouse, f"{tmp_path}/raw", "1 second")
    seen_files = empty_warehouse[schemas.SEEN_FILES]
    try:
        write_file_with_mtime(tmp_path / "raw" / CATALOG_DOCUMENT_KEY, b"{}")
        deadline = time.monotonic() + 120
        while not seen_files.version().folders and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert to_sorted_tuples(empty_warehouse[schemas.STG_CATALOG].read(), "asin") == [
        ("A1",)
    ]


def test_flat_folder_listing_is_distributed_across_tasks(spark, tmp_path):
    for n in range(200):
        write_file_with_mtime(tmp_path / f"{n}.json", b"x" * (n % 3), seconds=n)
    (tmp_path / "gone").symlink_to(tmp_path / "nowhere")
    listing = folders.list_folder(spark, str(tmp_path))
    expected = sorted((f"{n}.json", n % 3, n) for n in range(200))
    assert (
        to_sorted_tuples(listing, "s3_key", "size_bytes", "unix_seconds(modified_at)")
        == expected
    )
    assert len(listing.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    local_fs = Mock(type_name="local")
    assert (
        len(list(folders._children(local_fs, str(tmp_path), ""))) == 201
        and not local_fs.method_calls
    )


class SlowStore:
    """Fake object store that adds round-trip latency to each write and fails for paths ending in `broken`."""

    type_name = "slow"

    def __init__(self):
        self.local = fs.LocalFileSystem()
        self.lock = threading.Lock()
        self.under_way = 0
        self.most_at_once = 0
        self.get_file_info = self.local.get_file_info

    def create_dir(self, path: str) -> None:
        raise AssertionError("An object store has no folders to make.")

    def open_output_stream(self, path: str, compression: None):
        with self.lock:
            self.under_way += 1
            self.most_at_once = max(self.most_at_once, self.under_way)
        time.sleep(0.1)
        with self.lock:
            self.under_way -= 1
        if path.endswith("broken"):
            raise OSError("connection reset")
        return self.local.open_output_stream(path, compression)


def test_task_writes_concurrently_and_reports_files_only_after_writing(tmp_path):
    def make_batch(*keys: str) -> pa.RecordBatch:
        return pa.record_batch(
            {"s3_key": keys, "payload": [key.encode() for key in keys]}
        )

    store = SlowStore()
    keys = [f"{n:02}" for n in range(60)]
    manifest = folders.write_payload_batches(
        store, str(tmp_path), [make_batch(*keys), make_batch("fine", "broken")]
    )
    assert (
        next(manifest)["s3_key"].to_pylist()
        == sorted(path.read_text() for path in tmp_path.iterdir())
        == keys
    )
    assert (
        folders.REQUESTS_AT_ONCE // 2 < store.most_at_once <= folders.REQUESTS_AT_ONCE
    )
    with pytest.raises(OSError, match="connection reset"):
        next(manifest)


def test_concurrency_is_limited_for_large_files(tmp_path):
    store = SlowStore()
    requests = [
        (
            lambda: store.open_output_stream(f"{tmp_path}/x", None).close(),
            folders.BATCH_BYTES // 2,
        )
    ] * 6
    assert (
        len(list(folders._run_concurrently(requests))) == 6 and store.most_at_once <= 2
    )


def test_fast_requests_run_inline_and_slow_requests_use_thread_pool():
    def ran_in_thread_pool(seconds: list[float]) -> list[bool]:
        ticks = [tick for duration in seconds for tick in (0, duration)]
        with patch.object(folders, "time", Mock(perf_counter=Mock(side_effect=ticks))):
            thread_ids = folders._run_concurrently(
                (threading.get_ident, 0) for _ in seconds
            )
            return [thread_id != threading.get_ident() for thread_id in thread_ids]

    assert not any(ran_in_thread_pool([1, *[0] * 8, 1, 0, 0]))
    assert ran_in_thread_pool([0, 1, 0, 1, 0, 0]) == [False] * 4 + [True] * 2


def test_requests_run_inline_again_after_latency_spike():
    ticks = [0, 1] * 2 + [0, 0] * 1000
    with patch.object(folders, "time", Mock(perf_counter=Mock(side_effect=ticks))):
        results = list(
            folders._run_concurrently(
                (lambda n=n: (n, threading.get_ident()), 0) for n in range(1000)
            )
        )
    assert [n for n, _ in results] == list(range(1000))
    assert (
        {thread_id for _, thread_id in results[100:]}
        == {threading.get_ident()}
        != {results[2][1]}
    )


def test_temp_file_is_written_to_target_directory_and_never_listed(spark, tmp_path):
    temp_like_key = f"a/b/.{'0' * 32}.draft"
    filesystem = Mock(wraps=fs.LocalFileSystem(), type_name="local")
    list(
        folders.write_payload_batches(
            filesystem,
            str(tmp_path),
            [pa.record_batch({"s3_key": [temp_like_key], "payload": [b"1"]})],
        )
    )
    filesystem.move.side_effect = OSError("lost")
    with pytest.raises(OSError, match="lost"):
        list(
            folders.write_payload_batches(
                filesystem,
                str(tmp_path),
                [pa.record_batch({"s3_key": ["a/c/x"], "payload": [b"2"]})],
            )
        )
    assert [path.parent for path in tmp_path.rglob("*.draft")] == [tmp_path / "a/c"]
    assert to_sorted_tuples(
        folders.read_folder(spark, str(tmp_path)), "s3_key", "payload"
    ) == [(temp_like_key, b"1")]


def test_task_creates_each_directory_once(tmp_path):
    filesystem = Mock(wraps=fs.LocalFileSystem(), type_name="local")
    batches = [
        pa.record_batch({"s3_key": [f"{n % 2}/{n}.json"], "payload": [b"{}"]})
        for n in range(6)
    ]
    assert (
        len(list(folders.write_payload_batches(filesystem, str(tmp_path), batches)))
        == 6
    )
    assert (
        filesystem.create_dir.call_count == 2
        and len(list(tmp_path.glob("*/*.json"))) == 6
    )
