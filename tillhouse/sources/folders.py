"""List, read and write folders of raw files as DataFrames, with the I/O running on the executors.

Spark's `binaryFile` source lists all files in a single process and skips empty ones, which an archive audit must
count. Spark also has no sink that lets the caller choose file names.

A key is the file's relative path. A key that is not a safe path (too long, or outside the folder) is stored as
`<SHA-256>.escaped`, with the original key in a `<SHA-256>.escaped-key` sidecar file. Listings return the original key.
"""

import hashlib
import itertools
import math
import os
import posixpath
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial
from time import thread_time
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.payloads import BATCH_BYTES, binary_batches
from tillhouse.scratch import materialize
from tillhouse.sources.hadoop import HadoopFileSystem

# Directory depth listed by each stage between shuffles: the archive's marketplaces, their days, then everything else.
_STAGE_DEPTHS = (3, 6, math.inf)
_ENTRIES_PER_BATCH = 10_000
# Maximum in-flight file system requests per task. Remote requests are dominated by round-trip latency.
REQUESTS_AT_ONCE = 16
# Local disk I/O is faster than dispatching to a thread, so requests only run concurrently once two of the last eight
# have each waited longer than this threshold. CPU time does not count as waiting.
SLOW_SECONDS = 0.001
# A busy local disk stalls occasionally, so latency is measured again after this many concurrent requests.
OVERLAPPED_STRETCH = 64
# The file system limit on name length, and the object store limit on path length minus room for the folder prefix.
_MAX_NAME_BYTES, _MAX_KEY_BYTES = 255, 768
_ESCAPED = re.compile(r"[0-9a-f]{64}\.escaped(-key)?")
_DRAFT = re.compile(r"\.[0-9a-f]{32}\.draft")
_RESERVED_NAME = re.compile(rf"/(?:\.{{0,2}}|{_ESCAPED.pattern}|{_DRAFT.pattern})/")


def get_local_path(folder: str) -> str | None:
    """Return the absolute path of a folder on a local or mounted file system, or None for other file systems."""
    scheme = urlsplit(folder).scheme
    return (
        os.path.abspath(re.sub("^file:(//)?", "", folder))
        if scheme in ("", "file")
        else None
    )


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder path or URI to a PyArrow file system and path."""
    if path := get_local_path(folder):
        return fs.LocalFileSystem(), path
    files, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return files, path.rstrip("/")


def _get_idle_seconds() -> float:
    """Return wall-clock time minus this thread's CPU time, in seconds."""
    return time.perf_counter() - thread_time()


def _run_sequentially_until_slow(
    requests: Iterator[tuple[Callable, int]],
) -> Generator[object, None, bool]:
    """Run requests sequentially until latency is high, leaving the rest unconsumed. Return whether all were slow."""
    slow_flags = deque(maxlen=8)
    for request, _ in requests:
        start = _get_idle_seconds()
        result = request()
        slow_flags.append(_get_idle_seconds() - start > SLOW_SECONDS)
        yield result
        if sum(slow_flags) >= 2:
            break
    return all(slow_flags)


def _run_in_thread_pool(
    pool: ThreadPoolExecutor, requests: Iterable[tuple[Callable, int]]
) -> Iterator:
    futures, sizes = deque(), deque()
    for request, size in requests:
        while futures and (
            len(futures) == REQUESTS_AT_ONCE or sum(sizes) + size > BATCH_BYTES
        ):
            sizes.popleft()
            yield futures.popleft().result()
        futures.append(pool.submit(request))
        sizes.append(size)
    while futures:
        yield futures.popleft().result()


def _run_concurrently(requests: Iterable[tuple[Callable, int]]) -> Iterator:
    """Run `(request, response size in bytes)` pairs concurrently and yield their results in order.

    At most `REQUESTS_AT_ONCE` are in flight, totaling at most `BATCH_BYTES` unless a single request exceeds that.
    Latency probes back off exponentially while the file system remains slow.
    """
    requests = iter(requests)
    probe_interval = OVERLAPPED_STRETCH
    yield from _run_sequentially_until_slow(requests)
    with ThreadPoolExecutor(REQUESTS_AT_ONCE) as pool:
        for first in requests:
            yield from _run_in_thread_pool(
                pool,
                itertools.chain(
                    [first], itertools.islice(requests, probe_interval - 1)
                ),
            )
            is_still_slow = yield from _run_sequentially_until_slow(requests)
            probe_interval = 2 * probe_interval if is_still_slow else OVERLAPPED_STRETCH


def _make_listing_entry(key: str, info: fs.FileInfo | None = None) -> dict:
    """Build a listing row. A null size means a folder (key ends in a slash) or a file that still needs a stat call."""
    if info is None:
        return {"s3_key": key, "modified_micros": None, "size_bytes": None}
    return {
        "s3_key": key,
        "modified_micros": (info.mtime_ns or 0) // 1000,
        "size_bytes": info.size,
    }


def _children(files: fs.FileSystem, root: str, folder: str) -> Iterator[dict]:
    """Yield a folder's direct children. Object stores include size and mtime; mounted folders stream only names."""
    if files.type_name != "local":
        for info in files.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        ):
            yield (
                _make_listing_entry(folder + info.base_name, info)
                if info.is_file
                else _make_listing_entry(f"{folder}{info.base_name}/")
            )
    elif os.path.isdir(f"{root}/{folder}"):
        with os.scandir(f"{root}/{folder}") as entries:
            yield from (
                _make_listing_entry(folder + entry.name + "/" * entry.is_dir())
                for entry in entries
            )


def _walk(
    files: fs.FileSystem, root: str, entries: Iterable[dict], depth: float
) -> Iterator[dict]:
    """Yield the entries, recursively expanding folders down to `depth`."""
    for entry in entries:
        key = entry["s3_key"]
        should_recurse = key[-1:] in ("", "/") and key.count("/") < depth
        yield from (
            _walk(files, root, _children(files, root, key), depth)
            if should_recurse
            else [entry]
        )


def _stat_files(files: fs.FileSystem, root: str, entries: list[dict]) -> Iterator[dict]:
    """Yield each file with its original key, size and mtime, skipping temporary files and those since deleted."""
    entries = [
        entry
        for entry in entries
        if not _DRAFT.fullmatch(entry["s3_key"].rpartition("/")[2])
    ]
    keys_to_stat = [entry["s3_key"] for entry in entries if entry["size_bytes"] is None]
    infos = zip(
        keys_to_stat, files.get_file_info([f"{root}/{key}" for key in keys_to_stat])
    )
    complete_entries = (entry for entry in entries if entry["size_bytes"] is not None)
    for entry in itertools.chain(
        complete_entries,
        (_make_listing_entry(key, info) for key, info in infos if info.is_file),
    ):
        if not (
            escaped_match := _ESCAPED.fullmatch(posixpath.basename(entry["s3_key"]))
        ):
            yield entry
        elif not escaped_match[1]:
            yield entry | {
                "s3_key": _read_file(files, f"{root}/{entry['s3_key']}-key").decode()
            }


def _repartition_by_key(listing_df: DataFrame) -> DataFrame:
    return listing_df.repartition(
        int(listing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "s3_key"
    )


def list_folder(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list files, including empty ones, as `s3_key` (relative path), `modified_at` and `size_bytes`.

    Only the subfolders in `prefixes`, each ending in a slash, are scanned. They may be missing, but `folder` must
    exist. The listing is materialized eagerly so that all readers and retried tasks see the same files. Subfolders are
    distributed across tasks, as are the file names of a single flat folder before their metadata is fetched.
    """
    hadoop_fs = HadoopFileSystem(spark, folder)
    folder = hadoop_fs.qualified(folder)
    if not hadoop_fs.exists(folder):
        raise FileNotFoundError(f"There is no folder {folder}.")

    def map_entries(
        listing_df: DataFrame,
        func: Callable[[fs.FileSystem, str, list[dict]], Iterator[dict]],
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            files, root = resolve_filesystem(folder)
            for batch in batches:
                for entries in itertools.batched(
                    func(files, root, batch.to_pylist()), _ENTRIES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(entries), batch.schema)

        return listing_df.mapInArrow(
            process_batches, "s3_key string, modified_micros bigint, size_bytes bigint"
        )

    listing_df = spark.sql(
        "SELECT explode(?) AS s3_key, bigint(NULL) AS modified_micros, bigint(NULL) AS size_bytes",
        [list(prefixes)],
    )
    for depth in _STAGE_DEPTHS:
        listing_df = _repartition_by_key(
            map_entries(listing_df, partial(_walk, depth=depth))
        )
    metadata_df = map_entries(listing_df, _stat_files).withColumn(
        "modified_at", F.timestamp_micros("modified_micros")
    )
    return materialize(
        metadata_df.select("s3_key", "modified_at", "size_bytes"), "listing"
    )


def with_payloads(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's `payload`. It is fetched lazily: after filters on other columns, and only if used."""
    folder = HadoopFileSystem(listing_df.sparkSession, folder).qualified(folder)

    @F.arrow_udf(BinaryType())
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files, root = resolve_filesystem(folder)
        for batch in batches:
            keys, sizes = (column.to_pylist() for column in batch.flatten())
            read_requests = (
                partial(_read_file, files, f"{root}/{_key_to_path(key)}")
                for key in keys
            )
            yield from binary_batches(_run_concurrently(zip(read_requests, sizes)))

    sorted_df = _repartition_by_key(listing_df).sortWithinPartitions("s3_key")
    return sorted_df.withColumn("payload", fetch(F.struct("s3_key", "size_bytes")))


def read_folder(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return the `list_folder` rows with each file's `payload`."""
    return with_payloads(list_folder(spark, folder, prefixes), folder)


def _read_file(files: fs.FileSystem, path: str) -> bytes:
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write(
    files: fs.FileSystem,
    root: str,
    make_folder: Callable[[str], None],
    name: str,
    content: pa.Buffer,
) -> None:
    """Write a file atomically, using a temporary file except on object stores, where writes are already atomic.

    The write is skipped if the file already has this content. The temporary file is created next to its target, since
    a shared staging folder or cross-folder rename would make all tasks contend for one lock. Listings exclude it.
    """
    path = temp_path = f"{root}/{name}"
    if (
        files.get_file_info(path).size == content.size
        and _read_file(files, path) == content.to_pybytes()
    ):
        return
    if files.type_name in ("local", "hdfs"):
        make_folder(parent := posixpath.dirname(path))
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if temp_path != path:
        files.move(temp_path, path)


def _is_safe_key(key: str) -> bool:
    encoded = key.encode()
    within_limits = (
        len(encoded) <= _MAX_KEY_BYTES
        and max(map(len, encoded.split(b"/"))) <= _MAX_NAME_BYTES
    )
    return within_limits and "\0" not in key and not _RESERVED_NAME.search(f"/{key}/")


def _key_to_path(key: str) -> str:
    """Return a key's storage path. Escaped keys keep their first two folders so their feed's listing includes them."""
    if _is_safe_key(key):
        return key
    prefix = "/".join(key.split("/")[:-1][:2])
    return posixpath.join(
        prefix if _is_safe_key(prefix) else "",
        f"{hashlib.sha256(key.encode()).hexdigest()}.escaped",
    )


def _write_object(
    write: Callable[[str, pa.Buffer], None], key: str, content: pa.Buffer
) -> None:
    if (name := _key_to_path(key)) != key:
        write(f"{name}-key", pa.py_buffer(key.encode()))
    write(name, content)


def write_payload_batches(
    files: fs.FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each batch's files concurrently, then yield its rows. This is the per-task body of `write_payloads`."""
    write = partial(_write, files, root, lru_cache(files.create_dir))
    for batch in batches:
        to_write = batch.filter(batch["payload"].is_valid())
        contents = {
            key: payload.as_buffer()
            for key, payload in zip(to_write["s3_key"].to_pylist(), to_write["payload"])
        }
        list(
            _run_concurrently(
                (partial(_write_object, write, key, contents[key]), 0)
                for key in sorted(contents)
            )
        )
        yield batch.drop_columns("payload")


def write_payloads(objects_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each non-null `payload` to `s3_key` under the folder, and return the rows without `payload`.

    A row is emitted only after its payload is written. Task retries are idempotent.
    """
    folder = HadoopFileSystem(objects_df.sparkSession, folder).qualified(folder)
    schema = objects_df.drop("payload").schema
    return objects_df.mapInArrow(
        lambda batches: write_payload_batches(*resolve_filesystem(folder), batches),
        schema,
    )


def write_folder(objects_df: DataFrame, folder: str) -> None:
    """Write each `payload` to the file `s3_key` under the folder."""
    write_payloads(objects_df.select("s3_key", "payload"), folder).write.format(
        "noop"
    ).mode("append").save()
