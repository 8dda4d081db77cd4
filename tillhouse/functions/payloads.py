"""Checksums and gzip decompression for binary payloads.

Spark has no gzip function, so decompression is the only parsing step that runs in Python.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

BATCH_BYTES = 32 * 2**20
# Spark rows and Arrow arrays must stay under 2 GiB. Leave headroom, as a file may be added to a nearly full batch.
MAX_DECOMPRESSED_BYTES = 2**31 - 2 * BATCH_BYTES
# Theoretical maximum compression ratio of DEFLATE.
MAX_DEFLATE_RATIO = 1032


def file_checksum(payload: str) -> str:
    """Return the lowercase hex SHA-256 of the raw payload, before decompression."""
    return f"sha2({payload}, 256)"


def is_gzip(payload: str) -> str:
    """Check whether the payload starts with the gzip magic bytes. File names do not reliably indicate compression."""
    return f"(substring({payload}, 1, 2) = X'1F8B')"


def binary_batches(values: Iterable[bytes | None]) -> Iterator[pa.Array]:
    """Batch whole files into Arrow arrays of about `BATCH_BYTES`, regardless of the input batch's row count."""
    batch, batch_bytes = [], 0
    for value in values:
        batch.append(value)
        batch_bytes += len(value or b"")
        if batch_bytes >= BATCH_BYTES:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, pa.binary())


def _fits_row_limit(compressed: bytes) -> bool:
    """Check that the decompressed size is within `MAX_DECOMPRESSED_BYTES`.

    A payload large enough to exceed the limit is measured by streaming decompression, discarding the output.
    """
    if len(compressed) * MAX_DEFLATE_RATIO <= MAX_DECOMPRESSED_BYTES:
        return True
    with gzip.GzipFile(fileobj=io.BytesIO(compressed)) as stream:
        return stream.seek(MAX_DECOMPRESSED_BYTES + 1) <= MAX_DECOMPRESSED_BYTES


def _gunzip(compressed: bytes | None) -> bytes | None:
    try:
        return (
            gzip.decompress(compressed)
            if compressed and _fits_row_limit(compressed)
            else None
        )
    except (OSError, EOFError, zlib.error):
        return None


def _gunzip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from binary_batches(_gunzip(compressed.as_py()) for compressed in batch)


def decompress_payload(payload: str) -> Column:
    """Decompress a gzip payload. Uncompressed payloads pass through without leaving the JVM.

    Returns null if the gzip data is corrupt or exceeds Spark's row size limit, so one bad file does not fail the job.
    """
    gunzip_udf = F.arrow_udf(_gunzip_batches, BinaryType())
    return F.coalesce(
        F.expr(f"IF({is_gzip(payload)}, NULL, {payload})"),
        gunzip_udf(F.expr(f"IF({is_gzip(payload)}, {payload}, NULL)")),
    )
