"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.functions.sql import aliased_columns
from tillhouse.session import is_local
from tillhouse.sources.hadoop import HadoopFileSystem, UniqueFolder

OBSERVATION_TIMEOUT_SECONDS = 30
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is removed when this process exits."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{Path(_get_process_temp_dir().name).as_posix()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{_temporary_root.get() or get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once and truncate the lineage. The files are kept, since the caller's result may still need them.

    Parquet is used instead of `checkpoint()` so that downstream reads get column pruning and Spark bases broadcast
    decisions on the actual file size rather than an estimate.
    """
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_observed(
    rows: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, SimpleNamespace]:
    """Like `materialize`, but also return the values of the SQL `aggregates`, observed during the write.

    Spark delivers observed metrics as a listener event and drops events under load. If the metrics do not arrive in
    time, they are computed from the written files instead.
    """
    observation, metrics = Observation(), {}
    materialized = materialize(
        rows.observe(observation, *aliased_columns(**aggregates)), purpose
    )
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return materialized, SimpleNamespace(
        **metrics or materialized.agg(*aliased_columns(**aggregates)).first().asDict()
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write everything materialized in the block to a new directory that is deleted on exit. For long-running jobs."""
    root = get_scratch_root(spark)
    temp_dir = UniqueFolder(HadoopFileSystem(spark, root), f"{root}/batch-")
    token = _temporary_root.set(temp_dir.path)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        temp_dir.discard()


@contextmanager
def materialized_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that streaming micro-batches do not accumulate them."""
    root = get_scratch_root(rows.sparkSession)
    temp_dir = UniqueFolder(
        HadoopFileSystem(rows.sparkSession, root), f"{root}/{purpose}-"
    )
    try:
        yield _round_trip_parquet(rows, temp_dir.path)
    finally:
        temp_dir.discard()
