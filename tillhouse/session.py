"""Build a Spark session tuned for this library. Results do not depend on any of these settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates come from compressed files and can be 50x too low, so broadcast mainly on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Unlike the default INT96, this encoding has min/max statistics, which enable timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs about ten JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has a few hundred small stages, whose generated code overflows the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use RocksDB so that streaming state, such as per-SKU inventory, does not have to fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Spark re-renders the query plan for its listeners after every stage, so keep the output short.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Maximum number of memory pages that a Spark task can address.
PAGES_PER_TASK = 8192
MEGABYTES_PER_UNIT = {"m": 1, "g": 1 << 10, "t": 1 << 20}


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def get_page_size_settings(settings: Mapping[str, str]) -> dict[str, str]:
    """Return the setting for the smallest memory page size that still lets a task address the whole heap.

    Applies only in local mode with a known heap size. Every sort and aggregation allocates a full page regardless of
    row count, and Spark's default page size is up to 64 MB.
    """
    heap_match = re.fullmatch(
        r"(\d+)([mgt])b?", settings.get("spark.driver.memory", "").lower()
    )
    if not heap_match or not re.fullmatch(
        r"local(\[.*])?", settings.get("spark.master", "")
    ):
        return {}
    return {
        "spark.buffer.pageSize": f"{-(-int(heap_match[1]) * MEGABYTES_PER_UNIT[heap_match[2]] // PAGES_PER_TASK)}m"
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session; `settings` override the defaults."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map=get_page_size_settings(config) | config)
        .getOrCreate()
    )
    if is_local(spark):
        # In local mode, one task per core is enough, and file listing is faster without a separate Spark job.
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 1024,
            # Otherwise a single task writes all the files of a small batch that spans many date partitions.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        }
        for name, value in local_defaults.items():
            spark.conf.set(name, spark.conf.get(name, str(value)))
    return spark
