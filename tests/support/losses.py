"""Simulate executor loss in a local session by telling the scheduler that the worker and its shuffle files are gone."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[list[int]]:
    """Repeatedly drop all shuffle output within the block. Yield the IDs of shuffles whose loss was confirmed.

    A failure is injected only when a newer shuffle has produced output, so every job can still finish.
    """
    context = spark.sparkContext._jsc.sc()
    lost_shuffle_ids = []
    stop_event = threading.Event()
    tracker = context.env().mapOutputTracker()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()

    def inject_failures(latest_shuffle_id: int) -> None:
        last_failed_id = latest_shuffle_id
        while not stop_event.wait(0.005):
            while tracker.containsShuffle(latest_shuffle_id + 1):
                latest_shuffle_id += 1
            if latest_shuffle_id > last_failed_id and tracker.getNumAvailableOutputs(
                latest_shuffle_id
            ):
                scheduler.workerRemoved("worker", host, "lost by a test")
                last_failed_id = latest_shuffle_id
                if any(
                    tracker.getNumAvailableOutputs(last_failed_id) == 0
                    for _ in range(100)
                ):
                    lost_shuffle_ids.append(last_failed_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, context.newShuffleId())
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
    future.result()


def assert_fault_tolerant(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query returns the same rows with and without executor loss.

    Doubles are compared to 8 significant digits because summation order can vary between runs.
    """

    def collect_rows() -> Counter:
        rows = query(spark, data_dir).collect()
        return Counter(
            tuple(f"{v:.8g}" if isinstance(v, float) else repr(v) for v in row)
            for row in rows
        )

    expected = collect_rows()
    with losing_shuffle_files(spark) as lost_shuffle_ids:
        actual = collect_rows()
    assert lost_shuffle_ids and expected and actual == expected
