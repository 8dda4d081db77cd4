"""Run independent Spark actions concurrently so that small writes do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, InvalidStateError, ThreadPoolExecutor, wait
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Blocks until a step may proceed, and raises if its prerequisite failed. A submitted action's `result` method is one.
WriteBarrier = Callable[[], object]


def open_gate() -> None:
    """No-op barrier for steps with no prerequisites."""


class Milestone:
    """A one-shot latch that lets other threads wait for a point within a step rather than for the whole step.

    Run the step inside `with milestone:`. Exiting the block releases the latch, and an exception raised before the
    release propagates to the waiting threads, so they never block indefinitely.
    """

    def __init__(self):
        self._reached = Future()

    def reach(self) -> None:
        with suppress(InvalidStateError):
            self._reached.set_result(None)

    def wait(self) -> None:
        self._reached.result()

    def __enter__(self) -> "Milestone":
        return self

    def __exit__(self, kind, error: BaseException | None, traceback) -> None:
        if error is not None:
            with suppress(InvalidStateError):
                self._reached.set_exception(error)
        self.reach()


def submit_action(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start an action in a background thread that inherits the caller's job group and scratch directory."""
    executor = ThreadPoolExecutor(1)
    future = executor.submit(
        copy_context().run, inheritable_thread_target(spark)(action)
    )
    executor.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions to completion, then return their results in order or raise the first error in that order."""
    futures = [submit_action(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
