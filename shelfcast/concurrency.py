"""Run independent Spark actions, such as cross-validation fits, concurrently."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 24
CANCEL_INTERVAL_SECONDS = 0.05


class WeightedSemaphore:
    """Limits concurrent actions so that their weights, each a fraction of a shared resource, sum to at most 1."""

    def __init__(self) -> None:
        self._shares: list[float] = []
        self._released = threading.Condition()

    @contextmanager
    def take(self, weight: float) -> Iterator[None]:
        """Block until ``weight`` is available, then hold it. A weight of 0 never blocks; one above 1 is exclusive."""
        with self._released:
            self._released.wait_for(
                lambda: not weight
                or not any(self._shares)
                or sum(self._shares) + weight <= 1
            )
            self._shares.append(weight)
        try:
            yield
        finally:
            with self._released:
                self._shares.remove(weight)
                self._released.notify_all()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    timeout_seconds: float | None = None,
    at_once: int = MAX_THREADS,
) -> list[Result]:
    """Apply ``action`` to each item using up to ``at_once`` threads, and return the results in input order.

    If an action fails or ``timeout_seconds`` elapses, the remaining Spark jobs are cancelled. The original exception
    or a ``TimeoutError`` is raised once they have stopped.
    """
    sc = spark.sparkContext
    job_tag = f"shelfcast-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(min(at_once, MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), item)
            for item in items
        ]
        try:
            done, not_done = wait(futures, timeout_seconds, FIRST_EXCEPTION)
        finally:
            running = [
                future
                for future in futures
                if not future.done() and not future.cancel()
            ]
            # Cancel repeatedly: a fit runs a sequence of short jobs, and a single cancellation can land between two.
            while running:
                sc.cancelJobsWithTag(job_tag)
                running = wait(running, CANCEL_INTERVAL_SECONDS).not_done
    for future in done:
        future.result()
    if not_done:
        raise TimeoutError(f"not done within {timeout_seconds:.1f} seconds")
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
