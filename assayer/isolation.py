"""Run independent Spark jobs concurrently, isolating failures so one file, table or rule cannot abort the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Generic, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
# Beyond this many rules, compiling a single query plan costs more than an extra scan.
ITEMS_PER_SCAN = 500


@dataclass(frozen=True)
class Attempt(Generic[Item, Result]):
    """The outcome of processing one item: a result or an error."""

    item: Item
    result: Result | None = None
    error: Exception | None = None


def get_root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause message, without the query plan or stack trace that Spark appends."""
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.getMessage() or cause.toString()
    lines = message.strip().splitlines()
    return lines[0] if lines else type(error).__name__


def attempt_each(
    spark: SparkSession, items: Iterable[Item], work: Callable[[Item], Result]
) -> list[Attempt[Item, Result]]:
    """Call ``work`` on each item in a bounded thread pool, capturing exceptions instead of raising them."""

    def try_process(item: Item) -> Attempt[Item, Result]:
        try:
            return Attempt(item, result=work(item))
        except Exception as error:
            return Attempt(item, error=error)

    # Each job inherits its own copy of the caller's job group, so cancelling the group also cancels the job.
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(try_process), item)
            for item in items
        ]
        return [future.result() for future in futures]


def attempt_batch_with_bisection(
    spark: SparkSession,
    items: Sequence[Item],
    work: Callable[[Sequence[Item]], Sequence[Result]],
) -> list[Attempt[Item, Result]]:
    """Process the items in one call to ``work`` so they share a scan. ``work`` must return one result per item.

    On failure, bisect recursively to isolate the failing items. Long lists run in batches of ``ITEMS_PER_SCAN``.
    """
    if len(items) > ITEMS_PER_SCAN:
        batches = [
            items[start : start + ITEMS_PER_SCAN]
            for start in range(0, len(items), ITEMS_PER_SCAN)
        ]
        return [
            attempt
            for batch in batches
            for attempt in attempt_batch_with_bisection(spark, batch, work)
        ]
    try:
        return (
            [
                Attempt(item, result)
                for item, result in zip(items, work(items), strict=True)
            ]
            if items
            else []
        )
    except Exception as error:
        if len(items) == 1:
            return [Attempt(items[0], error=error)]
    halves = items[: len(items) // 2], items[len(items) // 2 :]
    left_attempts, right_attempts = map_concurrently(
        spark, halves, lambda half: attempt_batch_with_bisection(spark, half, work)
    )
    return left_attempts + right_attempts


def survivors(
    spark: SparkSession, items: Iterable[Item], work: Callable[[Item], Result]
) -> list[Result]:
    """Process items concurrently and return the successful results. Failed items are logged and skipped."""
    results = []
    for attempt in attempt_each(spark, items, work):
        if attempt.error is None:
            results.append(attempt.result)
        else:
            log.error(
                "Left out %s: %s", attempt.item, get_root_cause_message(attempt.error)
            )
    return results


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], work: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``work`` to all items concurrently and return the results in input order. Raise if any item fails."""
    attempts = attempt_each(spark, items, work)
    for attempt in attempts:
        if attempt.error is not None:
            raise attempt.error
    return [attempt.result for attempt in attempts]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results in input order. Raise if any job fails."""
    return map_concurrently(spark, jobs, lambda job: job())
