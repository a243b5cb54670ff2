"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently so that one job's straggler tasks do not leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all steps have finished, so no
    write is still in progress when the caller sees a failure.
    """
    # Each call copies Spark's local properties. Steps sharing a copy would overwrite each other's.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[str, Any], Any], inputs: Mapping[str, Any]
) -> dict[str, Any]:
    """Run ``func(name, value)`` concurrently for all inputs and return results keyed by name."""
    results = run_concurrently(
        spark, *[partial(func, *item) for item in inputs.items()]
    )
    return dict(zip(inputs, results, strict=True))
