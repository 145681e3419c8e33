"""Spark session setup and concurrent execution of independent actions."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_ACCURATE_BLOCK_SKEW_KEY = "spark.shuffle.accurateBlockSkewedFactor"
SPARK_CONF = {
    # Joins rely on adaptive query execution to broadcast small inputs at runtime and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark records only the average shuffle block size, which would hide data skew.
    _ACCURATE_BLOCK_SKEW_KEY: "5",
    # Use a shuffled hash join when every partition is within this threshold, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A monthly close generates more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for; resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("fundtally").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def warn_if_hot_keys_stay_hidden(spark: SparkSession) -> None:
    """Warn once per session if the setting needed to detect and split skewed join partitions is missing."""
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 2000
        and spark.conf.get(_ACCURATE_BLOCK_SKEW_KEY, None) is None
    ):
        log.warning(
            "With over 2,000 shuffle partitions, hot keys are split only if %s is set",
            _ACCURATE_BLOCK_SKEW_KEY,
        )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order; ``at_once`` limits concurrency.

    This keeps the cluster busy when an action's final stage has low parallelism. Waits for all actions to finish
    before raising the first failure.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
