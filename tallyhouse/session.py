"""Helpers to create and configure a Spark session and share it between threads."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed size, and rows that share a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Rows are costly to parse and format, so even a small shuffle is worth spreading over idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
    # Graph iterations and micro-batches repeat their plans, and the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default, partition discovery launches one listing task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default config; resource sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def built_once[T](build: Callable[[], T]) -> Callable[[], T]:
    """Memoize a function that builds column expressions for the lifetime of the active SparkContext."""
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve executor utilization.

    Wait for all actions to finish, then return their results or raise the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
