"""Spark session setup and performance tuning. None of these settings affect job results."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Meter data compresses so well that a small shuffle can still mean heavy computation or many output files. Spark's
# default minimum partition size of 1 MB would coalesce all of that into a single task.
MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "8k",
)

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 32

# Settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = (
    MIN_PARTITION_SIZE_CONF,
    ("spark.sql.adaptive.forceOptimizeSkewedJoin", "true"),
    ("spark.sql.ui.explainMode", "simple"),
    ("spark.sql.execution.arrow.pyspark.enabled", "true"),
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("meterlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS:
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use a quarter of Spark's default partition sizes, as meter data is far larger once decompressed."""
    with (
        default_setting(spark, "spark.sql.files.maxPartitionBytes", "32m"),
        default_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"
        ),
    ):
        yield


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each task keep one file open per output partition, avoiding Spark's default pre-write sort."""
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_CONCURRENT_WRITERS)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with each task, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
