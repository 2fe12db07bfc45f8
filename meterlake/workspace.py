"""Helpers for intermediate results, stored in shared storage that all executors reach and that survives their loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from meterlake.session import MIN_PARTITION_SIZE_CONF, default_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/meterlake-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    with default_setting(rows.sparkSession, *MIN_PARTITION_SIZE_CONF):
        return rows.checkpoint()


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Plan the partitions of ``rows`` once, without persisting any data, so every scan uses the same file splits.

    Otherwise the splits depend on the number of cores available when each scan starts.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    with default_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics observed during a completed action. The result may be empty if it processed no rows."""
    # Spark drops the observation when it optimizes away an empty plan, and ``get`` then fails.
    return observation.get if observation._jo.getRow().length() else {}
