"""Spark session setup and checkpointing to shared scratch storage, so that jobs tolerate executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardlake.errors import LakeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NARROW_ROWS_PER_TASK = 100_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, these timestamps have statistics that let filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoints may contain identifiable data, so delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    job_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName(job_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``; only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise LakeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="wardlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/wardlake-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the row count and any additional aggregates in the same pass."""
    metrics = [
        metric.alias(name)
        for name, metric in {"rows": count("*"), **aggregates}.items()
    ]
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def coalesce_for_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``rows`` to the partition count needed for ``row_count`` narrow rows, to avoid many tiny tasks."""
    return rows.coalesce(max(1, math.ceil(row_count / NARROW_ROWS_PER_TASK)))


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with a few small columns and coalesce it based on its row count."""
    checkpointed_df, metrics = materialize_with_metrics(rows)
    return coalesce_for_row_count(checkpointed_df, metrics["rows"])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
