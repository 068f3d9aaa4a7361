"""Spark session setup, and checkpointing of intermediate results to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A floating-point sum can differ in its last digit when a task is retried. If that sum is a
    # shuffle key, all downstream tasks that read the shuffle must be retried too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    # Enlarge the codegen cache and share entries; a few dozen queries would otherwise thrash it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every Column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyframe").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyframe-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _process_temp_folder().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for column pruning and size stats."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_and_measure(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it along with the value of one aggregate expression.

    An ``Observation`` would save a job, but blocks forever if a busy cluster drops its event.
    """
    checkpointed_df = checkpoint(df)
    return checkpointed_df, checkpointed_df.agg(agg_expr).first()[0]
