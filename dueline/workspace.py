"""Materialize intermediate results so that they survive executor loss.

All results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dueline.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all executors run on the same machine as the driver."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to every executor."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or checkpoint_dir
        or _temporary_folder(spark)
    )
    if checkpoint_dir is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def _temporary_folder(spark: SparkSession) -> str:
    if not is_single_node(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    path = tempfile.mkdtemp(prefix="dueline-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory.

    Readers get column pruning and accurate size statistics. A checkpoint instead retains its
    plan's size estimate, which compounds with every join in a loop.
    """
    path = scratch_folder(rows.sparkSession, "step")
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    return _materialize_and_measure(checkpoint, rows, totals)


def store_and_measure(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` as Parquet and compute global aggregates in the same pass."""
    return _materialize_and_measure(store, rows, totals)


def _materialize_and_measure(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    totals: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed = rows.observe(
        observation, *(agg.alias(name) for name, agg in totals.items())
    )
    materialized = materialize(observed)
    metrics = observation.get
    return materialized, {name: metrics[name] for name in totals}
