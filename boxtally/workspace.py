"""Temporary directories on the cluster's shared storage.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from boxtally.session import is_local_mode
from boxtally.sources import files

# Cleanup callbacks for the temp paths and tables of the innermost `working_folders` block.
_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("made_in_block")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boxtally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    folder = f"{get_checkpoint_root(spark)}/boxtally-{label}-{uuid.uuid4().hex}"
    _cleanup_callbacks.get([]).append(partial(_remove_folder, spark, folder))
    return folder


def new_temp_table_name(spark: SparkSession, label: str) -> str:
    """Return a unique catalog name for a table stored in a temporary directory."""
    table_name = f"{label}_{uuid.uuid4().hex}"
    _cleanup_callbacks.get([]).append(
        partial(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
    )
    return table_name


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: `out_dir`, or a new temporary path for a one-off run."""
    return out_dir.rstrip("/") if out_dir else new_temp_path(spark, "output")


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    Like `checkpoint()`, this truncates the lineage. It also enables column pruning downstream and
    gives the planner the actual size, so the table is broadcast if it is under the broadcast
    threshold and shuffled otherwise.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, label)
    rows.write.parquet(folder, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def working_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary directories and tables registered inside the block.

    DataFrames backed by those directories must be consumed before the block exits.
    """
    callbacks: list[Callable[[], object]] = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


def _remove_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
