"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import is_local
from tillhouse.storage.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that all executors can access. It is deleted when the application exits."""
    files, parent_dir = _get_shared_folder(spark)
    return files.folder_until_exit(parent_dir, f"tillhouse-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Bind DataFrames materialized inside the block to ``spark`` and delete their files on exit.

    A streaming job cannot rely on cleanup at application exit, so it runs each micro-batch in its own scope.
    """
    files, parent_dir = _get_shared_folder(spark)
    with files.staging(parent_dir) as scratch_dir:
        token = _scope.set((spark, scratch_dir))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This permanently truncates the lineage and gives downstream steps column pruning and size statistics.
    """
    spark, scratch_dir = _scope.get() or (
        df.sparkSession,
        create_scratch_folder(df.sparkSession, "rows"),
    )
    path = f"{scratch_dir}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``agg_expr``, observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, agg_expr.alias("value"))),
        observation.get["value"],
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))


def _get_shared_folder(spark: SparkSession) -> tuple[HadoopFileSystem, str]:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file:{tempfile.gettempdir()}"
    files = HadoopFileSystem(spark, shared_dir)
    return files, files.qualified(shared_dir)
