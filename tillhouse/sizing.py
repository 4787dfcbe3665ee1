"""Partition sizing based on the estimated size of a DataFrame."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_shuffle_partitions

# Spark's minimum file split size per scan task, regardless of how expensive the rows are to process.
MIN_SCAN_BYTES = 4 * 1024 * 1024

# Parsing this much compressed JSON outweighs the overhead of starting a task.
PARSING_TASK_BYTES = 96 * 1024

# Writes up to this size need no splitting, even if all rows go to one output partition.
ONE_TASK_BYTES = 16 * 1024 * 1024

# Target input size per shuffle partition. The partition count is capped to limit driver overhead.
SHUFFLE_TASK_BYTES = 32 * 1024 * 1024
MAX_SHUFFLE_TASKS = 20_000

# Without statistics, Spark falls back to a size estimate above this threshold.
UNKNOWN_BYTES = 1 << 50

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_bytes_or_zero(df: DataFrame) -> int:
    """Like ``estimate_bytes``, but return zero if ``df`` is streaming or has no size statistics."""
    size = 0 if df.isStreaming else estimate_bytes(df)
    return size if size < UNKNOWN_BYTES else 0


def compute_shuffle_partitions(spark: SparkSession, size: int, task_bytes: int) -> int:
    """Return the session's shuffle partition count, increased if partitions of ``size`` would exceed ``task_bytes``."""
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(size / task_bytes), MAX_SHUFFLE_TASKS),
    )


def scale_shuffle_partitions(spark: SparkSession, size: int) -> int:
    """Raise the session's initial shuffle partition count to fit ``size`` bytes, and return the count needed.

    Adaptive query execution coalesces small partitions, but never splits those of a sort or an aggregation.
    """
    num_partitions = compute_shuffle_partitions(spark, size, SHUFFLE_TASK_BYTES)
    if num_partitions > max(
        get_shuffle_partitions(spark),
        int(spark.conf.get(INITIAL_PARTITIONS, None) or 0),
    ):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)
    return num_partitions


def repartition_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition by the output partition columns to avoid writing many small files."""
    if estimate_bytes(df) > ONE_TASK_BYTES:
        # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        return df.hint("rebalance", *partition_columns)
    # A rebalance would coalesce an input this small into one task, which would write all partitions sequentially.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_columns)


def repartition_for_parsing(df: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition an input whose scan is too small to use the available cores. Larger inputs are not shuffled.

    A streaming DataFrame has no size estimate, so it is returned unchanged unless ``size`` is given in bytes.
    """
    if size is None and df.isStreaming:
        return df
    size = estimate_bytes(df) if size is None else size
    num_partitions = min(
        size // PARSING_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * max(size // MIN_SCAN_BYTES, 1)
        else df
    )
