"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return df.filter(
        reduce(
            lambda left, right: left & right,
            (F.col(col_name).isNotNull() for col_name in cols),
        )
    )


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count, using the keyword names as column names."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("frame")) for name, df in dfs.items()
    )
    return tagged_df.agg(
        *[F.count_if(F.col("frame") == name).alias(name) for name in dfs]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent whole to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
