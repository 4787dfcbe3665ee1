"""A skew-resistant many-to-many join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize_with_count

TILE_ROWS = 1000


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    tile_rows: int | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides to distribute their matches across tasks as tiles.

    Adaptive query execution detects skew from input size, so it misses keys whose few rows fan out into many.
    Each tile has about ``tile_rows`` rows from each side. Both inputs are read twice and should have distinct rows.
    """
    tile_rows = tile_rows or TILE_ROWS
    tagged_keys_df = left_df.select(*join_keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*join_keys, F.lit(False))
    )
    is_left = F.col("_is_left")
    salt_counts_df = tagged_keys_df.groupBy(*join_keys).agg(
        F.ceil(F.count_if(is_left) / tile_rows).alias("_rows"),
        F.ceil(F.count_if(~is_left) / tile_rows).alias("_columns"),
    )
    salt_counts_df, hot_key_count = materialize_with_count(
        salt_counts_df.filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if not hot_key_count:
        return left_df.join(right_df, list(join_keys))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined_df = lookup_join(df, salt_counts_df, join_keys).fillna(
            1, ["_rows", "_columns"]
        )
        return joined_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{salt_col}s").alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )

    salted_keys = [*join_keys, "_row", "_column"]
    salted_left_df = salt_and_replicate(left_df, "_row", "_column").repartition(
        get_shuffle_partitions(left_df.sparkSession), *salted_keys
    )
    return salted_left_df.join(
        salt_and_replicate(right_df, "_column", "_row").hint("merge"), salted_keys
    ).drop("_row", "_column")
