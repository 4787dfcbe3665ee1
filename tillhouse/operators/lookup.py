"""Skew-resistant joins to a lookup table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, distributing hot or null join keys across tasks.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if the join itself shuffles both sides, and a table already partitioned by a ``groupBy`` on
    the keys would skip its shuffle. Adding the key hash to the join keys forces a splittable shuffle on both sides.
    Keys of different types are cast to a common type before hashing.
    """
    key_cols = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    common_schema = df.select(key_cols).union(lookup_df.select(key_cols)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    ).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), ["_key_hash", *key_cols], how)
        .drop("_key_hash")
    )
