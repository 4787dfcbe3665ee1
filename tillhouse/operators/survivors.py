"""Deterministic deduplication that is unaffected by input order or repeated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row per key, comparing ``rank_cols`` in order with nulls lowest.

    Returns the key and ranking columns. Partial aggregation reduces hot keys before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*rank_cols)).alias("survivor"))
        .select(*keys, "survivor.*")
    )
