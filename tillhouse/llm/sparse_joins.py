"""Join results for a subset of documents back to the corpus without shuffling the text of the rest.

The documents are scanned twice: once for rows ruled out by a Bloom filter on the join keys, which skip the shuffle,
and once for candidate rows, which are joined. The filter is built from Spark bitmaps and is only an optimization; the
join resolves any false positives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import stored
from tillhouse.operators.lookup import lookup_join

# Each key sets a few bits in a single bitmap, whose size is fixed by Spark.
BITMAP_BITS = 32_768
BITS_SET_PER_KEY = 4
BITS_PER_KEY = 32

# Caps the broadcast filter at 32 MiB.
MAX_BITMAPS = 8192

# Above this key count, the false positive rate is too high to justify the second scan.
MAX_FILTERED_KEYS = MAX_BITMAPS * BITMAP_BITS // 3


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows whose key definitely is not.

    ``lookup_df`` should already be materialized, and the key must have the same type in both DataFrames.
    """
    key_count = lookup_df.count()
    if key_count > MAX_FILTERED_KEYS:
        return df, df.filter(F.lit(False))
    bucket = F.pmod(
        F.xxhash64(key),
        F.lit(
            min(math.ceil((key_count + 1) * BITS_PER_KEY / BITMAP_BITS), MAX_BITMAPS)
        ),
    )
    bits = [
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BITMAP_BITS)).cast("int")
        for seed in range(BITS_SET_PER_KEY)
    ]
    bitmaps = (
        lookup_df.select(
            bucket.alias("_number"), F.explode(F.array(*bits)).alias("bit")
        )
        .groupBy("_number")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    joined = df.join(F.broadcast(bitmaps), bucket == F.col("_number"), "left")
    may_match = F.coalesce(
        F.least(*[_is_bit_set(F.col("_bitmap"), bit) for bit in bits]), F.lit(False)
    )
    return joined.filter(may_match).drop("_number", "_bitmap"), joined.filter(
        ~may_match
    ).drop("_number", "_bitmap")


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` on ``key`` to a lookup table that matches only some of its rows."""
    lookup_df = stored(lookup_df)
    candidates, unmatched = split_by_keys(df, lookup_df, key)
    return lookup_join(candidates, lookup_df, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def exclude_keys(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` on ``key`` against the single column of ``excluded``, preserving all columns of ``docs``."""
    excluded = stored(excluded.toDF("key").distinct())
    candidates, unmatched = split_by_keys(
        docs.select(key.alias("key"), F.struct("*").alias("document")), excluded, "key"
    )
    return (
        candidates.join(excluded, "key", "left_anti")
        .union(unmatched)
        .select("document.*")
    )


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return F.bit_get(byte, bit % 8) == 1
