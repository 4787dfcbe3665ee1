"""Test that the Bloom filter prunes most unmatched rows before a join without changing the result."""

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillhouse.llm import sparse_joins
from tillhouse.llm.sparse_joins import sparse_lookup, split_by_keys, exclude_keys


def test_bloom_filter_prunes_most_unmatched_rows(spark):
    candidates_df, pruned_df = split_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 20), "id"
    )
    assert 1000 <= candidates_df.count() == 20_000 - pruned_df.count() < 1020


@pytest.mark.parametrize(
    "limits", [{"BITMAP_BITS": 256, "MAX_BITMAPS": 1}, {"MAX_FILTERED_KEYS": 4}]
)
def test_join_is_exact_when_bloom_filter_is_saturated_or_skipped(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(sparse_joins, name, value)
    docs = spark.range(300).select(F.nullif("id", F.lit(7)).alias("key"), "id")
    lookup_df = spark.range(0, 300, 3).select(
        F.col("id").alias("key"), F.lit(True).alias("found")
    )
    assert rows(sparse_lookup(docs, lookup_df, "key"), "id", "found") == [
        (n, n % 3 == 0 or None) for n in range(300)
    ]
    assert rows(exclude_keys(docs, F.col("key"), lookup_df.select("key")), "id") == [
        (n,) for n in range(300) if n % 3
    ]
