"""Skew-resistant window functions for groups of any size.

A standard window processes each group in a single task. This module samples the data to detect hot groups and
range-partitions them into blocks of consecutive rows. Windows run within each block, and one summary row per block
propagates the result across boundaries. Sampling only affects load balancing; results are exact for any boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.session import get_shuffle_partitions

# The sample size scales with the task count, not the data volume, so block sizes track each task's share of the rows.
SAMPLE_PER_TASK = 40

# A group is hot above this many sampled rows (half a task's share). Every fifth sample after that is a range boundary.
HOT_GROUP_MIN_SAMPLES = 20
SAMPLES_PER_RANGE = 5

MICROSECOND_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class _PrefixScan:
    """An exclusive prefix scan that aggregates ``value`` over the preceding rows of a group sorted in ``direction``."""

    value: Column
    direction: Callable[[str], Column]
    fold: Callable[[Column], Column]
    whole_block: Column
    combine: Callable[..., Column]

    def before(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


class OrderedGroups:
    """Windows partitioned by ``keys`` (empty for a global window) and sorted by ``order_by``, unique within a group.

    The constructor counts and samples ``df``, so it should be stored or materialized. The methods accept any
    DataFrame with the key and sort columns, such as the result of an earlier method call.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        # Hash collisions are harmless: colliding groups just share range boundaries.
        self._group = F.xxhash64(*self.keys) if self.keys else F.lit(0)
        sort_key = F.struct(self._group.alias("_group"), *self.order)

        boundaries_df = _sample_range_boundaries(df, sort_key)
        boundaries_json, self._cut_count, self._hot_groups = boundaries_df.select(
            F.to_json("cuts", MICROSECOND_FORMAT_OPTIONS),
            F.size("cuts"),
            F.array_distinct("cuts._group"),
        ).first()
        sort_key_type = boundaries_df.schema["cuts"].dataType.elementType.toNullable()
        self._position = sort_key.cast(sort_key_type)
        self._cuts = F.sort_array(
            F.from_json(
                F.lit(boundaries_json),
                ArrayType(sort_key_type),
                MICROSECOND_FORMAT_OPTIONS,
            )
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any group is split. If so, each method reads its input twice, so materialize within long chains."""
        return self._cut_count > 0

    def previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the last non-null ``value`` among the group's preceding rows."""
        last_in_block = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._add(
            df,
            output_col,
            _PrefixScan(value, F.asc, _last_non_null, last_in_block, F.coalesce),
        )

    def following(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the first non-null ``value`` among the group's following rows."""
        first_in_block = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._add(
            df,
            output_col,
            _PrefixScan(value, F.desc, _last_non_null, first_in_block, F.coalesce),
        )

    def total_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the running sum of ``value`` over the group's preceding rows (zero for the first)."""
        return self._add(
            df,
            output_col,
            _PrefixScan(value, F.asc, F.sum, F.sum(value), _null_safe_sum),
        )

    def _add(self, df: DataFrame, output_col: str, scan: _PrefixScan) -> DataFrame:
        if self.keys and not self.has_cuts:
            return df.withColumn(
                output_col, scan.combine(scan.before(scan.value, self.keys, self.order))
            )

        group_keys = ["_group", *self.keys]
        is_hot = self._group.isin(self._hot_groups)
        block_keys = [*group_keys, "_block"]
        block_id = F.struct(*block_keys).alias("_block_id")
        summaries_df = (
            self._with_block(df.filter(is_hot), is_hot)
            .groupBy(block_keys)
            .agg(scan.whole_block.alias("_summary"))
        )
        # At most two rows per boundary and a few boundaries per task: small enough for one window and a broadcast.
        block_prefixes_df = summaries_df.select(
            block_id,
            scan.before(F.col("_summary"), group_keys, ["_block"]).alias("_carried"),
        )
        return (
            self._with_block(df, is_hot)
            .withColumn("_in_block", scan.before(scan.value, block_keys, self.order))
            .select("*", block_id)
            .join(F.broadcast(block_prefixes_df), "_block_id", "left")
            .select(
                *df.columns,
                scan.combine(F.col("_in_block"), F.col("_carried")).alias(output_col)
            )
        )

    def _with_block(self, df: DataFrame, is_hot: Column) -> DataFrame:
        """Add ``_group`` and ``_block``, the range index found by binary search (zero outside hot groups)."""
        block_index = F.col("_block")
        search_df = df.withColumns(
            {"_position": F.when(is_hot, self._position), "_block": F.lit(0)}
        )
        for bit in reversed(range(self._cut_count.bit_length())):
            candidate_index = block_index + (1 << bit)
            at_or_after_boundary = F.col("_position") >= F.get(
                self._cuts, candidate_index - 1
            )
            search_df = search_df.withColumn(
                "_block",
                F.when(at_or_after_boundary, candidate_index).otherwise(block_index),
            )
        # Each step references the previous one several times. The generator stops Spark from inlining them all.
        return search_df.select(
            *df.columns,
            F.inline(F.array(F.struct(self._group.alias("_group"), block_index)))
        )


def _sample_range_boundaries(df: DataFrame, sort_key: Column) -> DataFrame:
    """Return a single row with ``cuts``, an array of evenly spaced range boundaries within the hot groups."""
    sample_size = SAMPLE_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sampled_df = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)

    def is_boundary(sample_key: Column, index: Column) -> Column:
        return (index % SAMPLES_PER_RANGE == 0) & (
            F.get("sample", index - HOT_GROUP_MIN_SAMPLES)["_group"]
            == sample_key["_group"]
        )

    sorted_sample_df = sampled_df.agg(
        F.sort_array(F.collect_list(sort_key)).alias("sample")
    )
    return sorted_sample_df.select(F.filter("sample", is_boundary).alias("cuts"))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_sum(first: Column, *others: Column) -> Column:
    return sum(map(F.zeroifnull, others), F.zeroifnull(first))
