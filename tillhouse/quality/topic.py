"""Delivery audits for the order topic. They read only offsets and timestamps, never message payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import OrderedGroups


def order_micro_batches(order_messages: DataFrame, batch_size: int = 20) -> DataFrame:
    """Summarize each topic partition in batches of ``batch_size`` offsets, assigned independently of arrival time."""
    batch_no = F.expr(
        f"(msg_offset - pmod(msg_offset, {batch_size:d})) div {batch_size:d}"
    )
    batches = order_messages.groupBy("partition_id", batch_no.alias("batch_no")).agg(
        F.count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_time").alias("opened_at"),
        F.max("broker_time").alias("closed_at"),
    )
    return batches.withColumn("is_full", F.col("messages") == batch_size)


def topic_delivery_audit(order_messages: DataFrame) -> DataFrame:
    """Return maximal contiguous ranges of missing or duplicated offsets, without enumerating the offsets in a gap."""
    offset = F.col("msg_offset")
    by_partition = OrderedGroups(order_messages, ["partition_id"], ["msg_offset"])
    delivered = order_messages.groupBy("partition_id", "msg_offset").agg(
        (F.count("*") - 1).alias("extra_rows")
    )

    after_gap = by_partition.previous(delivered, offset, "before").filter(
        offset > F.col("before") + 1
    )
    gaps = after_gap.select(
        "partition_id", F.col("before") + 1, offset - 1, F.lit("lost"), F.lit(0)
    )

    # Gaps and islands: offset minus rank is constant within a range of consecutive offsets.
    ranked = by_partition.total_before(
        delivered.filter(F.col("extra_rows") > 0), F.lit(1), "rank"
    )
    duplicates = (
        ranked.groupBy("partition_id", (offset - F.col("rank")).alias("run"))
        .agg(F.min(offset), F.max(offset), F.lit("repeated"), F.sum("extra_rows"))
        .drop("run")
    )
    ranges = gaps.union(duplicates).toDF(
        "partition_id", "first_offset", "last_offset", "kind", "extra_rows"
    )
    offset_count = (F.col("last_offset") - F.col("first_offset") + 1).alias("offsets")
    return ranges.select(
        "partition_id",
        "first_offset",
        "last_offset",
        "kind",
        offset_count,
        "extra_rows",
    )
