"""Order tables maintained directly from the topic: first-seen orders, current versions and the live feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.money import order_amount
from tillhouse.layers import gold
from tillhouse.layers.silver import (
    ORDER_RANKING_COLUMNS,
    to_silver_orders,
    cleaned_order_values,
    order_versions,
    to_order_versions,
)
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.survivors import deduplicate_by_rank
from tillhouse.sources.topic import decode_orders
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import Table, partition_name
from tillhouse.streaming.streams import Streams

# A message is live if its order time precedes its broker timestamp by at most this interval.
MAX_LATENESS = timedelta(hours=24)

REASON_UNDECODABLE = "undecodable"

QUARANTINED_MESSAGES = schemas.columns(schemas.ORDER_MESSAGES, reason=schemas.TEXT)
FIRST_SEEN_ORDERS = schemas.columns(schemas.SILVER_ORDERS[:-1])
LIVE_ORDERS = schemas.columns(FIRST_SEEN_ORDERS, total_amount=schemas.MONEY)


def get_quarantine_table(lake: Lake, job_name: str) -> Table:
    """Return the table of messages rejected by a job, each with its ``reason``."""
    return lake.table(f"quarantine/topic/{job_name}", QUARANTINED_MESSAGES)


def get_first_seen_table(lake: Lake) -> Table:
    """Return the table that holds the first-seen version of each order."""
    return lake.table("live/first_seen_orders", FIRST_SEEN_ORDERS)


def live_feed_table(lake: Lake) -> Table:
    """Return the table of distinct live order versions."""
    return lake.table("live/orders", LIVE_ORDERS)


def live_facts_table(lake: Lake) -> BucketedTable:
    """Return the streaming order fact table. It is separate from the nightly fact table, which has its own writer."""
    return lake.bucketed_table(
        "gold/live_fact_orders", schemas.FACT_ORDERS, "date_key", "order_id"
    )


def get_live_order_versions(order_messages: DataFrame) -> DataFrame:
    """Return the cleaned orders from live messages, including duplicates. The event-time filter is stateless."""
    live_df = order_versions(decode_orders(order_messages)).filter(
        _invalid_event_time_reason().isNull()
    )
    return to_silver_orders(live_df).drop("order_date")


def live_orders(order_messages: DataFrame) -> DataFrame:
    """Return a deduplicated stream of live order versions with ``total_amount`` added."""
    return (
        get_live_order_versions(order_messages)
        .dropDuplicates()
        .withColumn("total_amount", order_amount())
    )


def deduplicate_orders(
    streams: Streams, order_messages: DataFrame
) -> list[StreamingQuery]:
    """Append the first-seen version of each order. Replays can arrive at any time, so IDs never expire from state."""
    orders_df = to_silver_orders(
        order_versions(decode_orders(order_messages))
    ).dropDuplicates(["order_id"])
    return [
        streams.append(
            "deduplicate_orders", orders_df, get_first_seen_table(streams.lake)
        )
    ]


def feed_live_orders(
    streams: Streams, order_messages: DataFrame
) -> list[StreamingQuery]:
    """Append live orders to the feed and quarantine all other messages with a rejection reason."""
    return [
        streams.append(
            "live_orders", live_orders(order_messages), live_feed_table(streams.lake)
        ),
        _set_aside(
            streams,
            "live_orders",
            order_messages,
            F.coalesce(_invalid_message_reason(), _invalid_event_time_reason()),
        ),
    ]


def upsert_order_facts(
    streams: Streams, order_messages: DataFrame
) -> list[StreamingQuery]:
    """Upsert each order's highest-ranked version into the fact table, even with late or out-of-order messages.

    Streaming state tracks every date an order has had, so a batch reads only its orders' buckets in those date
    partitions. New orders are appended, and only an amendment rewrites a bucket. Amendments have no lateness limit,
    so the state retains one small row for every order.
    """
    table = live_facts_table(streams.lake)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        table.recover()
        lookup_keys_df = batch_df.select("order_id", F.explode("dates").alias("date"))
        existing_df = table.rows_at(
            lookup_keys_df.withColumn("date_key", F.col("date").try_cast(schemas.DATE))
        )
        versions_df = to_order_versions(existing_df).unionByName(
            batch_df.select("order_id", "survivor.*")
        )
        table.revise(
            existing_df,
            gold.fact_orders(
                to_silver_orders(
                    deduplicate_by_rank(
                        versions_df, ["order_id"], ORDER_RANKING_COLUMNS
                    )
                )
            ),
        )

    orders_df = (
        order_versions(decode_orders(order_messages))
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*ORDER_RANKING_COLUMNS)).alias("survivor"),
            F.collect_set(partition_name(F.to_date("order_time"))).alias("dates"),
        )
    )
    return [
        streams.each_batch("order_facts", orders_df, upsert_batch, mode="update"),
        _set_aside(streams, "order_facts", order_messages, _invalid_message_reason()),
    ]


def _invalid_message_reason() -> Column:
    return F.when(~F.col("is_valid"), REASON_UNDECODABLE).when(
        F.isnull("order_id"), "null_order_id"
    )


def _invalid_event_time_reason() -> Column:
    order_time = F.col("order_time")
    broker_time = F.col("broker_time")
    is_late = order_time < broker_time - MAX_LATENESS
    return (
        F.when(order_time.isNull(), "bad_time")
        .when(order_time > broker_time, "future_dated")
        .when(is_late, "late")
    )


def _set_aside(
    streams: Streams, job_name: str, order_messages: DataFrame, reason: Column
) -> StreamingQuery:
    flagged_df = (
        decode_orders(order_messages)
        .withColumns(cleaned_order_values())
        .withColumn("reason", reason)
    )
    return streams.append(
        f"{job_name}_set_aside",
        filter_not_null(flagged_df, "reason"),
        get_quarantine_table(streams.lake, job_name),
    )
