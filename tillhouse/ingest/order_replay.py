"""Replay bronze orders to the order topic for consumers that need historical events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.topic import ORDER_TOPIC, Topic, encode_orders
from tillhouse.storage.lake import Lake


def publish_orders(
    lake: Lake, order_events: DataFrame, topic: Topic | None
) -> DataFrame:
    """Publish one JSON message per row, including duplicates, and return each message's ``topic`` and ``payload``.

    If no topic is given, overwrite the lake's outbox directory with the messages, one per line.
    """
    messages = encode_orders(order_events)
    if topic:
        topic.send(messages)
    else:
        outbox_path = lake.path(f"outbox/{ORDER_TOPIC}")
        messages.write.mode("overwrite").text(outbox_path, lineSep="\n")
        messages = lake.spark.read.text(outbox_path, lineSep="\n").toDF("payload")
    return messages.select(
        F.lit(topic.name if topic else ORDER_TOPIC).alias("topic"), "payload"
    )
