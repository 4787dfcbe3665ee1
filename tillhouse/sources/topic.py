"""Kafka access and JSON serialization for order messages."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.json_text import object_fields, to_json_object
from tillhouse.schemas import RAW_ORDER
from tillhouse.session import get_conf_by_prefix, get_shuffle_partitions
from tillhouse.sizing import repartition_for_parsing
from tillhouse.sources.raw_zone import cast_fields

# The topic to which the shop publishes its orders.
ORDER_TOPIC = "order_raw"

SERVERS_SETTING = "spark.tillhouse.kafka.servers"
TOPIC_SETTING = "spark.tillhouse.kafka.topic"
OPTIONS_PREFIX = "spark.tillhouse.kafka.option"


def get_topic_name(spark: SparkSession) -> str:
    """Return the configured topic name, defaulting to the order topic. Its raw zone folder has the same name."""
    name = spark.conf.get(TOPIC_SETTING, ORDER_TOPIC)
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"{name!r} is not the name of one topic")
    return name


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath.

    ``options``, such as ``kafka.group.id`` or credentials, pass through to the connector and override library defaults.
    """

    servers: str
    name: str = ORDER_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Topic | None":
        """Build from the session config, or return None if no brokers are configured."""
        servers = spark.conf.get(SERVERS_SETTING, None)
        return (
            cls(
                servers,
                get_topic_name(spark),
                get_conf_by_prefix(spark, OPTIONS_PREFIX),
            )
            if servers
            else None
        )

    def subscription(
        self, min_batch: int = 20, max_batch: int = 50_000_000, max_wait: str = "1m"
    ) -> dict[str, str]:
        """Return options to read from the earliest offset, waiting up to ``max_wait`` for ``min_batch`` messages."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minOffsetsPerTrigger": str(min_batch),
            "maxOffsetsPerTrigger": str(max_batch),
            "maxTriggerDelay": max_wait,
        }

    def stream(self, spark: SparkSession, drain: bool = False) -> DataFrame:
        """Read the topic as a stream of order messages. With ``drain``, a final partial batch is not delayed."""
        # minPartitions splits a high-volume Kafka partition across several tasks.
        options = (
            self.subscription()
            | {"minPartitions": str(get_shuffle_partitions(spark))}
            | dict(self.options)
        )
        if drain:
            options["minOffsetsPerTrigger"] = "1"
        return to_order_messages(spark.readStream.load(format="kafka", **options))

    def send(self, messages_df: DataFrame) -> None:
        """Produce each ``payload`` as UTF-8. Messages have no key, so they are distributed evenly across partitions."""
        records_df = messages_df.select(F.col("payload").cast("binary").alias("value"))
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name} | dict(
            self.options
        )
        records_df.write.save(format="kafka", **options)


def to_order_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``order_messages`` schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )


def encode_orders(orders_df: DataFrame) -> DataFrame:
    """Serialize each row to a single-line JSON ``payload`` with exactly the raw order fields."""
    return orders_df.select(to_json_object(*RAW_ORDER.names).alias("payload"))


def decode_orders(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` of a batch or streaming DataFrame, adding ``is_valid`` and the raw order fields.

    A payload is valid if it is exactly one JSON object. Invalid payloads produce null fields.
    """
    df = repartition_for_parsing(messages_df).withColumn(
        "record", evaluate_once(object_fields(F.col("payload"), RAW_ORDER.names))
    )
    record = F.col("record")
    return df.select(
        *messages_df.columns,
        record.isNotNull().alias("is_valid"),
        *cast_fields(record, RAW_ORDER),
    )
