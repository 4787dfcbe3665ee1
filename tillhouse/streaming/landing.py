"""Land messages from the order topic as JSON Lines files in the raw zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.json_text import is_object
from tillhouse.sources.topic import ORDER_TOPIC, get_topic_name
from tillhouse.storage.raw_files import publish_files_once, line_writer
from tillhouse.streaming.orders import REASON_UNDECODABLE, get_quarantine_table
from tillhouse.streaming.streams import Streams

log = logging.getLogger(__name__)

JOB_NAME = "land_orders"


def land_orders(streams: Streams, order_messages: DataFrame) -> list[StreamingQuery]:
    """Land each JSON object unchanged and exactly once, by topic and broker date. Quarantine all other messages."""
    lake = streams.lake
    topic = get_topic_name(streams.lake.spark)
    job_name = JOB_NAME if topic == ORDER_TOPIC else f"{JOB_NAME}_{topic}"

    def land_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Valid JSON only has line breaks between tokens, so they can safely be replaced with spaces.
        lines_df = batch_df.filter("is_valid").select(
            F.to_date("broker_time").alias("folder"),
            F.translate("payload", "\r\n", "  ").alias("value"),
        )
        write_fn = line_writer(lines_df).mode("overwrite").option("lineSep", "\n").text
        staging_dir = f"{streams.checkpoint(job_name)}/landed/{batch_name}"
        publish_files_once(
            lake, write_fn, staging_dir, f"raw/{topic}", f"batch-{batch_name}", "jsonl"
        )
        undecodable_df = batch_df.filter(~F.col("is_valid")).withColumn(
            "reason", F.lit(REASON_UNDECODABLE)
        )
        quarantined_count = get_quarantine_table(lake, job_name).append_once(
            undecodable_df, batch_name
        )
        log.info(
            "batch %s: %d rows landed, %d set aside",
            batch_name,
            lines_df.count(),
            quarantined_count,
        )

    return [
        streams.each_batch(
            job_name,
            order_messages.withColumn("is_valid", is_object(F.col("payload"))),
            land_batch,
        )
    ]
