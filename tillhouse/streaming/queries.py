"""Run the streaming jobs over exported tables until all input is processed, and return their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.layers.views import Views
from tillhouse.sizing import estimate_bytes
from tillhouse.sources.inputs import read_input, stream_input
from tillhouse.sources.raw_zone import ORDERS, RawFolder, parse_records, cast_fields
from tillhouse.storage.lake import Lake
from tillhouse.streaming import (
    cart_matches,
    dashboards,
    landing,
    orders,
    price_alerts,
    sessions,
)
from tillhouse.streaming.streams import Streams, await_queries

# The input size is known up front, so the live tables get only as many buckets as it requires.
INPUT_BYTES_PER_BUCKET = 1 << 30


def land_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record landed from the order topic, with its landing date."""
    lake = _run_job_to_completion(
        spark, data_dir, landing.land_orders, "order_messages"
    )
    landing_date = F.to_date(F.split("file_path", "/")[2]).alias("landing_date")
    records_df = parse_records(RawFolder(lake).lines(ORDERS), ORDERS)
    return records_df.select(landing_date, *cast_fields(F.col("record"), ORDERS.schema))


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen version of each order in the topic."""
    lake = _run_job_to_completion(
        spark, data_dir, orders.deduplicate_orders, "order_messages"
    )
    return orders.get_first_seen_table(lake).read_or_empty()


def stream_orders_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table built from the topic, with amendments applied."""
    lake = _run_job_to_completion(
        spark, data_dir, orders.upsert_order_facts, "order_messages"
    )
    return orders.live_facts_table(lake).read_or_empty()


def stream_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order versions that reached the topic within 24 hours of the order time."""
    lake = _run_job_to_completion(
        spark, data_dir, orders.feed_live_orders, "order_messages"
    )
    return orders.live_feed_table(lake).read_or_empty()


def stream_hourly_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live order counts, units and revenue per hour and vendor."""
    lake = Lake.temporary(spark)
    order_messages = stream_input(spark, data_dir, "order_messages")
    lake.silver_products.overwrite(Views(spark, data_dir).silver_products)
    await_queries(
        dashboards.track_hourly_revenue(
            Streams(lake), order_messages, lake.silver_products
        )
    )
    return (
        dashboards.hourly_revenue_table(lake).read_or_empty().drop("last_batch", "day")
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products per 24-hour window, sliding every six hours."""
    lake = _run_job_to_completion(
        spark, data_dir, dashboards.track_trending_products, "order_messages"
    )
    return dashboards.trending_table(lake).read_or_empty().drop("day")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's shopping sessions, including open sessions."""
    lake = _run_job_to_completion(
        spark, data_dir, sessions.track_sessions, "order_messages"
    )
    return sessions.sessions_table(lake).read_or_empty().drop("end_day")


def stream_cart_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart line that was ordered within 24 hours, with its first matching order."""
    lake = _run_job_to_completion(
        spark, data_dir, cart_matches.match_carts, "shop_carts", "order_messages"
    )
    return cart_matches.matches_table(lake).read_or_empty().drop("day")


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drop of 10% or more in a tracked price."""
    lake = _run_job_to_completion(
        spark, data_dir, price_alerts.alert_on_price_drops, "price_history"
    )
    return price_alerts.alerts_table(lake).read_or_empty().drop("month")


def _run_job_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., list[StreamingQuery]],
    *input_names: str
) -> Lake:
    input_bytes = sum(
        estimate_bytes(read_input(spark, data_dir, name)) for name in input_names
    )
    lake = Lake.temporary(spark, buckets=input_bytes // INPUT_BYTES_PER_BUCKET + 1)
    await_queries(
        job(
            Streams(lake),
            *(stream_input(spark, data_dir, name) for name in input_names)
        )
    )
    return lake
