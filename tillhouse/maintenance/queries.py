"""Maintenance jobs that run against a temporary lake loaded from a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.collectors import extract_crawled_products
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.layers.silver import order_versions
from tillhouse.layers.views import Views
from tillhouse.maintenance.compaction import compact_bronze
from tillhouse.maintenance.order_merge import merge_orders, restate_revenue
from tillhouse.maintenance.product_upsert import upsert_products
from tillhouse.sources.inputs import read_input
from tillhouse.sources.raw_zone import ORDERS
from tillhouse.sources.topic import decode_orders
from tillhouse.storage.lake import Lake


def merge_orders_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's messages into silver orders and return every order with its merge action."""
    lake, increment_df = _prepare_silver_and_increment(spark, data_dir)
    actions_df = merge_orders(lake, increment_df)
    return _with_merge_actions(lake.silver_orders.read(), actions_df, "order_id")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose orders or revenue change when the topic's messages are merged."""
    return restate_revenue(*_prepare_silver_and_increment(spark, data_dir))


def upsert_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest search responses into the product dimension and return every row with its merge action."""
    lake = Lake.temporary(spark)
    lake.dim_products.overwrite(Views(spark, data_dir).dim_products)
    actions_df = upsert_products(
        lake, extract_crawled_products(read_input(spark, data_dir, "search_responses"))
    )
    return _with_merge_actions(lake.dim_products.read(), actions_df, "product_id")


def compact_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze orders into a few files, dropping duplicate loads of a raw file, and return the result."""
    loader = BronzeLoader(Lake.temporary(spark), ORDERS)
    compact_bronze(loader, read_input(spark, data_dir, "order_events"))
    return loader.table.read()


def _prepare_silver_and_increment(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, DataFrame]:
    lake = Lake.temporary(spark)
    lake.silver_orders.overwrite(Views(spark, data_dir).silver_orders)
    return lake, order_versions(
        decode_orders(read_input(spark, data_dir, "order_messages"))
    )


def _with_merge_actions(
    df: DataFrame, actions_df: DataFrame, join_key: str
) -> DataFrame:
    return df.join(actions_df, join_key, "left").withColumn(
        "merge_action", F.coalesce("merge_action", F.lit("unchanged"))
    )
