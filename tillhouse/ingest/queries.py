"""Run the ingestion jobs on a directory of exported tables, using a temporary lake, and return their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.ingest import collectors, shop
from tillhouse.ingest.order_replay import publish_orders
from tillhouse.layers.views import Views
from tillhouse.sources import raw_zone
from tillhouse.sources.database import ShopDatabase
from tillhouse.sources.inputs import DEFAULT_RUN_TIME, read_input
from tillhouse.sources.topic import Topic, decode_orders
from tillhouse.storage.lake import Lake


def crawl_products_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product records from every crawl run to the raw zone and read them back."""
    lake = Lake.temporary(spark)
    collectors.store_product_snapshots(
        lake, read_input(spark, data_dir, "search_responses")
    )
    return raw_zone.read_published(lake, raw_zone.PRODUCTS)


def track_prices_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price records from every tracking run to the raw zone and read them back."""
    lake = Lake.temporary(spark)
    collectors.store_price_history(lake, read_input(spark, data_dir, "price_responses"))
    return raw_zone.read_published(lake, raw_zone.PRICES)


def export_users_to_raw(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write a snapshot of the shop's users for ``run_time`` to the raw zone and read it back."""
    lake = Lake.temporary(spark)
    shop.export_users(lake, read_input(spark, data_dir, "shop_users"), run_time)
    return raw_zone.read_published(lake, raw_zone.USERS).select(
        "user_id", "name", "email", "created_at", "run_stamp"
    )


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every order event and return the messages with their decoded fields."""
    published = publish_orders(
        Lake.temporary(spark),
        read_input(spark, data_dir, "order_events"),
        Topic.configured(spark),
    )
    return decode_orders(published).drop("is_valid")


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order topic's messages and decode their payloads into typed columns."""
    messages = read_input(spark, data_dir, "order_messages")
    deduplicated = messages.select(
        "partition_id", "msg_offset", "broker_time", "payload"
    ).distinct()
    return decode_orders(deduplicated).drop("payload")


def shop_tables_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the shop's tables to bronze, from the database if one is configured, and return a key integrity report."""
    lake = Lake.temporary(spark)
    database = ShopDatabase.configured(spark)
    if database:
        tables = shop.read_shop_tables(database)
    else:
        tables = {name: read_input(spark, data_dir, name) for name in shop.SHOP_TABLES}
    shop.copy_to_bronze(lake, tables, DEFAULT_RUN_TIME)
    return shop.key_report(
        lake.shop_users.read(), lake.shop_products.read(), lake.shop_carts.read()
    )


def insert_shop_products(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Insert new crawled products and return the inserted rows.

    The target is the shop database if one is configured, otherwise a copy of ``shop_products``.
    """
    target = ShopDatabase.configured(spark)
    if target is None:
        target = Lake.temporary(spark).table("shop/products", schemas.SHOP_PRODUCTS)
        target.append_once(read_input(spark, data_dir, "shop_products"), "imported")
    return shop.insert_products(
        target, Views(spark, data_dir).silver_products, run_time
    ).drop("currency")
