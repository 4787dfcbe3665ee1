"""Build each lake table from a directory of exported tables, write it to a temporary lake, and read it back."""

import re
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import gold, history, silver, warehouse
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.layers.views import Views
from tillhouse.sources import raw_zone
from tillhouse.sources.inputs import read_input
from tillhouse.steps import overwrite_all
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table


def raw_to_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze orders from JSON Lines files, quarantining malformed lines."""
    return _run_initial_load(spark, data_dir, raw_zone.ORDERS)


def raw_to_bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze users from JSON array exports, quarantining corrupt files in full."""
    return _run_initial_load(spark, data_dir, raw_zone.USERS)


def raw_to_bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze products from crawl snapshots, with consistent types regardless of the files' number formats."""
    return _run_initial_load(spark, data_dir, raw_zone.PRODUCTS)


def raw_to_bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze price history from the tracker's CSV files, quarantining lines that do not have four fields."""
    return _run_initial_load(spark, data_dir, raw_zone.PRICES)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver order table: typed, one row per order, partitioned by order date."""
    lake = Lake.temporary(spark)
    silver.rebuild_orders(lake, read_input(spark, data_dir, "order_events"))
    return lake.silver_orders.read()


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver user table with the latest exported record for each user."""
    lake = Lake.temporary(spark)
    silver.rebuild_users(lake, read_input(spark, data_dir, "user_snapshots"))
    return lake.silver_users.read()


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver product table with the latest crawled record for each product."""
    lake = Lake.temporary(spark)
    silver.rebuild_products(lake, read_input(spark, data_dir, "product_crawls"))
    return lake.silver_products.read()


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver price table with one valid observation per listing and timestamp."""
    lake = Lake.temporary(spark)
    silver.rebuild_prices(lake, read_input(spark, data_dir, "price_history"))
    return lake.silver_prices.read()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold product dimension."""
    return _write_and_read_back(
        Lake.temporary(spark).dim_products, Views(spark, data_dir).dim_products
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold user dimension."""
    return _write_and_read_back(
        Lake.temporary(spark).dim_users, Views(spark, data_dir).dim_users
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold fact table with every order and its amount."""
    return _write_and_read_back(
        Lake.temporary(spark).fact_orders, Views(spark, data_dir).fact_orders
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension extended to cover all order dates, with daily order counts."""
    views = Views(spark, data_dir)
    return gold.order_calendar(views.fact_orders, views.dim_date)


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold SCD2 user dimension, tracking changes to contact details and job."""
    versions = history.dim_users_history(read_input(spark, data_dir, "user_snapshots"))
    return _write_and_read_back(Lake.temporary(spark).dim_users_history, versions)


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold SCD2 product dimension, tracking changes to vendor, title and advertised prices."""
    versions = history.dim_products_history(
        read_input(spark, data_dir, "product_crawls")
    )
    return _write_and_read_back(Lake.temporary(spark).dim_products_history, versions)


def fact_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the buyer's address and job as of the order time."""
    facts = materialize(
        Views(spark, data_dir).fact_orders.select(
            "order_id", "user_id", "order_time", "total_amount"
        )
    )
    return history.fact_user_versions(facts, dim_users_history(spark, data_dir))


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema to the catalog database ``star_<directory name>`` and query it for monthly sales."""
    lake = Lake.temporary(spark)
    views = Views(spark, data_dir)
    overwrite_all(
        {getattr(lake, table): getattr(views, table) for table in warehouse.STAR_TABLES}
    )
    database = re.sub("[^a-z0-9]", "_", f"star_{PurePosixPath(data_dir).name}".lower())
    return warehouse.monthly_sales(spark, warehouse.publish(lake, database))


def _run_initial_load(
    spark: SparkSession, data_dir: str, source: raw_zone.RawSource
) -> DataFrame:
    loader = BronzeLoader(Lake.temporary(spark), source)
    loader.load(
        raw_zone.RawTable(read_input(spark, data_dir, "landing_files")),
        datetime.now(UTC),
    )
    return loader.table.read_or_empty().drop("ingest_time")


def _write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    table.overwrite(df)
    return table.read()
