"""Entry points for running data quality checks and audits on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.views import Views
from tillhouse.quality import bronze, monitors, raw, star, topic
from tillhouse.sources.inputs import DEFAULT_RUN_TIME, read_input
from tillhouse.sources.raw_zone import RawTable
from tillhouse.storage.lake import Lake


def order_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order topic into deterministic batches of 20 offsets and return each batch's size and time span."""
    return topic.order_micro_batches(read_input(spark, data_dir, "order_messages"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that the consumer missed or received more than once."""
    return topic.topic_delivery_audit(read_input(spark, data_dir, "order_messages"))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the raw files."""
    return raw.raw_schema_drift(RawTable(read_input(spark, data_dir, "landing_files")))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ingestion picks up each raw file, with its valid and invalid record counts."""
    return raw.raw_file_audit(RawTable(read_input(spark, data_dir, "landing_files")))


def crawl_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests, empty responses and yield for each crawler and price tracker run."""
    views = Views(spark, data_dir)
    return raw.crawl_run_health(
        views.input("search_responses"), views.input("price_responses")
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for bronze order rows that silver rejects or keeps with a missing value."""
    return bronze.quarantine_orders(
        Lake.temporary(spark), read_input(spark, data_dir, "order_events")
    )


def order_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting versions, where deduplication determines the revenue."""
    return bronze.order_version_conflicts(read_input(spark, data_dir, "order_events"))


def order_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late orders arrive in bronze, which indicates how many days a backfill must cover."""
    return bronze.order_arrival_delay(read_input(spark, data_dir, "order_events"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum string length for each raw bronze column."""
    tables = map(
        Views(spark, data_dir).input,
        ("order_events", "user_snapshots", "product_crawls"),
    )
    return bronze.bronze_column_profile(*tables)


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily bronze order volume with its same-weekday baseline, flagging missing and anomalous loads."""
    return monitors.load_volume_alerts(
        read_input(spark, data_dir, "order_events"), DEFAULT_RUN_TIME.date()
    )


def price_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold without a recent price observation, with the affected revenue."""
    views = Views(spark, data_dir)
    return monitors.price_tracking_gaps(
        views.fact_orders, views.silver_prices, views.dim_date
    )


def gold_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows that fail each data quality rule."""
    views = Views(spark, data_dir)
    return star.gold_quality_checks(
        views.fact_orders, views.dim_users, views.dim_products
    )


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, product and date keys that are referenced by orders but missing from the dimensions."""
    views = Views(spark, data_dir)
    return star.fact_orphans(
        views.fact_orders, views.dim_users, views.dim_products, views.dim_date
    )


def user_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user mismatches between the lake and the shop database."""
    views = Views(spark, data_dir)
    return star.user_source_reconciliation(views.dim_users, views.input("shop_users"))
