"""Layer entry points that run against a temporary lake loaded from exported tables and return run summaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.collectors import store_price_history, store_product_snapshots
from tillhouse.ingest.shop import export_users
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.layers.silver import read_rejection_reasons
from tillhouse.layers.views import Views
from tillhouse.layers.warehouse import STAR_TABLES
from tillhouse.operators.frames import row_counts, union_all
from tillhouse.plans import runs
from tillhouse.quality.star import daily_coverage
from tillhouse.sources.inputs import DEFAULT_RUN_TIME, read_input, stream_input
from tillhouse.sources.raw_zone import JSON_SOURCES, RawTable
from tillhouse.steps import Step, overwrite_all, run_steps
from tillhouse.storage.lake import Lake
from tillhouse.streaming.landing import land_orders
from tillhouse.streaming.streams import Streams, await_queries


def raw_to_bronze_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, users and products into an empty bronze layer and return file and row counts per source."""
    lake = Lake.temporary(spark)
    runs.raw_to_bronze(lake, raw=RawTable(read_input(spark, data_dir, "landing_files")))

    def summarize_load(loader: BronzeLoader) -> DataFrame:
        counts_df = row_counts(
            files_matched=loader.ledger.read_or_empty(),
            rows_appended=loader.table.read_or_empty(),
            quarantined=loader.quarantine.read_or_empty(),
        )
        return counts_df.select(F.lit(loader.source.name).alias("data_source"), "*")

    summary_df = union_all(
        summarize_load(BronzeLoader(lake, source)) for source in JSON_SOURCES
    )
    return summary_df.withColumn(
        "status", F.when(F.col("rows_appended") > 0, "loaded").otherwise("empty")
    )


def bronze_to_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and reconcile bronze row counts against rejected, duplicate and retained rows."""
    lake = _create_lake_with_bronze(spark, data_dir)
    runs.bronze_to_silver(lake)
    return union_all(_reconcile_silver_counts(lake, feed) for feed in runs.STAR_FEEDS)


def silver_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from stored silver tables and return each gold table's row count and key range."""
    lake = Lake.temporary(spark)
    views = Views(spark, data_dir)
    overwrite_all(
        {
            lake.silver_orders: views.silver_orders,
            lake.silver_users: views.silver_users,
            lake.silver_products: views.silver_products,
        }
    )
    runs.silver_to_gold(lake)

    def summarize_table(table_name: str) -> DataFrame:
        df = getattr(lake, table_name).read()
        key = F.col(df.columns[0]).cast("string")
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(map(summarize_table, STAR_TABLES))


def gold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, log a preview, and return the order count and the first five days' revenue."""
    lake = Lake.temporary(spark)
    lake.fact_orders.overwrite(Views(spark, data_dir).fact_orders)
    return runs.check_gold(lake)


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on top of existing bronze data and return the facts' daily dimension coverage."""
    lake = _create_lake_with_bronze(spark, data_dir)
    runs.nightly(
        lake, DEFAULT_RUN_TIME, RawTable(read_input(spark, data_dir, "landing_files"))
    )
    star_tables = (lake.fact_orders, lake.dim_users, lake.dim_products, lake.dim_date)
    return daily_coverage(*(table.read() for table in star_tables))


def collectors_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, responses and shop users into an empty lake as raw files, then run the nightly pipeline.

    Returns the bronze row count reconciliation, for comparison with the collectors' output.
    """
    lake = Lake.temporary(spark)
    read_table = Views(spark, data_dir).input
    messages_df = stream_input(spark, data_dir, "order_messages")
    ingest_steps = [
        Step(
            "raw/order_raw",
            lambda: await_queries(land_orders(Streams(lake), messages_df)),
        ),
        Step(
            "raw/users",
            partial(export_users, lake, read_table("shop_users"), DEFAULT_RUN_TIME),
        ),
        Step(
            "raw/products",
            partial(store_product_snapshots, lake, read_table("search_responses")),
        ),
        Step(
            "raw/price_history",
            partial(store_price_history, lake, read_table("price_responses")),
        ),
    ]
    run_steps(spark, ingest_steps)
    runs.nightly(lake, DEFAULT_RUN_TIME, feeds=runs.ALL_FEEDS)
    return union_all(_reconcile_silver_counts(lake, feed) for feed in runs.ALL_FEEDS)


def _reconcile_silver_counts(lake: Lake, feed: runs.Feed) -> DataFrame:
    counts_df = row_counts(
        bronze_rows=BronzeLoader(lake, feed.source).table.read_or_empty(),
        rejected_rows=read_rejection_reasons(lake, feed.name),
        silver_rows=getattr(lake, f"silver_{feed.name}").read(),
    )
    duplicate_count = (
        F.col("bronze_rows") - F.col("rejected_rows") - F.col("silver_rows")
    ).alias("duplicate_rows")
    table_name = F.lit(feed.name).alias("table_name")
    return counts_df.select(
        table_name, "bronze_rows", "rejected_rows", duplicate_count, "silver_rows"
    )


def _create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    lake.files.touch(lake.path("bronze/_IMPORTED"))
    import_steps = [
        Step(
            name,
            partial(
                getattr(lake, name).append_once,
                read_input(spark, data_dir, name),
                "imported",
            ),
        )
        for name in ("order_events", "user_snapshots", "product_crawls")
    ]
    run_steps(spark, import_steps)
    return lake
