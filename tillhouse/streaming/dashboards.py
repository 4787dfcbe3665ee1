"""Dashboard metrics for live orders, updated after every micro-batch, including windows that are still open."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.aggregates import orders_and_revenue, sum_columns
from tillhouse.layers.silver import UNKNOWN
from tillhouse.operators.frames import filter_not_null, top_n_per_group
from tillhouse.reports.revenue import with_vendor
from tillhouse.schemas import DATE, INT, LONG, MONEY_TOTAL, TEXT, TIME, columns
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import DatePartitionedTable, Table
from tillhouse.streaming.orders import live_orders
from tillhouse.streaming.streams import Streams

HOURLY_REVENUE = columns(
    hour_start=TIME,
    vendor=TEXT,
    orders=LONG,
    units=LONG,
    revenue=MONEY_TOTAL,
    last_batch=TEXT,
    day=DATE,
)
TRENDING = columns(period_start=TIME, place=INT, product_id=TEXT, orders=LONG, day=DATE)


def hourly_revenue_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of live sales per hour and vendor."""
    return lake.dated_table("live/hourly_vendor_revenue", HOURLY_REVENUE, "day")


def trending_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of the most ordered products per window."""
    return lake.dated_table("live/trending_products", TRENDING, "day")


def track_hourly_revenue(
    streams: Streams, order_messages: DataFrame, silver_products: Table
) -> list[StreamingQuery]:
    """Add each micro-batch's sales to the running totals per hour and vendor.

    Each batch is pre-aggregated by hour and product before the vendor lookup to avoid skew from popular products.
    The product table is reloaded for every batch, so the job picks up its nightly rebuild.
    Each row records the last batch applied to it, so a replayed batch is not double-counted.
    """
    table = hourly_revenue_table(streams.lake)
    group_keys = ["day", "hour_start", "vendor"]
    agg_exprs = sum_columns("orders", "units", "revenue")

    def upsert_revenue(batch_df: DataFrame, batch_name: str) -> None:
        table.recover()
        dates = table.dates_of(batch_df)
        existing_df = table.read_dates(dates)
        product_sales_df = batch_df.groupBy("day", "hour_start", "product_id").agg(
            *orders_and_revenue(), F.sum("quantity").alias("units")
        )
        vendor_sales_df = (
            with_vendor(product_sales_df, silver_products.read(), UNKNOWN)
            .groupBy(group_keys)
            .agg(*agg_exprs)
        )
        unapplied_df = vendor_sales_df.join(
            existing_df.filter(F.col("last_batch") == batch_name),
            group_keys,
            "left_anti",
        )
        combined_df = existing_df.unionByName(
            unapplied_df.withColumn("last_batch", F.lit(batch_name))
        )
        updated_df = combined_df.groupBy(group_keys).agg(
            *agg_exprs, F.max("last_batch").alias("last_batch")
        )
        table.replace_dates(updated_df, dates)

    orders_df = live_orders(order_messages).select(
        F.to_date("order_time").alias("day"),
        F.date_trunc("hour", "order_time").alias("hour_start"),
        "product_id",
        "quantity",
        "total_amount",
    )
    return [streams.each_batch("hourly_vendor_revenue", orders_df, upsert_revenue)]


def track_trending_products(
    streams: Streams, order_messages: DataFrame, places: int = 10
) -> list[StreamingQuery]:
    """Maintain the top ``places`` products by order count over 24-hour windows that slide every six hours.

    Counts only increase, so reranking a window needs only its stored top products and the counts a batch updated.
    """
    table = trending_table(streams.lake)

    def update_rankings(updated_counts_df: DataFrame, _: str) -> None:
        table.recover()
        dates = table.dates_of(updated_counts_df)
        candidates_df = (
            table.read_dates(dates).drop("place").unionByName(updated_counts_df)
        )
        latest_counts_df = candidates_df.groupBy(
            "day", "period_start", "product_id"
        ).agg(F.max("orders").alias("orders"))
        top_products_df = top_n_per_group(
            latest_counts_df,
            ["period_start"],
            [F.desc("orders"), F.asc("product_id")],
            places,
        )
        table.replace_dates(top_products_df, dates)

    orders_df = live_orders(order_messages)
    sliding_window = F.window("order_time", "24 hours", "6 hours")
    counts_df = (
        filter_not_null(orders_df, "product_id")
        .groupBy(sliding_window, "product_id")
        .agg(F.count("*").alias("orders"))
    )
    window_start = F.col("window.start")
    counts_df = counts_df.select(
        F.to_date(window_start).alias("day"),
        window_start.alias("period_start"),
        "product_id",
        "orders",
    )
    return [
        streams.each_batch(
            "trending_products", counts_df, update_rankings, mode="update"
        )
    ]
