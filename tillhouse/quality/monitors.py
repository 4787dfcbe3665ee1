"""Volume and freshness monitors for missing data, which row-level checks cannot detect."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.money import coalesce_to_zero, total
from tillhouse.layers.gold import join_calendar
from tillhouse.operators.frames import filter_not_null

# Lookback for the same-weekday baseline, and the minimum history required before a load is compared with it.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 3


def load_volume_alerts(
    order_events: DataFrame, as_of: date, factor: int = 2
) -> DataFrame:
    """Compare daily row counts with the same-weekday median, from each source's first load through ``as_of``.

    ``status`` is "missing" if nothing was loaded, "low" or "high" if the count is at least ``factor`` times below or
    above the median, "unknown" if history is insufficient, and "normal" otherwise. Loads after ``as_of`` are ignored.
    """
    loads = order_events.groupBy(
        "data_source", F.to_date("ingest_time").alias("load_date")
    ).count()
    next_load = F.lead("load_date").over(
        Window.partitionBy("data_source").orderBy("load_date")
    )
    gap_days = F.datediff(
        F.coalesce(F.date_sub(next_load, 1), F.lit(as_of)), "load_date"
    )
    loads = loads.filter(F.col("load_date") <= as_of).withColumn("skipped", gap_days)
    daily_counts = loads.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "skipped"))
    ).select(
        "data_source",
        F.date_add("load_date", "later").alias("load_date"),
        F.when(F.col("later") == 0, F.col("count")).otherwise(0).alias("loaded_rows"),
    )

    weekday_window = Window.partitionBy(
        "data_source", F.dayofweek("load_date")
    ).orderBy("load_date")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    has_baseline = F.count("*").over(baseline_window) >= MIN_BASELINE_WEEKS
    median = F.percentile("loaded_rows", 0.5).over(baseline_window)
    with_baseline = daily_counts.withColumn("usual_rows", F.when(has_baseline, median))

    loaded_rows = F.col("loaded_rows")
    baseline_rows = F.col("usual_rows")
    status = (
        F.when(loaded_rows == 0, "missing")
        .when(baseline_rows.isNull(), "unknown")
        .when(loaded_rows * factor <= baseline_rows, "low")
        .when(loaded_rows >= baseline_rows * factor, "high")
        .otherwise("normal")
    )
    return with_baseline.withColumn("status", status)


def price_tracking_gaps(
    fact_orders: DataFrame,
    silver_prices: DataFrame,
    dim_date: DataFrame,
    fresh_days: int = 7,
) -> DataFrame:
    """Return products sold with no price observation from any vendor in the ``fresh_days`` ending on the order date.

    Each row has the product's total and untracked orders and revenue within the calendar, and its last observed date.
    """
    sales = join_calendar(filter_not_null(fact_orders, "product_id"), dim_date).select(
        "product_id", "date_key", "total_amount"
    )
    observations = silver_prices.select(
        F.col("vendor_product_id").alias("product_id"),
        F.to_date("observed_at").alias("date_key"),
        F.lit(1).alias("seen"),
    )
    # Aggregate to one row per product and day, so the window partitions below are bounded by the calendar.
    daily_totals = (
        sales.unionByName(observations, allowMissingColumns=True)
        .groupBy("product_id", "date_key")
        .agg(
            F.count_if(F.isnull("seen")).alias("orders"),
            coalesce_to_zero(total("total_amount")).alias("revenue"),
            F.when(F.count("seen") > 0, F.col("date_key")).alias("seen_on"),
        )
    )
    last_seen = F.max("seen_on").over(
        Window.partitionBy("product_id").orderBy("date_key")
    )
    is_tracked = F.datediff("date_key", "last_seen") < fresh_days
    products = (
        daily_totals.withColumn("last_seen", last_seen)
        .groupBy("product_id")
        .agg(
            *sum_columns("orders", "revenue"),
            F.sum(F.when(is_tracked, 0).otherwise(F.col("orders"))).alias(
                "untracked_orders"
            ),
            F.sum(F.when(is_tracked, 0).otherwise(F.col("revenue"))).alias(
                "untracked_revenue"
            ),
            F.max("seen_on").alias("last_tracked"),
        )
    )
    return products.filter(F.col("untracked_orders") > 0)
