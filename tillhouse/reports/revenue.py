"""Revenue by time period, vendor and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import orders_and_revenue, sum_columns
from tillhouse.functions.money import coalesce_to_zero, safe_ratio, total
from tillhouse.layers.gold import join_calendar
from tillhouse.layers.silver import UNKNOWN
from tillhouse.operators.lookup import lookup_join

# Use 52 weeks so that the prior-year comparison falls on the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364


def with_vendor(
    df: DataFrame, silver_products: DataFrame, default: str | None = None
) -> DataFrame:
    """Add the ``vendor`` of each row's product, or ``default`` if the product or its vendor is unknown."""
    joined_df = lookup_join(
        df, silver_products.select("product_id", "vendor"), "product_id"
    )
    return joined_df.withColumn("vendor", F.coalesce("vendor", F.lit(default)))


def aggregate_daily_totals(fact_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue for each day with orders; undated orders are grouped under a null date."""
    return fact_orders.groupBy("date_key").agg(*orders_and_revenue())


def revenue_by_day(fact_orders: DataFrame) -> DataFrame:
    """Return the daily totals sorted by date, nulls first."""
    return aggregate_daily_totals(fact_orders).orderBy("date_key")


def revenue_by_vendor_year(
    fact_orders: DataFrame, silver_products: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate sales by vendor and calendar year. Null vendors and years are kept, so totals reconcile with gold."""
    facts = join_calendar(
        with_vendor(fact_orders, silver_products), dim_date, "year", how="left"
    )
    return facts.groupBy("vendor", "year").agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        total("total_amount").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def revenue_calendar_rollup(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up sales and exact distinct buyer counts by calendar month, quarter and year, with a grand total."""
    period_columns = ["year", "quarter", "month"]
    buyer_totals = (
        join_calendar(fact_orders, dim_date, *period_columns)
        .groupBy(*period_columns, "user_id")
        .agg(*orders_and_revenue(), F.count("total_amount").alias("priced"))
    )
    grain = F.lit(["month", "quarter", "year", "total"])[F.bit_count(F.grouping_id())]
    rollup_df = buyer_totals.rollup(*period_columns).agg(
        grain.alias("grain"),
        *sum_columns("orders", "revenue"),
        safe_ratio(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return rollup_df.select(
        "grain", *period_columns, "orders", "revenue", "avg_order_value", "buyers"
    )


def revenue_customer_cube(
    fact_orders: DataFrame, dim_users: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build a sales cube over gender, job and weekday. Null marks a subtotal; missing values appear as "Unknown".

    Each user has one gender and one job, so buyer counts are additive across those dimensions. Only the weekday is
    rolled up per user; the other subtotals are computed from the small pre-aggregated result.
    """
    buyer_totals = (
        join_calendar(fact_orders, dim_date, "day_name", how="left")
        .fillna({"day_name": UNKNOWN})
        .groupingSets([["user_id", "day_name"], ["user_id"]], "user_id", "day_name")
        .agg(*orders_and_revenue())
    )
    segment_totals = (
        buyer_totals.join(
            dim_users.select("user_id", "gender", "job"), "user_id", "left"
        )
        .fillna({"gender": UNKNOWN, "job": UNKNOWN})
        .groupBy("gender", "job", "day_name")
        .agg(*sum_columns("orders", "revenue"), F.count("user_id").alias("buyers"))
    )
    grouping_sets = [
        [*dimensions, "day_name"]
        for dimensions in (["gender", "job"], ["gender"], ["job"], [])
    ]
    return segment_totals.groupingSets(grouping_sets, "gender", "job", "day_name").agg(
        *sum_columns("orders", "revenue", "buyers")
    )


def revenue_trend(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute revenue for every calendar day, with rolling 7-day and year-to-date totals and year-over-year growth."""
    daily_totals = dim_date.select("date_key").join(
        aggregate_daily_totals(fact_orders), "date_key", "left"
    )
    # Explode each day's revenue to every date whose 7-day window or year-over-year lag includes it.
    exploded_df = daily_totals.select(
        "date_key",
        coalesce_to_zero("revenue").alias("amount"),
        F.explode(F.lit([*range(7), YEAR_OVER_YEAR_LAG_DAYS])).alias("ago"),
    ).withColumn("date_key", F.date_add("date_key", "ago"))

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")))

    series = (
        join_calendar(exploded_df, dim_date, "year")
        .groupBy("year", "date_key")
        .agg(
            sum_revenue_if(F.col("ago") == 0).alias("revenue"),
            sum_revenue_if(F.col("ago") < 7).alias("revenue_7d"),
            sum_revenue_if(F.col("ago") == YEAR_OVER_YEAR_LAG_DAYS).alias(
                "revenue_last_year"
            ),
        )
    )
    return series.select(
        "date_key",
        "revenue",
        "revenue_7d",
        F.sum("revenue")
        .over(Window.partitionBy("year").orderBy("date_key"))
        .alias("revenue_ytd"),
        "revenue_last_year",
        (safe_ratio("revenue", "revenue_last_year") - 1).alias("growth"),
    )
