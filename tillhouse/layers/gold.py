"""Silver to gold: build a star schema with an order fact table and product, user and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import order_amount
from tillhouse.operators.frames import filter_not_null

# Date range of the reporting calendar. Out-of-range orders, mostly caused by clock errors, stay in the fact table.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Expected unit price and quantity ranges for the order source (inclusive).
VALID_PRICE_RANGE = (10, 500)
VALID_QUANTITY_RANGE = (1, 5)


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar ends on {end_date}, before its start on {start_date}"
        )
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return add_calendar_attributes(
        offsets.select(
            F.date_add(F.lit(start_date), F.col("id").cast(schemas.INT)).alias(
                "date_key"
            )
        )
    )


def order_calendar(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Extend the date dimension to cover all order dates, so joins to it keep every fact with a non-null date."""
    order_dates = filter_not_null(fact_orders, "date_key").select(
        "date_key", F.lit(False).alias("in_calendar")
    )
    dates = order_dates.union(dim_date.select("date_key", F.lit(True))).groupBy(
        "date_key"
    )
    dates = dates.agg(
        F.bool_or("in_calendar").alias("in_calendar"),
        F.count_if(~F.col("in_calendar")).alias("orders"),
    )
    return add_calendar_attributes(dates).select(
        *schemas.DIM_DATE.names, "in_calendar", "orders"
    )


def add_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add calendar attributes for ``date_key``. Weekdays start at 1 (Sunday), and names are English abbreviations."""
    return df.withColumns(
        {
            "day": F.dayofmonth("date_key"),
            "month": F.month("date_key"),
            "year": F.year("date_key"),
            "quarter": F.quarter("date_key"),
            "day_of_week": F.dayofweek("date_key"),
            "day_name": F.dayname("date_key"),
            "month_name": F.monthname("date_key"),
        }
    )


def dim_products(silver_products: DataFrame) -> DataFrame:
    """Build the product dimension. Reports that need the vendor read it from silver."""
    return silver_products.select(schemas.DIM_PRODUCTS.names)


def dim_users(silver_users: DataFrame) -> DataFrame:
    """Build the user dimension with each user's current attributes."""
    return silver_users.select(schemas.DIM_USERS.names)


def fact_orders(silver_orders: DataFrame) -> DataFrame:
    """Build the order fact table with exact amounts, including orders with no matching user, product or date."""
    derived_columns = {"date_key": F.col("order_date"), "total_amount": order_amount()}
    return silver_orders.withColumns(derived_columns).select(schemas.FACT_ORDERS.names)


def join_calendar(
    df: DataFrame, dim_date: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join the given date dimension attributes on ``date_key``. With one row per day, it is safe to broadcast."""
    return df.join(
        F.broadcast(dim_date.select("date_key", *attributes)), "date_key", how
    )
