"""Shopping cart value and conversion reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.money import safe_ratio, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

MICROSECONDS_PER_HOUR = 3_600_000_000


def cart_value_per_user(
    shop_carts: DataFrame, shop_products: DataFrame, shop_users: DataFrame
) -> DataFrame:
    """Compute cart value per user and currency at current prices, without currency conversion."""
    lines = lookup_join(
        shop_carts,
        shop_products.select("product_id", "price", "currency"),
        "product_id",
        "inner",
    )
    line_value = F.col("qty") * F.col("price")
    carts = lines.groupBy("user_id", "currency").agg(
        F.count("*").alias("cart_lines"),
        F.sum("qty").alias("units"),
        total(line_value).alias("cart_value"),
        F.count_if(line_value.isNull()).alias("unpriced_lines"),
    )
    return carts.join(shop_users, "user_id").select(
        "user_id",
        "currency",
        "email",
        "cart_lines",
        "units",
        "cart_value",
        "unpriced_lines",
    )


def with_first_order(
    carts: DataFrame, orders: DataFrame, within: timedelta
) -> DataFrame:
    """Add the ``order_id`` and ``order_time`` of each cart line's first matching order, or nulls if there is none.

    Orders match on user and product, from ``added_at`` through ``added_at + within``. The lowest ID breaks ties.
    """
    join_keys = ["user_id", "product_id"]
    purchases = orders.groupBy(
        *[F.col(key).cast("long").alias(key) for key in join_keys], "order_time"
    )
    purchases = materialize(purchases.agg(F.min("order_id").alias("order_id")))
    lines = asof_join(
        carts, purchases, join_keys, "added_at", "order_time", forward=True
    )
    is_in_window = F.col("order_time") <= F.col("added_at") + within
    return lines.withColumns(
        {name: F.when(is_in_window, F.col(name)) for name in ("order_id", "order_time")}
    )


def cart_conversion(
    shop_carts: DataFrame,
    shop_products: DataFrame,
    fact_orders: DataFrame,
    within: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Report cart line conversion, abandonment and average time to order per month and category."""
    carts = filter_not_null(shop_carts, "user_id", "product_id", "added_at")
    carts = carts.select("cart_id", "user_id", "product_id", "added_at")
    hours = (
        F.unix_micros("order_time") - F.unix_micros("added_at")
    ) / MICROSECONDS_PER_HOUR
    per_product = (
        with_first_order(carts, fact_orders, within)
        .groupBy(truncate_to_month("added_at").alias("month_start"), "product_id")
        .agg(
            F.count("*").alias("cart_lines"),
            F.count("order_time").alias("converted"),
            F.sum(hours).alias("hours"),
        )
    )
    per_category = (
        per_product.join(shop_products, "product_id", "left")
        .groupBy("month_start", "category")
        .agg(*sum_columns("cart_lines", "converted", "hours"))
    )
    metrics = {
        "abandoned": F.col("cart_lines") - F.col("converted"),
        "conversion_rate": safe_ratio("converted", "cart_lines"),
        "avg_hours_to_order": safe_ratio("hours", "converted"),
    }
    return per_category.withColumns(metrics).drop("hours")
