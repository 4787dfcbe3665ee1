"""Order price reports: comparison with tracked prices, outlier detection and price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.layers.gold import VALID_PRICE_RANGE, VALID_QUANTITY_RANGE
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.storage.scratch import materialize


def order_price_as_of(fact_orders: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Join each order to its product's latest tracked price as of order time, using the lowest on timestamp ties."""
    tracked_prices = silver_prices.groupBy(
        F.col("vendor_product_id").alias("product_id"),
        F.col("observed_at").alias("tracked_at"),
    ).agg(F.min("price").alias("tracked_price"))
    orders = fact_orders.select("order_id", "product_id", "order_time", "price")
    matched = asof_join(
        orders, materialize(tracked_prices), ["product_id"], "order_time", "tracked_at"
    )
    return matched.withColumn(
        "price_gap", (F.col("price") - F.col("tracked_price")).cast(schemas.MONEY_TOTAL)
    )


def order_price_outliers(
    fact_orders: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Return orders whose unit price is at least ``factor`` times above or below their product's exact lower median."""
    orders = (
        filter_not_null(fact_orders, "product_id")
        .filter(F.col("price") > 0)
        .select("order_id", "product_id", "price")
    )
    histogram = materialize(orders.groupBy("product_id", "price").count())
    order_counts = histogram.groupBy("product_id").agg(
        F.sum("count").alias("product_orders")
    )
    ranked = OrderedGroups(histogram, ["product_id"], ["price"]).total_before(
        histogram, F.col("count"), "cheaper"
    )

    median_rank = F.expr("(product_orders + 1) div 2")
    medians = (
        lookup_join(
            ranked,
            order_counts.filter(F.col("product_orders") >= min_orders),
            "product_id",
            "inner",
        )
        .filter(
            (F.col("cheaper") < median_rank)
            & (median_rank <= F.col("cheaper") + F.col("count"))
        )
        .select("product_id", F.col("price").alias("median_price"), "product_orders")
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    classified = lookup_join(orders, medians, "product_id", "inner").withColumn(
        "direction", direction
    )
    return filter_not_null(classified, "direction").select(
        *orders.columns, "median_price", "product_orders", "direction"
    )


def price_elasticity(fact_orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Fit a least squares regression of log quantity on log price per product, using orders in the valid ranges."""
    valid_orders = filter_not_null(fact_orders, "product_id").filter(
        F.col("price").between(*VALID_PRICE_RANGE)
        & F.col("quantity").between(*VALID_QUANTITY_RANGE)
    )
    log_cols = {"log_quantity": F.log("quantity"), "log_price": F.log("price")}
    quantity_varies = F.min("quantity") < F.max("quantity")
    regressions = (
        valid_orders.withColumns(log_cols)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.when(quantity_varies, F.regr_slope(*log_cols))
            .otherwise(0.0)
            .alias("elasticity"),
            F.when(quantity_varies, F.regr_intercept(*log_cols))
            .otherwise(F.log(F.min("quantity")))
            .alias("intercept"),
            F.when(quantity_varies, F.regr_r2(*log_cols)).alias("r_squared"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
    )
    return regressions.filter(
        (F.col("orders") >= min_orders) & F.col("price_varies")
    ).drop("price_varies")
