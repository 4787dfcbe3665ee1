"""Entry points that train and apply each model on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.views import Views
from tillhouse.learning import (
    categories,
    demand,
    recommendations,
    repeat_purchases,
    segments,
)
from tillhouse.storage.scratch import materialize


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every crawled product, training on the shop's labelled titles."""
    views = Views(spark, data_dir)
    return categories.predict_product_category(
        views.input("shop_products"), views.silver_products
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    facts = Views(spark, data_dir).fact_orders.select(
        "order_id", "user_id", "product_id", "date_key", "order_time"
    )
    return recommendations.recommend_products(materialize(facts))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the next quarter."""
    return repeat_purchases.repeat_purchase_scores(Views(spark, data_dir).fact_orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    views = Views(spark, data_dir)
    return segments.customer_segments(views.fact_orders, views.dim_date)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's unit sales for the next four weeks."""
    return demand.product_demand_forecast(Views(spark, data_dir).fact_orders)
