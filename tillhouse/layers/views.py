"""Lazy silver and gold views over a directory of exported tables, for queries that do not need a persisted lake."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import gold, silver
from tillhouse.sources.inputs import read_input


class Views:
    """Expose each lake table as a property of the same name, computed from bronze at query time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def input(self, name: str) -> DataFrame:
        """Read an exported input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.input("order_events"))

    @cached_property
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.input("user_snapshots"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.input("product_crawls"))

    @cached_property
    def silver_prices(self) -> DataFrame:
        return silver.silver_prices(self.input("price_history"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products)

    @cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.silver_users)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.silver_orders)
