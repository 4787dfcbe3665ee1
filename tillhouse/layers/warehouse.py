"""Publish the gold star schema as catalog tables for SQL reporting."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_shuffle_partitions
from tillhouse.steps import Step, run_steps
from tillhouse.storage.lake import Lake

STAR_TABLES = ("dim_date", "dim_products", "dim_users", "fact_orders")

# Pre-aggregate facts by month and join key before each join to avoid skew from hot keys (best sellers, resellers).
MONTHLY_SALES_SQL = """
WITH facts AS (
    SELECT trunc(date_key, 'month') AS month_start, product_id, user_id, total_amount FROM IDENTIFIER(:fact_orders)
), per_product AS (
    SELECT month_start, product_id, count(*) AS orders, sum(CAST(total_amount AS DECIMAL(38, 2))) AS revenue
    FROM facts
    GROUP BY month_start, product_id
), sales AS (
    SELECT month_start, sum(orders) AS orders, count(known.product_id) AS products, sum(revenue) AS revenue
    FROM per_product LEFT JOIN IDENTIFIER(:dim_products) AS known ON per_product.product_id = known.product_id
    GROUP BY month_start
), customers AS (
    SELECT month_start, count(*) AS buyers
    FROM (SELECT DISTINCT month_start, user_id FROM facts) JOIN IDENTIFIER(:dim_users) USING (user_id)
    GROUP BY month_start
)
SELECT sales.month_start, orders, products, coalesce(buyers, 0) AS buyers, revenue
FROM sales LEFT JOIN customers ON sales.month_start <=> customers.month_start
"""


def publish(lake: Lake, database: str) -> dict[str, str]:
    """Create or replace the star schema tables in the catalog ``database``, and return their qualified names.

    Files are written to the lake's ``warehouse`` directory. Facts are partitioned by ``date_key`` for partition
    pruning and clustered by product within each partition. Fails if a table's row count differs from gold's.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is not a plain database name")
    location = lake.path(f"warehouse/{database}")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{location}}",
        location=location,
    )
    table_names = {table: f"`{database}`.{table}" for table in STAR_TABLES}
    steps = [
        Step(
            table_names[table],
            partial(_publish_table, lake, table, table_names[table], location),
        )
        for table in table_names
    ]
    run_steps(lake.spark, steps)
    return table_names


def monthly_sales(spark: SparkSession, table_names: Mapping[str, str]) -> DataFrame:
    """Query the published tables for monthly orders, revenue, and distinct product and buyer counts.

    Products and buyers are counted only if they exist in their dimension.
    """
    return spark.sql(MONTHLY_SALES_SQL, args=dict(table_names))


def _publish_table(lake: Lake, table: str, name: str, location: str) -> int:
    df = getattr(lake, table).read()
    writer = df.write
    if table == "fact_orders":
        # Using order_id as the last range key keeps file sizes even, including for a hot product on the busiest day.
        clustered = df.repartitionByRange(
            get_shuffle_partitions(lake.spark), "date_key", "product_id", "order_id"
        )
        writer = clustered.sortWithinPartitions(
            "date_key", "product_id"
        ).write.partitionBy("date_key")
    writer.saveAsTable(
        name, format="parquet", mode="overwrite", path=f"{location}/{table}"
    )
    expected_count = df.count()
    published_count = lake.spark.table(name).count()
    if published_count != expected_count:
        raise RuntimeError(
            f"{name} holds {published_count} rows, but gold has {expected_count}"
        )
    return published_count
