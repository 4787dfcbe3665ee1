"""Readers for exported tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import configure_session
from tillhouse.sizing import (
    estimate_bytes,
    repartition_for_parsing,
    scale_shuffle_partitions,
)

INPUT_TABLES = {
    "order_events": schemas.BRONZE_ORDERS,
    "user_snapshots": schemas.BRONZE_USERS,
    "product_crawls": schemas.BRONZE_PRODUCTS,
    "price_history": schemas.RAW_PRICE,
    "order_messages": schemas.ORDER_MESSAGES,
    "landing_files": schemas.LANDING_FILES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "price_responses": schemas.PRICE_RESPONSES,
    "shop_users": schemas.SHOP_USERS,
    "shop_products": schemas.SHOP_PRODUCTS,
    "shop_carts": schemas.SHOP_CARTS,
}

# Job run time used by the built-in queries, fixed so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 1, 29, tzinfo=UTC)

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema, and scale the session's shuffle partitions to its size."""
    df = (
        configure_session(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
    scale_shuffle_partitions(spark, estimate_bytes(df))
    return df


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from its first file. Micro-batches are sized to the cluster unless ``files_per_batch`` is set."""
    reader = configure_session(spark).readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # Never skip files because of their age. The braces make the path a glob, so it can also match a single file.
    df = reader.option("maxFileAge", "36500d").parquet(f"{data_dir}/{{{name}.parquet}}")
    return repartition_for_parsing(
        df, estimate_bytes(read_input(spark, data_dir, name))
    )
