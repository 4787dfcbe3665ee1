"""Bronze to silver: cast column types and deduplicate by key.

A row is rejected only if its key is missing; unparseable values become null and the row is kept. Deduplication
depends only on row content, so duplicated or reordered bronze rows do not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.parsing import parse_money, parse_timestamp
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.survivors import deduplicate_by_rank
from tillhouse.sizing import estimate_bytes_or_zero, compute_shuffle_partitions
from tillhouse.storage.lake import Lake

UNKNOWN = "Unknown"

# A listing is a product offered by a specific vendor.
LISTING_KEY = ["vendor", "vendor_product_id"]

# Target input size per task. A stored price takes as little as three bytes, so this is up to about 350,000 rows.
PRICE_TASK_BYTES = 1024 * 1024

# Deduplication keeps the highest-ranked row by these columns: the latest order version, user export or product crawl.
ORDER_RANKING_COLUMNS = ["order_time", "price", "quantity", "user_id", "product_id"]
LOAD_RANKING_COLUMNS = ["ingest_time", "source_file"]
USER_ATTRIBUTES = [
    "username",
    "name",
    "email",
    "phone",
    "address",
    "gender",
    "job",
    "created_at",
]
PRODUCT_ATTRIBUTES = [
    "title",
    "price",
    "original_price",
    "rating_average",
    "review_count",
    "vendor",
    "image_url",
]


def cleaned_order_values() -> dict[str, Column]:
    """Return expressions that parse a raw order's ``price``, ``quantity`` and ``order_time`` (null if unparseable)."""
    return {
        "price": parse_money(F.col("price")),
        "quantity": F.col("quantity").try_cast(schemas.INT),
        "order_time": parse_timestamp(F.col("created_at")),
    }


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Drop raw orders with a null id and clean the values of the rest. User and product ids remain numeric."""
    return filter_not_null(raw_orders, "order_id").withColumns(cleaned_order_values())


def to_order_versions(orders: DataFrame) -> DataFrame:
    """Convert silver orders or facts back to order versions, so they can be ranked against incoming versions."""
    numeric_ids = {
        name: F.col(name).cast(schemas.LONG) for name in ("user_id", "product_id")
    }
    return orders.withColumns(numeric_ids).select("order_id", *ORDER_RANKING_COLUMNS)


def to_silver_orders(versions: DataFrame) -> DataFrame:
    """Convert order versions to the silver schema, casting ids to strings and deriving the UTC order date."""
    return versions.select(
        "order_id",
        F.col("user_id").cast(schemas.TEXT),
        F.col("product_id").cast(schemas.TEXT),
        "price",
        "quantity",
        "order_time",
        F.to_date("order_time").alias("order_date"),
    )


def silver_orders(order_events: DataFrame) -> DataFrame:
    """Deduplicate orders by id, keeping the version with the latest order time."""
    return to_silver_orders(
        deduplicate_by_rank(
            order_versions(order_events), ["order_id"], ORDER_RANKING_COLUMNS
        )
    )


def user_versions(user_snapshots: DataFrame) -> DataFrame:
    """Drop snapshot rows with a null user id, lowercase the email and parse the sign-up timestamp."""
    cleaned_columns = {
        "email": F.lower("email"),
        "created_at": parse_timestamp(F.col("created_at")),
    }
    return filter_not_null(user_snapshots, "user_id").withColumns(cleaned_columns)


def silver_users(user_snapshots: DataFrame) -> DataFrame:
    """Deduplicate users by id, keeping each user's most recently exported record."""
    latest = deduplicate_by_rank(
        user_versions(user_snapshots),
        ["user_id"],
        [*LOAD_RANKING_COLUMNS, *USER_ATTRIBUTES],
    )
    return latest.select(schemas.SILVER_USERS.names)


def product_versions(product_crawls: DataFrame) -> DataFrame:
    """Use ``vendor_product_id`` as the ``product_id`` regardless of vendor, and drop rows where it is null."""
    return filter_not_null(
        product_crawls.withColumnRenamed("vendor_product_id", "product_id"),
        "product_id",
    )


def silver_products(product_crawls: DataFrame) -> DataFrame:
    """Deduplicate products by id, keeping the most recently crawled record. Crawls do not include a category."""
    latest = deduplicate_by_rank(
        product_versions(product_crawls),
        ["product_id"],
        [*LOAD_RANKING_COLUMNS, *PRODUCT_ATTRIBUTES],
    )
    derived_columns = {
        "review_count": F.col("review_count").cast(schemas.DOUBLE),
        "category": F.lit(UNKNOWN),
    }
    return latest.withColumns(derived_columns).select(schemas.SILVER_PRODUCTS.names)


def validate_prices(price_history: DataFrame) -> DataFrame:
    """Add a ``typed`` struct with the parsed timestamp and price, and a rejection ``reason`` (null for valid rows)."""
    observed_at = parse_timestamp(F.col("observed_at"))
    price = parse_money(F.col("price"))
    parsed_values = F.struct(observed_at.alias("observed_at"), price.alias("price"))
    reason = (
        F.when(F.col("vendor").isNull(), "null_vendor")
        .when(F.col("vendor_product_id").isNull(), "null_vendor_product_id")
        .when(F.col("typed.observed_at").isNull(), "bad_time")
        .when(F.col("typed.price").isNull(), "bad_price")
        .when(F.col("typed.price") <= 0, "price_not_positive")
    )
    return price_history.withColumn("typed", evaluate_once(parsed_values)).withColumn(
        "reason", reason
    )


def price_observations(price_history: DataFrame) -> DataFrame:
    """Return the valid price history rows with parsed values, including duplicates."""
    return (
        validate_prices(price_history)
        .filter(F.col("reason").isNull())
        .select(*LISTING_KEY, "typed.*")
    )


def deduplicate_prices(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by listing and timestamp, keeping the highest price."""
    return observations.groupBy(*LISTING_KEY, "observed_at").agg(
        F.max("price").alias("price")
    )


def silver_prices(price_history: DataFrame) -> DataFrame:
    """Return the valid price observations, deduplicated by listing and timestamp."""
    # AQE coalesces partitions by compressed size, which would put millions of prices in a single task's hash table.
    num_partitions = compute_shuffle_partitions(
        price_history.sparkSession,
        estimate_bytes_or_zero(price_history),
        PRICE_TASK_BYTES,
    )
    return deduplicate_prices(
        price_observations(price_history).repartition(
            num_partitions, *LISTING_KEY, "observed_at"
        )
    )


def rebuild_orders(lake: Lake, order_events: DataFrame) -> int:
    """Overwrite silver orders and their quarantine table, and return the silver row count."""
    _quarantine_null_keys(lake, "orders", order_events, "order_id")
    return lake.silver_orders.overwrite(silver_orders(order_events))


def rebuild_users(lake: Lake, user_snapshots: DataFrame) -> int:
    """Overwrite silver users and their quarantine table, and return the silver row count."""
    _quarantine_null_keys(lake, "users", user_snapshots, "user_id")
    return lake.silver_users.overwrite(silver_users(user_snapshots))


def rebuild_products(lake: Lake, product_crawls: DataFrame) -> int:
    """Overwrite silver products and their quarantine table, and return the silver row count."""
    _quarantine_null_keys(lake, "products", product_crawls, "vendor_product_id")
    return lake.silver_products.overwrite(silver_products(product_crawls))


def rebuild_prices(lake: Lake, price_history: DataFrame) -> int:
    """Overwrite silver prices and their quarantine table, and return the silver row count."""
    _quarantine(
        lake,
        "prices",
        filter_not_null(validate_prices(price_history), "reason").drop("typed"),
    )
    return lake.silver_prices.overwrite(silver_prices(price_history))


def read_rejection_reasons(lake: Lake, table_name: str) -> DataFrame:
    """Read the ``reason`` for each bronze row rejected by the latest rebuild of a silver table."""
    return lake.table(
        f"quarantine/bronze/{table_name}", schemas.columns(reason=schemas.TEXT)
    ).read()


def _quarantine_null_keys(
    lake: Lake, table_name: str, bronze_df: DataFrame, key: str
) -> None:
    _quarantine(
        lake,
        table_name,
        bronze_df.filter(F.col(key).isNull()).withColumn(
            "reason", F.lit(f"null_{key}")
        ),
    )


def _quarantine(lake: Lake, table_name: str, rejected_df: DataFrame) -> None:
    lake.table(f"quarantine/bronze/{table_name}", rejected_df.schema).overwrite(
        rejected_df
    )
