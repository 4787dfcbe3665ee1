"""Shop database sync: copy tables to bronze, export users to the raw zone, and write back new products."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.json_text import to_json_object
from tillhouse.functions.times import (
    to_utc,
    timestamp_literal,
    format_iso_timestamp,
    format_run_stamp,
)
from tillhouse.layers.silver import LISTING_KEY
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.sources.database import ShopDatabase
from tillhouse.sources.raw_zone import USERS
from tillhouse.steps import StepOutcome, Step, run_steps
from tillhouse.storage.lake import Lake
from tillhouse.storage.raw_files import publish_files_once, json_array_writer
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table

log = logging.getLogger(__name__)

# Lake table name -> (database table name, schema).
SHOP_TABLES = {
    "shop_users": ("users", schemas.SHOP_USERS),
    "shop_products": ("products", schemas.SHOP_PRODUCTS),
    "shop_carts": ("carts", schemas.SHOP_CARTS),
}


def read_shop_tables(database: ShopDatabase) -> dict[str, DataFrame]:
    """Read all shop tables from the database, keyed by lake table name."""
    return {
        name: database.read(db_table, schema)
        for name, (db_table, schema) in SHOP_TABLES.items()
    }


def copy_to_bronze(
    lake: Lake, tables: Mapping[str, DataFrame], ingest_time: datetime
) -> list[StepOutcome]:
    """Overwrite the bronze copy of each table, then fail if any primary key is null or duplicated."""

    def copy_table(name: str) -> int:
        target = getattr(lake, name)
        target.overwrite(
            tables[name].withColumns(
                {
                    "ingest_time": timestamp_literal(ingest_time),
                    "data_source": F.lit(name),
                }
            )
        )
        primary_key = target.schema.names[0]
        row_count, distinct_key_count = (
            target.read().agg(F.count("*"), F.count_distinct(primary_key)).first()
        )
        if distinct_key_count != row_count:
            raise ValueError(
                f"{row_count - distinct_key_count} rows of {name} have a null or repeated {primary_key}"
            )
        return row_count

    return run_steps(
        lake.spark,
        [Step(f"bronze/{name}", partial(copy_table, name)) for name in tables],
    )


def key_report(
    shop_users: DataFrame, shop_products: DataFrame, shop_carts: DataFrame
) -> DataFrame:
    """Report each table's row count, primary key range and latest timestamp.

    For carts, also count the rows with a null or orphaned user or product foreign key.
    """
    carts = lookup_join(
        shop_carts,
        shop_users.select("user_id", F.lit(True).alias("user_found")),
        "user_id",
    )
    carts = lookup_join(
        carts,
        shop_products.select("product_id", F.lit(True).alias("product_found")),
        "product_id",
    )
    user_id = F.col("user_id")
    product_id = F.col("product_id")
    has_null_fk = user_id.isNull() | product_id.isNull()
    is_orphaned = (user_id.isNotNull() & F.isnull("user_found")) | (
        product_id.isNotNull() & F.isnull("product_found")
    )
    always_false = F.lit(False)
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(primary_key).alias("min_id"),
            F.max(primary_key).alias("max_id"),
            F.max(timestamp_col).alias("latest_at"),
            F.count_if(null_condition).alias("null_references"),
            F.count_if(orphan_condition).alias("broken_references"),
        )
        for name, df, primary_key, timestamp_col, null_condition, orphan_condition in (
            (
                "shop_users",
                shop_users,
                "user_id",
                "created_at",
                always_false,
                always_false,
            ),
            (
                "shop_products",
                shop_products,
                "product_id",
                "created_at",
                always_false,
                always_false,
            ),
            ("shop_carts", carts, "cart_id", "added_at", has_null_fk, is_orphaned),
        )
    )


def export_users(lake: Lake, shop_users: DataFrame, run_time: datetime) -> None:
    """Write a full user snapshot to the raw zone as JSON array files under the run date's directory.

    Fields missing from the shop's schema are null. Empty input writes nothing, and retries are idempotent.
    """
    fields = dict.fromkeys(schemas.RAW_USER.names, F.lit(None).cast(schemas.TEXT)) | {
        "user_id": F.col("user_id").cast(schemas.TEXT),
        "name": F.col("name"),
        "email": F.col("email"),
        "created_at": format_iso_timestamp(F.col("created_at")),
    }
    records = shop_users.withColumns(fields).select(
        F.lit(f"{to_utc(run_time):%Y-%m-%d}").alias("folder"),
        F.lit(shop_users.count()).alias("folder_size"),
        F.col("user_id").alias("record_id"),
        to_json_object(*fields).alias("json"),
    )
    run_stamp = format_run_stamp(run_time)
    write_fn = json_array_writer(records).mode("overwrite").save
    staging_dir = lake.workspace(f"{USERS.folder}/{run_stamp}")
    publish_files_once(
        lake, write_fn, staging_dir, USERS.folder, f"users_master_{run_stamp}", "json"
    )


def find_missing_products(
    silver_products: DataFrame, shop_products: DataFrame, run_time: datetime
) -> DataFrame:
    """Build shop product rows for crawled listings not yet in the shop, with sequential ids after its current max."""
    crawled_listings = silver_products.filter(F.col("vendor").isNotNull()).select(
        "vendor",
        F.col("product_id").alias("vendor_product_id"),
        "title",
        "category",
        F.col("price").try_cast(schemas.MONEY).alias("price"),
    )
    missing = materialize(
        crawled_listings.join(
            shop_products.select(LISTING_KEY).distinct(), LISTING_KEY, "left_anti"
        )
    )
    max_product_id = shop_products.agg(
        F.greatest(F.max("product_id"), F.lit(0))
    ).first()[0]
    numbered = OrderedGroups(missing, [], ["vendor_product_id"]).total_before(
        missing, F.lit(1), "earlier"
    )
    derived_columns = {
        "product_id": F.col("earlier") + 1 + max_product_id,
        "currency": F.lit(None).cast(schemas.TEXT),
        "created_at": timestamp_literal(run_time),
    }
    return numbered.withColumns(derived_columns).select(schemas.SHOP_PRODUCTS.names)


def insert_products(
    target: ShopDatabase | Table, silver_products: DataFrame, run_time: datetime
) -> DataFrame:
    """Atomically insert the missing products into the shop database or a file-based table, and return them."""
    if isinstance(target, ShopDatabase):
        db_table, schema = SHOP_TABLES["shop_products"]
        inserted = materialize(
            find_missing_products(
                silver_products, target.read(db_table, schema), run_time
            )
        )
        target.insert(db_table, inserted)
        target.advance_serial(db_table, "product_id")
        return inserted
    load_id = f"insert-{len(target.loads()) + 1:08d}"
    row_count = target.append_once(
        find_missing_products(silver_products, target.read_or_empty(), run_time),
        load_id,
    )
    log.info("inserted %d products into %s", row_count, target.path)
    return target.read_load(load_id)
