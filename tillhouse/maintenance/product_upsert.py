"""Incrementally refresh the product dimension from the latest crawls between full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.layers.silver import UNKNOWN
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.survivors import deduplicate_by_rank
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize_with_count

CRAWLED_COLUMNS = ["title", "price", "image_url", "rating_average"]


def upsert_products(lake: Lake, crawled_products: DataFrame) -> DataFrame:
    """Upsert each product's record from its latest crawl run, and return the ``merge_action`` of changed products.

    Products that were not crawled are retained. The existing table is replaced only once the new one is fully written.
    """
    # Runs are identified by their timestamp, which has one-second precision.
    records = crawled_products.withColumns(
        {
            "product_id": F.col("vendor_product_id"),
            "run": F.date_trunc("second", "run_at"),
        }
    )
    latest = deduplicate_by_rank(
        filter_not_null(records, "product_id"),
        ["product_id"],
        ["run", *CRAWLED_COLUMNS],
    )

    lake.dim_products.recover()
    target = lake.dim_products.read_or_empty()
    attributes = F.struct(*CRAWLED_COLUMNS)
    joined = latest.join(
        target.select("product_id", "category", attributes.alias("stored")),
        "product_id",
        "left",
    )
    derived_cols = {
        "category": F.coalesce("category", F.lit(UNKNOWN)),
        "merge_action": F.when(F.col("stored").isNull(), "inserted").otherwise(
            "updated"
        ),
    }
    upserts = joined.filter(~attributes.eqNullSafe(F.col("stored"))).withColumns(
        derived_cols
    )
    changes, change_count = materialize_with_count(
        upserts.select(*schemas.DIM_PRODUCTS.names, "merge_action")
    )
    if change_count:
        unchanged = target.join(changes, "product_id", "left_anti")
        lake.dim_products.overwrite(unchanged.unionByName(changes.drop("merge_action")))
    return changes.select("product_id", "merge_action")
