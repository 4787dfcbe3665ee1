"""Type 2 slowly changing dimensions (SCD2) and point-in-time lookups for orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.silver import (
    PRODUCT_ATTRIBUTES,
    USER_ATTRIBUTES,
    product_versions,
    user_versions,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.survivors import deduplicate_by_rank
from tillhouse.storage.scratch import materialize


def dim_users_history(user_snapshots: DataFrame) -> DataFrame:
    """Build the SCD2 user dimension, tracking changes to contact details and job."""
    return _build_scd2_history(
        user_versions(user_snapshots),
        "user_id",
        USER_ATTRIBUTES,
        ["email", "phone", "address", "job"],
    )


def dim_products_history(product_crawls: DataFrame) -> DataFrame:
    """Build the SCD2 product dimension, tracking changes to vendor, title and advertised prices."""
    tracked_cols = ["vendor", "title", "price", "original_price"]
    return _build_scd2_history(
        product_versions(product_crawls), "product_id", PRODUCT_ATTRIBUTES, tracked_cols
    )


def fact_user_versions(
    fact_orders: DataFrame, dim_users_history: DataFrame
) -> DataFrame:
    """Enrich each order with the buyer's address and job as of the order time, or nulls if no version existed yet."""
    orders = fact_orders.select("order_id", "user_id", "order_time", "total_amount")
    versions = dim_users_history.select(
        "user_id", "valid_from", "version_no", "address", "job"
    )
    return asof_join(orders, versions, ["user_id"], "order_time", "valid_from").drop(
        "valid_from"
    )


def _build_scd2_history(
    bronze_df: DataFrame,
    key: str,
    ranking_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate each load using silver's ranking, and start a new version whenever any of ``tracked_cols`` changes.

    A version is valid from the load in which it first appeared until the next version starts (exclusive).
    A key missing from a load does not close its current version.
    """
    deduplicated = deduplicate_by_rank(
        bronze_df, [key, "ingest_time"], ["source_file", *ranking_cols]
    )
    snapshots = materialize(
        deduplicated.select(
            key, F.col("ingest_time").alias("valid_from"), *tracked_cols
        )
    )
    key_groups = OrderedGroups(snapshots, [key], ["valid_from"])

    attributes = F.struct(*tracked_cols)
    versions = (
        key_groups.previous(snapshots, attributes, "before")
        .filter(~attributes.eqNullSafe(F.col("before")))
        .drop("before")
    )
    if key_groups.has_cuts:
        versions = materialize(versions)
    versions = key_groups.total_before(versions, F.lit(1), "earlier_versions")
    return key_groups.following(versions, F.col("valid_from"), "valid_to").select(
        key,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
