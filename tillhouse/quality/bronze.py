"""Bronze data quality checks for issues that silver masks: invalid values, conflicting versions and late data."""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import order_amount
from tillhouse.layers.silver import (
    ORDER_RANKING_COLUMNS,
    cleaned_order_values,
    order_versions,
)
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)


def get_flagged_orders(order_events: DataFrame) -> DataFrame:
    """Return the rows that silver rejects or keeps with a missing value, with an added ``findings`` array."""
    cleaned = cleaned_order_values()
    # Maps each reason to (expression that must not be null, raw source column).
    checks = {
        "null_order_id": (F.col("order_id"), "order_id"),
        "null_user_id": (F.col("user_id"), "user_id"),
        "null_product_id": (F.col("product_id"), "product_id"),
        "bad_price": (cleaned["price"], "price"),
        "bad_quantity": (cleaned["quantity"], "quantity"),
        "bad_time": (cleaned["order_time"], "created_at"),
    }

    def build_finding(reason: str, raw_column: str) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit("rejected" if reason == "null_order_id" else "warned").alias(
                "severity"
            ),
            F.col(raw_column).cast("string").alias("raw_value"),
        )

    findings = [
        F.when(value.isNull(), build_finding(reason, raw_col))
        for reason, (value, raw_col) in checks.items()
    ]
    is_flagged = reduce(or_, (value.isNull() for value, _ in checks.values()))
    return order_events.filter(is_flagged).withColumn(
        "findings", F.array_compact(F.array(*findings))
    )


def quarantine_orders(lake: Lake, order_events: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with flagged rows, log counts per reason, and return one row per finding."""
    flagged = get_flagged_orders(order_events)
    table = lake.table("quarantine/order_findings", flagged.schema)
    table.overwrite(flagged)
    findings = table.read().select(
        "order_id", "source_file", "ingest_time", F.inline("findings")
    )
    log.info(
        "order findings per reason: %s",
        dict(findings.groupBy("reason").count().collect()),
    )
    return findings


def order_version_conflicts(order_events: DataFrame) -> DataFrame:
    """Return orders with conflicting cleaned versions, with their amount range and the amount that gold keeps."""
    duplicate_ids = (
        filter_not_null(order_events, "order_id")
        .groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
    )
    # Most orders appear only once, so clean and compare just the duplicates.
    versions = order_versions(
        lookup_join(order_events, duplicate_ids, "order_id", "inner")
    )
    versions = versions.select(
        "order_id", "count", "source_file", *ORDER_RANKING_COLUMNS
    ).distinct()
    amount = order_amount()
    version_key = F.struct(*ORDER_RANKING_COLUMNS)
    orders = versions.groupBy("order_id", F.col("count").alias("bronze_rows")).agg(
        F.count_distinct(version_key).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.max_by(amount, version_key).alias("kept_amount"),
    )
    return orders.filter(F.col("versions") > 1)


def order_arrival_delay(order_events: DataFrame) -> DataFrame:
    """Count orders per first load date, bucketed by the delay in days since their order date."""
    orders = (
        order_versions(order_events)
        .groupBy("order_id")
        .agg(
            F.to_date(F.min("ingest_time")).alias("load_date"),
            F.to_date(F.min("order_time")).alias("order_date"),
        )
    )
    delay_days = F.datediff("load_date", "order_date")
    return orders.groupBy("load_date").agg(
        F.count("*").alias("orders"),
        F.count_if(delay_days.between(0, 1)).alias("on_time"),
        F.count_if(delay_days.between(2, 7)).alias("late"),
        F.count_if(delay_days > 7).alias("very_late"),
        F.count_if(delay_days < 0).alias("future_dated"),
        F.count_if(delay_days.isNull()).alias("undated"),
        F.max(delay_days).alias("max_delay_days"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and maximum length for strings."""
    group_cols = ["table_name", "column_name", "is_text"]
    cells = union_all(
        _cells(df).withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    value_counts = cells.groupBy(*group_cols, "value").agg(F.sum("rows").alias("rows"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    profile = value_counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.when(F.col("is_text"), count_rows_where(F.trim("value") == "")).alias(
            "blank_count"
        ),
        F.when(F.col("is_text"), F.max(F.length("value"))).alias("max_length"),
    )
    return profile.drop("is_text")


def bronze_column_profile(
    order_events: DataFrame, user_snapshots: DataFrame, product_crawls: DataFrame
) -> DataFrame:
    """Profile the raw columns of the three bronze tables, excluding file audit columns."""
    tables = {
        "order_events": order_events,
        "user_snapshots": user_snapshots,
        "product_crawls": product_crawls,
    }
    return profile_columns(
        {name: df.drop(*schemas.FILE_AUDIT.names) for name, df in tables.items()}
    )


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot to one string-valued row per cell, adding a zero-count row per column so empty tables are profiled."""

    def cast_to_string(name: str, dtype: str) -> Column:
        value = (
            F.when(F.col(name) == 0, 0.0).otherwise(F.col(name))
            if dtype == "double"
            else F.col(name)
        )
        return value.cast("string").alias(name)

    string_df = df.select(
        *[cast_to_string(name, dtype) for name, dtype in df.dtypes],
        F.lit(1).alias("rows")
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    padded_df = string_df.unionByName(placeholder_df, allowMissingColumns=True)
    is_text = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return padded_df.unpivot("rows", df.columns, "column_name", "value").withColumn(
        "is_text", is_text
    )
