"""Gold star schema checks: value validation, referential integrity and reconciliation with the shop database."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import orders_and_revenue
from tillhouse.layers.gold import VALID_PRICE_RANGE, VALID_QUANTITY_RANGE
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.revenue import aggregate_daily_totals

UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
EMAIL_PATTERN = r"\A[^@\s]++@[^@\s]++\z"


def preview_daily_revenue(fact_orders: DataFrame, days: int = 5) -> DataFrame:
    """Return revenue for the earliest ``days`` dates, nulls first, with the overall order count on each row."""
    earliest_days = aggregate_daily_totals(fact_orders).orderBy("date_key").limit(days)
    sorted_days = earliest_days.agg(
        F.sort_array(F.collect_list(F.struct("date_key", "revenue"))).alias("days")
    )
    total_orders = fact_orders.agg(F.count("*")).scalar()
    return sorted_days.select(F.posexplode("days").alias("index", "day")).select(
        (F.col("index") + 1).alias("row_no"),
        "day.*",
        total_orders.alias("total_orders"),
    )


def daily_coverage(
    fact_orders: DataFrame,
    dim_users: DataFrame,
    dim_products: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Report daily orders, revenue, user and product match counts, and whether the date is in ``dim_date``."""
    facts = lookup_join(
        fact_orders,
        dim_users.select("user_id", F.lit(True).alias("known_user")),
        "user_id",
    )
    facts = lookup_join(
        facts,
        dim_products.select("product_id", F.lit(True).alias("known_product")),
        "product_id",
    )
    daily_totals = facts.groupBy("date_key").agg(
        *orders_and_revenue(),
        F.count("known_user").alias("known_user_orders"),
        F.count("known_product").alias("known_product_orders"),
    )
    calendar = dim_date.select("date_key", F.lit(True).alias("in_calendar"))
    return daily_totals.join(calendar, "date_key", "left").fillna(
        {"in_calendar": False}
    )


def check_rules(
    table_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per rule. Both false and null count as failures."""
    failure_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            (F.count("*") - F.count_if(condition)).alias("failed_rows"),
        )
        for name, condition in rules.items()
    ]
    counts = df.agg(
        F.count("*").alias("checked_rows"), F.array(*failure_counts).alias("rules")
    )
    return counts.select("checked_rows", F.inline("rules")).select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        "checked_rows",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )


def gold_quality_checks(
    fact_orders: DataFrame, dim_users: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Run the standard data quality rules on the gold tables. Failures are reported, not raised."""
    order_rules = {
        "order_id_uuid": F.col("order_id").rlike(UUID_PATTERN),
        "price_range": F.col("price").between(*VALID_PRICE_RANGE),
        "quantity_range": F.col("quantity").between(*VALID_QUANTITY_RANGE),
        "time_present": F.col("order_time").isNotNull(),
    }
    user_rules = {
        "email_shape": F.col("email").rlike(EMAIL_PATTERN),
        "gender_known": F.col("gender").isin("M", "F"),
    }
    product_rules = {
        "product_id_digits": F.col("product_id").rlike(r"\A\d++\z"),
        "price_positive": (F.col("price") > 0) & (F.col("price") < float("inf")),
        "rating_range": F.col("rating_average").between(0, 5),
    }
    return union_all(
        [
            check_rules("fact_orders", fact_orders, order_rules),
            check_rules("dim_users", dim_users, user_rules),
            check_rules("dim_products", dim_products, product_rules),
        ]
    )


def fact_orphans(
    fact_orders: DataFrame,
    dim_users: DataFrame,
    dim_products: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Return foreign keys missing from their dimension, including nulls, with the affected orders and revenue."""
    dimensions = {
        "dim_users": (dim_users, "user_id"),
        "dim_products": (dim_products, "product_id"),
        "dim_date": (dim_date, "date_key"),
    }

    def build_key(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("dimension"),
            F.col(dimensions[name][1]).cast("string").alias("missing_key"),
        )

    dimension_keys = union_all(
        df.select(F.inline(F.array(build_key(name))))
        for name, (df, _) in dimensions.items()
    )
    totals_by_key = (
        fact_orders.select(
            F.inline(F.array(*map(build_key, dimensions))), "total_amount"
        )
        .groupBy("dimension", "missing_key")
        .agg(*orders_and_revenue())
    )
    return totals_by_key.join(dimension_keys, ["dimension", "missing_key"], "left_anti")


def user_source_reconciliation(
    dim_users: DataFrame, shop_users: DataFrame
) -> DataFrame:
    """Return users missing from either the lake or the shop, or whose emails differ after trimming and lowercasing."""
    lake_df = dim_users.select(
        F.col("user_id").alias("lake_id"), F.col("email").alias("lake_email")
    )
    shop_df = shop_users.select(
        F.col("user_id").cast("string").alias("shop_id"),
        F.col("email").alias("shop_email"),
    )
    emails_match = F.trim(F.lower("lake_email")).eqNullSafe(
        F.trim(F.lower("shop_email"))
    )
    difference = (
        F.when(F.isnull("shop_id"), "only_in_lake")
        .when(F.isnull("lake_id"), "only_in_shop")
        .when(~emails_match, "email_differs")
    )
    users = lake_df.join(shop_df, F.col("lake_id") == F.col("shop_id"), "full").select(
        F.coalesce("lake_id", "shop_id").alias("user_id"),
        difference.alias("difference"),
        "lake_email",
        "shop_email",
    )
    return filter_not_null(users, "difference")
