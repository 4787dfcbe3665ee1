"""Product reports: sales rankings, ABC classification, market basket analysis and cross-vendor matching."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import orders_and_revenue
from tillhouse.functions.money import coalesce_to_zero, safe_ratio, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.functions.words import word_set
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.frames import filter_not_null, top_n_per_group
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.similarity import find_similar_across_groups
from tillhouse.storage.scratch import materialize, materialize_with_metric

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def top_products_by_month(
    fact_orders: DataFrame, dim_products: DataFrame, places: int = 10
) -> DataFrame:
    """Return each month's top products by revenue, with their monthly revenue share. Unknown products are included."""
    sales = (
        filter_not_null(fact_orders, "date_key", "product_id", "total_amount")
        .groupBy(truncate_to_month("date_key").alias("month_start"), "product_id")
        .agg(F.sum("quantity").alias("units"), total("total_amount").alias("revenue"))
    )
    monthly_totals = sales.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue")
    )
    top_products = top_n_per_group(
        sales, ["month_start"], [F.desc("revenue"), F.asc("product_id")], places
    )
    return (
        top_products.join(monthly_totals, "month_start")
        .join(dim_products.select("product_id", "title"), "product_id", "left")
        .withColumn("revenue_share", safe_ratio("revenue", "month_revenue"))
        .select(
            "month_start",
            "place",
            "product_id",
            "title",
            "units",
            "revenue",
            "revenue_share",
        )
    )


def product_abc_classes(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share, or "none" if it has no positive revenue."""
    sales = fact_orders.groupBy("product_id").agg(*orders_and_revenue())
    catalogue = dim_products.join(sales, "product_id", "left").select(
        "product_id",
        F.zeroifnull("orders").alias("orders"),
        coalesce_to_zero("revenue").alias("revenue"),
    )
    revenue = F.col("revenue")
    catalogue, total_revenue = materialize_with_metric(
        catalogue, coalesce_to_zero(F.sum(F.when(revenue > 0, revenue)))
    )

    catalogue = catalogue.withColumn("best_first", -revenue)
    ranked_df = OrderedGroups(catalogue, [], ["best_first", "product_id"]).total_before(
        catalogue, revenue, "before"
    )
    class_cases = [
        F.when(F.col("before") * 100 < F.lit(total_revenue) * threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked_df.select(
        "product_id",
        "orders",
        "revenue",
        F.when(
            revenue > 0, safe_ratio(F.col("before") + revenue, F.lit(total_revenue))
        ).alias("cumulative_share"),
        F.when(revenue > 0, F.coalesce(*class_cases))
        .otherwise("none")
        .alias("abc_class"),
    )


def products_bought_together(fact_orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` baskets (orders per user and day), with confidence and lift."""
    facts = filter_not_null(fact_orders, "user_id", "date_key", "product_id")
    basket_items = materialize(
        facts.select("user_id", "date_key", "product_id").distinct()
    ).select(
        F.struct("user_id", "date_key").alias("basket"),
        F.col("product_id").alias("item"),
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_baskets).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    return pairs.withColumns(
        {
            "confidence_ab": safe_ratio("baskets", "baskets_a"),
            "confidence_ba": safe_ratio("baskets", "baskets_b"),
            "lift": safe_ratio("baskets", "baskets_a")
            * basket_count
            / F.col("baskets_b"),
        }
    )


def get_purchase_transitions(fact_orders: DataFrame) -> DataFrame:
    """Return each purchase's ``user_id``, product (``target``) and the user's previous product (``source``)."""
    purchases = filter_not_null(fact_orders, "user_id", "product_id", "order_time")
    by_user = OrderedGroups(purchases, ["user_id"], ["order_time", "order_id"])
    transitions = by_user.previous(purchases, F.col("product_id"), "source")
    return transitions.select("user_id", "source", F.col("product_id").alias("target"))


def product_purchase_rank(fact_orders: DataFrame) -> DataFrame:
    """Compute PageRank for purchased products, with an edge from each purchase to the same user's next one."""
    edges = materialize(
        get_purchase_transitions(fact_orders)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    is_valid_edge = F.col("source") != F.col("target")
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_valid_edge, F.col("weight")).otherwise(0)).alias(
            "incoming_weight"
        )
    )
    ranked_df = pagerank(nodes, edges.filter(is_valid_edge))
    return ranked_df.select(
        F.col("node").alias("product_id"), "score", "incoming_weight"
    )


def cross_vendor_matches(
    silver_products: DataFrame, min_similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find cross-vendor product pairs whose title word overlap meets ``min_similarity``, with both prices."""
    items = filter_not_null(silver_products, "vendor", "title").select(
        F.col("vendor").alias("group"),
        word_set(F.col("title")).alias("words"),
        F.struct("product_id", "vendor", "price").alias("item"),
    )
    item_a = F.least("one", "other")
    item_b = F.greatest("one", "other")
    return find_similar_across_groups(items, min_similarity).select(
        item_a.product_id.alias("product_a"),
        item_b.product_id.alias("product_b"),
        item_a.vendor.alias("vendor_a"),
        item_b.vendor.alias("vendor_b"),
        item_a.price.alias("price_a"),
        item_b.price.alias("price_b"),
        "similarity",
    )
