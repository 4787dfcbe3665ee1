"""Sales uplift from tracked price cuts, estimated by difference-in-differences with other products as the control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero, safe_ratio, total
from tillhouse.layers.silver import LISTING_KEY
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.prices import aggregate_daily_prices
from tillhouse.storage.scratch import materialize

# A price that differs from its reference by this factor or more is treated as a likely decimal point error.
PRICE_OUTLIER_FACTOR = 9

# A tracked price observed on this many consecutive days is accepted, even if it is an outlier.
CONFIRMATION_DAYS = 3


def detect_price_cuts(silver_prices: DataFrame, min_cut: float = 0.05) -> DataFrame:
    """Find relative drops of at least ``min_cut`` in a listing's daily close, with the days at the old and new price.

    A short-lived close that is an outlier against the listing's median is dropped, so the prior price carries forward.
    """
    listing_window = Window.partitionBy(*LISTING_KEY)
    date_window = listing_window.orderBy("date_key")
    price = F.col("close_price")
    is_price_change = ~price.eqNullSafe(F.lag(price).over(date_window))
    price_periods = (
        aggregate_daily_prices(silver_prices)
        .withColumns(
            {
                "usual_price": F.median(price).over(listing_window),
                "last_tracked": F.max("date_key").over(listing_window),
            }
        )
        .withColumn("run", F.count_if(is_price_change).over(date_window))
        .withColumn(
            "days_seen", F.count("*").over(Window.partitionBy(*LISTING_KEY, "run"))
        )
        .filter(
            _is_within_outlier_bounds(price, F.col("usual_price"))
            | (F.col("days_seen") >= CONFIRMATION_DAYS)
        )
        .withColumn("old_price", F.lag(price).over(date_window))
        .filter(~price.eqNullSafe(F.col("old_price")))
    )
    end_date_exclusive = F.coalesce(
        F.lead("date_key").over(date_window), F.date_add("last_tracked", 1)
    )
    changes = price_periods.select(
        *LISTING_KEY,
        F.col("date_key").alias("cut_date"),
        "old_price",
        price.alias("new_price"),
        F.datediff("date_key", F.lag("date_key").over(date_window)).alias(
            "days_before"
        ),
        F.datediff(end_date_exclusive, "date_key").alias("days_after"),
    )
    return changes.filter(
        safe_ratio(F.col("old_price") - F.col("new_price"), "old_price") >= min_cut
    )


def price_cut_uplift(fact_orders: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Compute the product's orders and revenue during each price cut, and estimate the uplift caused by the cut.

    The counterfactual is the product's sales at the old price times ``market_factor``: the change in all other
    products' orders between the pre-cut and post-cut periods. That factor controls for seasonality, day of week and
    promotions. On days when several vendors' cuts of a product overlap, the uplift is measured against the earliest
    cut's baseline and allocated by discount depth to avoid double counting.

    ``extra_orders_error`` is the standard error for Poisson counts; it is large for products that rarely sell. A cut
    with no orders in either period has ``has_evidence`` false and null estimates.
    """
    cuts = detect_price_cuts(silver_prices)
    cut_key = [*LISTING_KEY, "cut_date"]
    is_pre_cut = F.col("day") < 0

    def sum_pre_cut(value: Column | str) -> Column:
        return F.sum(
            F.when(is_pre_cut, F.col(value) if isinstance(value, str) else value)
        )

    def sum_post_cut(value: Column | str) -> Column:
        return F.sum(
            F.when(~is_pre_cut, F.col(value) if isinstance(value, str) else value)
        )

    # Both windows have small partitions: one row per day of a cut, or one per vendor.
    baseline_totals = [
        sum_pre_cut(metric).over(Window.partitionBy(cut_key)).alias(metric)
        for metric in ("orders", "revenue", "others")
    ]
    overlap_window = Window.partitionBy("vendor_product_id", "date_key", is_pre_cut)
    discount_depth = F.log(safe_ratio("old_price", "new_price"))
    daily_sales = (
        _aggregate_daily_sales(cuts, fact_orders)
        .withColumn(
            "own_base",
            F.struct(
                "cut_date",
                "vendor",
                F.col("days_before").alias("days"),
                *baseline_totals,
            ),
        )
        .withColumns(
            {
                "base": F.min("own_base").over(overlap_window),
                "share": discount_depth / F.sum(discount_depth).over(overlap_window),
            }
        )
    )
    share = F.col("share")
    scale = F.coalesce(safe_ratio("others", "base.others"), 1 / F.col("base.days"))
    has_evidence = F.sum("orders") > 0

    def estimate_uplift(metric: str) -> Column:
        return F.when(
            has_evidence,
            sum_post_cut(share * (F.col(metric) - scale * F.col("base")[metric])),
        )

    # Floor each count's variance at one, since a count of zero is still uncertain.
    baseline_error = sum_post_cut(
        share * scale * F.sqrt(F.greatest("base.orders", F.lit(1)))
    )
    variance = (
        F.greatest(sum_post_cut(share * share * F.col("orders")), F.lit(1))
        + baseline_error * baseline_error
    )
    return daily_sales.groupBy(cuts.columns).agg(
        has_evidence.alias("has_evidence"),
        F.coalesce(
            safe_ratio(sum_post_cut("others"), sum_pre_cut("others")),
            safe_ratio("days_after", "days_before"),
        ).alias("market_factor"),
        sum_pre_cut("orders").alias("orders_before"),
        sum_post_cut("orders").alias("orders_after"),
        estimate_uplift("orders").alias("extra_orders"),
        F.when(has_evidence, F.sqrt(variance)).alias("extra_orders_error"),
        sum_pre_cut("revenue").alias("revenue_before"),
        sum_post_cut("revenue").alias("revenue_after"),
        estimate_uplift("revenue").alias("extra_revenue"),
    )


def _aggregate_daily_sales(cuts: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Compute ``orders``, ``revenue`` and other products' orders (``others``) for each pre-cut and post-cut ``day``.

    Every counted order contributes revenue. A price that is missing or an outlier against the listed price is imputed
    with the listed price, and a missing or non-positive quantity defaults to one.
    """
    units = F.sum(F.greatest("quantity", F.lit(1))).alias("units")
    facts = filter_not_null(fact_orders, "product_id", "date_key").withColumnRenamed(
        "product_id", "vendor_product_id"
    )
    sales = facts.groupBy("vendor_product_id", "date_key", "price").agg(
        F.count("*").alias("orders"), units
    )
    sales = materialize(sales)
    shop_totals = sales.groupBy("date_key").agg(F.sum("orders").alias("shop_orders"))

    date_spine = cuts.withColumn(
        "day", F.explode(F.sequence(-F.col("days_before"), F.col("days_after") - 1))
    )
    date_spine = date_spine.withColumn("date_key", F.date_add("cut_date", "day"))
    listed_price = F.when(F.col("day") < 0, F.col("old_price")).otherwise(
        F.col("new_price")
    )
    unit_price = F.when(
        _is_within_outlier_bounds(F.col("price"), listed_price), F.col("price")
    ).otherwise(listed_price)
    daily_sales = (
        lookup_join(date_spine, sales, ["vendor_product_id", "date_key"])
        .groupBy(date_spine.columns)
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            coalesce_to_zero(total(unit_price * F.col("units"))).alias("revenue"),
        )
    )
    return lookup_join(daily_sales, shop_totals, "date_key").withColumn(
        "others", F.zeroifnull("shop_orders") - F.col("orders")
    )


def _is_within_outlier_bounds(price: Column, reference_price: Column) -> Column:
    return (price < reference_price * PRICE_OUTLIER_FACTOR) & (
        price * PRICE_OUTLIER_FACTOR > reference_price
    )
