"""Reports on changes in vendors' tracked prices.

The number of observations per listing is unbounded, so windows over them use ``OrderedGroups``. Plain windows are
used only after a listing is aggregated to one row per day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import safe_ratio
from tillhouse.functions.times import truncate_to_month
from tillhouse.layers.silver import LISTING_KEY
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups


def price_change(silver_prices: DataFrame) -> DataFrame:
    """Add the listing's previous observation, regardless of its age, and the price change to each observation."""
    by_listing = OrderedGroups(silver_prices, LISTING_KEY, ["observed_at"])
    observation = F.struct(
        F.col("observed_at").alias("previous_at"),
        F.col("price").alias("previous_price"),
    )
    lagged_df = by_listing.previous(silver_prices, observation, "before").select(
        *silver_prices.columns, "before.*"
    )
    delta = (F.col("price") - F.col("previous_price")).cast(schemas.MONEY)
    return lagged_df.withColumns(
        {"price_delta": delta, "change_ratio": safe_ratio(delta, "previous_price")}
    )


def latest_price(silver_prices: DataFrame) -> DataFrame:
    """Return each listing's current price, when that price took effect, and the all-time price range."""
    is_price_change = ~F.col("price").eqNullSafe(F.col("previous_price"))
    return (
        price_change(silver_prices)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("observed_at").alias("observed_at"),
            F.max_by("price", "observed_at").alias("price"),
            F.max(F.when(is_price_change, F.col("observed_at"))).alias("price_since"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("*").alias("observations"),
        )
    )


def aggregate_daily_prices(silver_prices: DataFrame) -> DataFrame:
    """Compute the observation count and the low, high and closing price per listing and observed date."""
    return silver_prices.groupBy(
        *LISTING_KEY, F.to_date("observed_at").alias("date_key")
    ).agg(
        F.count("*").alias("observations"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.max_by("price", "observed_at").alias("close_price"),
    )


def daily_price_series(silver_prices: DataFrame) -> DataFrame:
    """Build a daily series from each listing's first to last observation, forward-filling the closing price."""
    next_observed_date = F.lead("date_key").over(
        Window.partitionBy(*LISTING_KEY).orderBy("date_key")
    )
    daily_prices = aggregate_daily_prices(silver_prices).withColumn(
        "missed", F.zeroifnull(F.datediff(next_observed_date, "date_key") - 1)
    )
    is_observed = F.col("days_stale") == 0
    return daily_prices.withColumn(
        "days_stale", F.explode(F.sequence(F.lit(0), "missed"))
    ).select(
        *LISTING_KEY,
        F.date_add("date_key", "days_stale").alias("date_key"),
        F.when(is_observed, F.col("observations")).otherwise(0).alias("observations"),
        F.when(is_observed, F.col("low_price")).alias("low_price"),
        F.when(is_observed, F.col("high_price")).alias("high_price"),
        "close_price",
        "days_stale",
    )


def vendor_price_index(silver_prices: DataFrame) -> DataFrame:
    """Compute a monthly chained Jevons index per vendor (base 100), linking only listings priced in both months."""
    monthly_prices = silver_prices.groupBy(
        *LISTING_KEY, truncate_to_month("observed_at").alias("month_start")
    ).agg(F.max_by("price", "observed_at").alias("price"))
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(listing_window) == F.add_months(
        "month_start", -1
    )
    log_ratio = F.when(
        is_consecutive_month,
        F.log(safe_ratio("price", F.lag("price").over(listing_window))),
    )
    monthly_changes = (
        monthly_prices.withColumn("log_ratio", log_ratio)
        .groupBy("vendor", "month_start")
        .agg(
            F.count("*").alias("listings"),
            F.count("log_ratio").alias("matched_listings"),
            F.avg("log_ratio").alias("log_ratio"),
        )
    )
    cumulative_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("vendor").orderBy("month_start")
    )
    index_columns = {
        "monthly_ratio": F.exp("log_ratio"),
        "price_index": 100 * F.exp(F.zeroifnull(cumulative_log_ratio)),
    }
    return monthly_changes.withColumns(index_columns).drop("log_ratio")


def inflated_discounts(
    product_crawls: DataFrame, silver_prices: DataFrame, evidence_days: int = 30
) -> DataFrame:
    """Check each advertised discount's original price against prices tracked in the preceding ``evidence_days``."""
    offers = (
        filter_not_null(product_crawls, *LISTING_KEY)
        .select(
            *LISTING_KEY,
            F.to_date("ingest_time").alias("load_date"),
            F.col("price").try_cast(schemas.MONEY).alias("price"),
            F.col("original_price").try_cast(schemas.MONEY).alias("original_price"),
        )
        .filter((F.col("price") > 0) & (F.col("original_price") > F.col("price")))
        .distinct()
    )
    # Union in the offer dates with null prices so that each one gets its own lookback window.
    listing_day_key = [*LISTING_KEY, "load_date"]
    tracked_prices = silver_prices.select(
        *LISTING_KEY, F.to_date("observed_at").alias("load_date"), "price"
    )
    daily_prices = (
        tracked_prices.unionByName(
            offers.select(listing_day_key), allowMissingColumns=True
        )
        .groupBy(listing_day_key)
        .agg(
            F.count("price").alias("seen"),
            F.max("price").alias("high"),
            F.bool_or(F.isnull("price")).alias("has_offer"),
        )
    )
    lookback_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-evidence_days, -1)
    )
    lookback_stats = daily_prices.withColumns(
        {
            "observations": F.zeroifnull(F.sum("seen").over(lookback_window)),
            "highest_price": F.max("high").over(lookback_window),
        }
    )
    verdict = (
        F.when(F.col("observations") == 0, "untracked")
        .when(F.col("original_price") > F.col("highest_price"), "inflated")
        .otherwise("supported")
    )
    joined_df = lookup_join(offers, lookback_stats.filter("has_offer"), listing_day_key)
    return joined_df.select(
        *offers.columns, "observations", "highest_price", verdict.alias("verdict")
    )
