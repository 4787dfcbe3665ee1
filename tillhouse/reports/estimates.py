"""Approximate reports using mergeable sketches: one pass, fixed memory per group, and no shuffle of IDs or amounts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.times import truncate_to_month
from tillhouse.layers.gold import join_calendar
from tillhouse.layers.silver import UNKNOWN
from tillhouse.operators.frames import filter_not_null
from tillhouse.reports.revenue import with_vendor
from tillhouse.storage.lake import Lake

# HyperLogLog with 2^14 registers: 16 KB at most, with a standard error of 0.8%.
HLL_PRECISION = 14
ACTIVE_WINDOW_DAYS = (1, 7, 30)

# A KLL sketch of this size is within 0.1% of the true rank.
QUANTILE_SKETCH_SIZE = 4000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with this many counters has an error below 0.03% of the row count, regardless of input order.
MAX_TRACKED_IDS = 10_000

# Per-task sketches are first merged into this many groups: about 1,000 sketches per merge for a million scan tasks.
MERGE_GROUPS = 1024


def store_buyer_sketches(
    lake: Lake, fact_orders: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Write and return the order count and HLL sketch of buyers per calendar day, excluding null user IDs."""
    daily_sketches = (
        join_calendar(filter_not_null(fact_orders, "user_id"), dim_date)
        .groupBy("date_key")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
        )
    )
    lake.buyer_sketches.overwrite(daily_sketches)
    return lake.buyer_sketches.read()


def estimate_distinct_buyers(
    buyer_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct ``buyers`` in an inclusive date range without scanning orders."""
    in_range = buyer_sketches.filter(F.col("date_key").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")
    )


def approx_active_buyers(buyer_sketches: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Estimate distinct buyers over the rolling 1-, 7- and 30-day windows ending on each calendar day."""
    exploded = buyer_sketches.withColumn(
        "ago", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1)))
    )

    def estimate_buyers(window_days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("ago") < window_days, F.col("buyers")))
        )

    estimates = exploded.groupBy(F.date_add("date_key", "ago").alias("date_key")).agg(
        F.sum(F.when(F.col("ago") == 0, F.col("orders"))).alias("orders"),
        *[
            estimate_buyers(window_days).alias(f"buyers_{window_days}d")
            for window_days in ACTIVE_WINDOW_DAYS
        ],
    )
    return dim_date.select("date_key").join(estimates, "date_key", "left").fillna(0)


def approx_order_value_quantiles(
    fact_orders: DataFrame, silver_products: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per vendor and month. Each estimate is an observed order amount."""
    facts = with_vendor(
        filter_not_null(fact_orders, "date_key", "total_amount"),
        silver_products,
        UNKNOWN,
    )
    cents_sketch = F.kll_sketch_agg_bigint(
        (F.col("total_amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantiles = facts.groupBy(
        "vendor", truncate_to_month("date_key").alias("month_start")
    ).agg(
        F.count("*").alias("orders"),
        F.kll_sketch_get_quantile_bigint(
            cents_sketch, F.lit(list(QUANTILES.values()))
        ).alias("cents"),
    )
    amounts = {
        name: F.col("cents")[i].cast("decimal(20,0)") / 100
        for i, name in enumerate(QUANTILES)
    }
    return quantiles.withColumns(
        {name: amount.cast(schemas.MONEY) for name, amount in amounts.items()}
    ).drop("cents")


def approx_heavy_hitters(
    order_events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return product and user IDs that account for at least ``min_share`` of order events, with estimated row counts.

    The threshold is 90% of ``min_share``, so sketch error cannot exclude a qualifying ID.
    """
    threshold = 0.9 * min_share
    if min_share - threshold < 3 / MAX_TRACKED_IDS:
        raise ValueError(
            f"a share of {min_share} is too small for a sketch of {MAX_TRACKED_IDS} ids"
        )

    # Unpivot the two ID columns so that a single scan builds both sketches.
    stacked = F.expr(
        "stack(2, 'product_id', product_id, 'user_id', user_id) AS (column_name, id_value)"
    )
    id_values = filter_not_null(
        order_events.select(
            (F.spark_partition_id() % MERGE_GROUPS).alias("group"), stacked
        ),
        "id_value",
    )
    partial_sketches = id_values.groupBy("column_name", "group").agg(
        F.expr(f"approx_top_k_accumulate(id_value, {MAX_TRACKED_IDS})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_IDS}), {int(1 / threshold)})"
    )
    merged = partial_sketches.groupBy("column_name").agg(
        top_k.alias("top"), F.sum("rows").alias("total_rows")
    )
    candidates = merged.select(
        "column_name", F.inline("top").alias("id_value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
