"""Price drop alerts that are corrected when late observations arrive.

An arbitrarily late observation can fall between two existing ones, so streaming state would need a listing's full
history. Instead, observations are logged by month and listing. For each listing in a micro-batch, alerts are recomputed
from the first new observation through the one after the last. An index of each listing's observed months locates the
neighbouring observations across gaps of any length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import truncate_to_month
from tillhouse.layers.silver import LISTING_KEY, price_observations
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.prices import price_change
from tillhouse.schemas import DATE, DOUBLE, MONEY, SILVER_PRICES, TEXT, columns
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.streams import Streams

MIN_DROP_PERCENT = 10

MONTHLY_PRICES = columns(SILVER_PRICES, month=DATE)
OBSERVED_MONTHS = columns(vendor=TEXT, vendor_product_id=TEXT, month=DATE, year=DATE)
ALERTS = columns(SILVER_PRICES, previous_price=MONEY, drop_ratio=DOUBLE, month=DATE)


def alerts_table(lake: Lake) -> BucketedTable:
    """Return the table of price drop alerts, computed in event-time order over all observations so far."""
    return lake.bucketed_table("live/price_drop_alerts", ALERTS, "month", *LISTING_KEY)


def detect_price_drops(
    silver_prices: DataFrame, min_percent: int = MIN_DROP_PERCENT
) -> DataFrame:
    """Return the observations priced at least ``min_percent`` percent below the listing's previous observation."""
    drops_df = price_change(silver_prices).filter(
        F.col("price") * 100 <= F.col("previous_price") * (100 - min_percent)
    )
    return drops_df.select(
        *silver_prices.columns,
        "previous_price",
        (-F.col("change_ratio")).alias("drop_ratio")
    )


def alert_on_price_drops(
    streams: Streams, price_history: DataFrame
) -> list[StreamingQuery]:
    """Maintain the alerts table. A late observation may insert, update or delete an alert."""
    table = alerts_table(streams.lake)
    price_log = streams.lake.bucketed_table(
        "live/state/price_observations", MONTHLY_PRICES, "month", *LISTING_KEY
    )
    month_index = streams.lake.bucketed_table(
        "live/state/observed_months", OBSERVED_MONTHS, "year", *LISTING_KEY
    )

    def update_alerts(batch_df: DataFrame, _: str) -> None:
        price_log.append(batch_df)
        month_index.recover()
        table.recover()
        batch_months_df = batch_df.select(
            *LISTING_KEY, "month", F.trunc("month", "year").alias("year")
        )
        indexed_months_df = month_index.rows_at(batch_months_df)
        month_index.revise(
            indexed_months_df, indexed_months_df.unionByName(batch_months_df)
        )

        time_ranges_df = batch_df.groupBy(*LISTING_KEY).agg(
            F.min("observed_at").alias("first"), F.max("observed_at").alias("last")
        )
        time_ranges_df = materialize(time_ranges_df)
        candidates_df = price_log.rows_at(
            materialize(
                _get_months_to_scan(time_ranges_df, month_index.rows_of(time_ranges_df))
            )
        )
        prices_df = materialize(
            _get_prices_with_neighbours(time_ranges_df, candidates_df)
        )
        affected_df = prices_df.filter(
            F.col("observed_at") >= F.col("first")
        ).withColumn("month", truncate_to_month("observed_at"))
        existing_df = table.rows_at(affected_df).join(
            affected_df, [*LISTING_KEY, "observed_at"], "left_semi"
        )
        table.revise(
            existing_df,
            detect_price_drops(prices_df).withColumn(
                "month", truncate_to_month("observed_at")
            ),
        )

    observations_df = price_observations(price_history).withColumn(
        "month", truncate_to_month("observed_at")
    )
    return [streams.each_batch("price_drop_alerts", observations_df, update_alerts)]


def _get_months_to_scan(
    time_ranges_df: DataFrame, observed_months_df: DataFrame
) -> DataFrame:
    """Return each listing's observed months from ``first`` to ``last``, plus the nearest one on each side."""
    month_window = Window.partitionBy(*LISTING_KEY).orderBy("month")
    next_month, previous_month = (
        F.coalesce(offset_fn("month").over(month_window), "month")
        for offset_fn in (F.lead, F.lag)
    )
    is_near = (next_month >= truncate_to_month("first")) & (
        previous_month <= truncate_to_month("last")
    )
    return (
        observed_months_df.join(time_ranges_df, LISTING_KEY)
        .withColumn("is_near", is_near)
        .filter("is_near")
    )


def _get_prices_with_neighbours(
    time_ranges_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return one price per timestamp in each listing's time range, plus the nearest price before and after it."""
    observed_at = F.col("observed_at")
    range_side = (
        F.when(observed_at < F.col("first"), -1)
        .when(observed_at > F.col("last"), 1)
        .otherwise(0)
    )
    nearest = F.max(
        F.struct(-range_side * F.unix_micros(observed_at), "price", "observed_at")
    ).alias("nearest")
    grouped = lookup_join(
        observations_df, time_ranges_df, LISTING_KEY, "inner"
    ).groupBy(*LISTING_KEY, "first", range_side, F.when(range_side == 0, observed_at))
    return grouped.agg(nearest).select(
        *LISTING_KEY, "nearest.observed_at", "nearest.price", "first"
    )
