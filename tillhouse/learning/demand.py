"""Weekly demand forecasts per product."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.gold import CALENDAR_START, VALID_QUANTITY_RANGE
from tillhouse.operators.frames import filter_not_null
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

FIRST_FORECAST_WEEK = date(2025, 12, 1)

# Half-life of the exponential smoothing used for each product's sales rate.
HALF_LIFE_WEEKS = 20

# Number of trailing weeks averaged to estimate the shop's current demand level.
LEVEL_WEEKS = 6


def product_demand_forecast(
    fact_orders: DataFrame,
    first: date = CALENDAR_START,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual units per product for ``weeks`` weeks from ``first_week``, fitted on earlier sales.

    Most products sell too rarely to estimate an individual trend, so the forecast is top-down: the shop's current
    weekly level is allocated to products by their exponentially smoothed sales rates. Logs the mean RMSE of the
    forecast and of a naive baseline that repeats each product's last week.
    """
    end_date = first_week + timedelta(weeks=weeks, days=-1)
    facts = filter_not_null(fact_orders, "product_id").filter(
        F.col("quantity").between(*VALID_QUANTITY_RANGE)
        & F.col("date_key").between(first, end_date)
    )
    # Forecast weeks start at offset 0; historical weeks are negative.
    week_offset = F.floor(F.datediff("date_key", F.lit(first_week)) / 7)

    def sum_units(start_week: int, end_week: int) -> Column:
        return F.sum(
            F.when(
                week_offset.between(start_week, end_week), F.col("quantity")
            ).otherwise(0)
        )

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weighted_units = F.sum(
        F.when(week_offset < 0, F.col("quantity") * F.pow(decay, -week_offset - 1))
    )
    # Assume a product was available before its first sale; otherwise a single recent sale would inflate its rate.
    weeks_available = HALF_LIFE_WEEKS - F.min(week_offset)
    products = facts.groupBy("product_id").agg(
        (weighted_units * (1 - decay) / (1 - F.pow(decay, weeks_available))).alias(
            "rate"
        ),
        (-F.min(week_offset)).alias("age"),
        sum_units(-LEVEL_WEEKS, -1).alias("recent_units"),
        sum_units(-1, -1).alias("last_week_units"),
        F.array(*[sum_units(week, week) for week in range(weeks)]).alias("actual"),
    )
    products = materialize(filter_not_null(products, "rate"))
    level = F.sum("recent_units") / F.least(F.max("age"), F.lit(LEVEL_WEEKS))
    scale = products.agg(F.zeroifnull(F.try_divide(level, F.sum("rate")))).first()[0]
    products = products.withColumn("forecast_units", F.col("rate") * scale)

    errors = products.agg(
        F.avg(_rmse("forecast_units")), F.avg(_rmse("last_week_units"))
    ).first()
    log.info(
        "the forecast's mean error is %s units, that of repeating the last week %s",
        *errors
    )
    weekly = products.select("*", F.posexplode("actual").alias("ahead", "actual_units"))
    week_start = F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start")
    return weekly.select("product_id", week_start, "actual_units", "forecast_units")


def _rmse(forecast_col: str) -> Column:
    """Return the root mean squared error of a constant forecast against a product's weekly ``actual`` units."""
    squared_error = F.aggregate(
        "actual",
        F.lit(0.0),
        lambda acc, units: acc + F.pow(units - F.col(forecast_col), 2),
    )
    return F.sqrt(squared_error / F.size("actual"))
