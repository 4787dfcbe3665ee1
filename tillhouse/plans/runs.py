"""Entry points for each layer. Each reads the stored upstream layer and is safe to rerun at any time."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.layers import gold, silver
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.quality.star import preview_daily_revenue
from tillhouse.reports.revenue import aggregate_daily_totals
from tillhouse.sources import raw_zone
from tillhouse.sources.raw_zone import RawFolder, RawSource, RawZone
from tillhouse.steps import StepOutcome, Step, run_chains, run_steps
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
CALENDAR_RANGE = (gold.CALENDAR_START, gold.CALENDAR_END)


@dataclass(frozen=True)
class Feed:
    """A dataset in the pipeline, with its raw source and the function that rebuilds its silver table."""

    name: str
    source: RawSource
    rebuild_silver: Callable[[Lake, DataFrame], int]


ORDERS = Feed("orders", raw_zone.ORDERS, silver.rebuild_orders)
USERS = Feed("users", raw_zone.USERS, silver.rebuild_users)
PRODUCTS = Feed("products", raw_zone.PRODUCTS, silver.rebuild_products)
PRICES = Feed("prices", raw_zone.PRICES, silver.rebuild_prices)

STAR_FEEDS = (ORDERS, USERS, PRODUCTS)
ALL_FEEDS = (*STAR_FEEDS, PRICES)


def raw_to_bronze(
    lake: Lake,
    ingest_time: datetime | None = None,
    raw: RawZone | None = None,
    feeds: Sequence[Feed] = STAR_FEEDS,
) -> list[StepOutcome]:
    """Append new raw files to bronze with a shared ingest time. A source with no files is not an error.

    Files are read from the lake's raw folder unless ``raw`` is given.
    """
    lake.require()
    return run_steps(lake.spark, _build_bronze_steps(lake, feeds, raw, ingest_time))


def bronze_to_silver(
    lake: Lake, feeds: Sequence[Feed] = STAR_FEEDS
) -> list[StepOutcome]:
    """Rebuild the silver tables and their quarantine tables. A source that never had rows produces an empty table."""
    lake.require("bronze")
    return run_steps(lake.spark, _build_silver_steps(lake, feeds))


def silver_to_gold(
    lake: Lake, calendar: tuple[date, date] = CALENDAR_RANGE
) -> list[StepOutcome]:
    """Rebuild the four star schema tables, with a date dimension covering the inclusive ``calendar`` range."""
    lake.require("silver")
    return run_steps(
        lake.spark,
        [_build_calendar_step(lake, calendar), *_build_gold_steps(lake, STAR_FEEDS)],
    )


def nightly(
    lake: Lake,
    run_time: datetime | None = None,
    raw: RawZone | None = None,
    feeds: Sequence[Feed] = STAR_FEEDS,
    calendar: tuple[date, date] = CALENDAR_RANGE,
) -> list[StepOutcome]:
    """Process new raw files through to gold. Safe to rerun after an interruption: no file is appended twice.

    Feeds run through the layers independently. If one fails, its downstream tables are left unchanged.
    The other feeds continue, and the run fails once they have finished.
    """
    lake.require()
    chains = [
        [
            bronze_step,
            *_build_silver_steps(lake, [feed]),
            *_build_gold_steps(lake, [feed]),
        ]
        for feed, bronze_step in zip(
            feeds, _build_bronze_steps(lake, feeds, raw, run_time)
        )
    ]
    return run_chains(lake.spark, [[_build_calendar_step(lake, calendar)], *chains])


def check_gold(lake: Lake) -> DataFrame:
    """Log a preview of the fact table and return revenue for the earliest days with the total order count."""
    facts_df = lake.fact_orders.read()
    for row in facts_df.take(PREVIEW_ROWS):
        log.info("fact preview: %s", row)
    return preview_daily_revenue(facts_df)


def _build_bronze_steps(
    lake: Lake, feeds: Sequence[Feed], raw: RawZone | None, ingest_time: datetime | None
) -> list[Step]:
    raw, ingest_time = raw or RawFolder(lake), ingest_time or datetime.now(UTC)
    return [
        Step(
            f"bronze/{feed.source.name}",
            partial(BronzeLoader(lake, feed.source).load, raw, ingest_time),
        )
        for feed in feeds
    ]


def _build_silver_steps(lake: Lake, feeds: Sequence[Feed]) -> list[Step]:
    def rebuild(feed: Feed) -> int:
        return feed.rebuild_silver(
            lake, BronzeLoader(lake, feed.source).table.read_or_empty()
        )

    return [Step(f"silver/{feed.name}", partial(rebuild, feed)) for feed in feeds]


def _build_calendar_step(lake: Lake, calendar: tuple[date, date]) -> Step:
    return Step(
        "gold/dim_date",
        partial(lake.dim_date.overwrite, gold.dim_date(lake.spark, *calendar)),
    )


def _build_gold_steps(lake: Lake, feeds: Sequence[Feed]) -> list[Step]:
    steps_by_feed = {
        ORDERS: Step("gold/fact_orders", partial(_rebuild_facts, lake)),
        USERS: Step(
            "gold/dim_users",
            partial(
                _transform_and_overwrite,
                lake.silver_users,
                gold.dim_users,
                lake.dim_users,
            ),
        ),
        PRODUCTS: Step(
            "gold/dim_products",
            partial(
                _transform_and_overwrite,
                lake.silver_products,
                gold.dim_products,
                lake.dim_products,
            ),
        ),
    }
    return [step for feed, step in steps_by_feed.items() if feed in feeds]


def _transform_and_overwrite(
    source: Table, shape: Callable[[DataFrame], DataFrame], target: Table
) -> int:
    return target.overwrite(shape(source.read()))


def _rebuild_facts(lake: Lake) -> int:
    row_count = _transform_and_overwrite(
        lake.silver_orders, gold.fact_orders, lake.fact_orders
    )
    # Merges update this table incrementally by day, using the last rebuild's totals as the baseline.
    if lake.daily_revenue.exists():
        lake.daily_revenue.overwrite(aggregate_daily_totals(lake.fact_orders.read()))
    return row_count
