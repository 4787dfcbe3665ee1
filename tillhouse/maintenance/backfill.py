"""Backfill a date range of the fact table to pick up late-arriving orders."""

from datetime import date

from tillhouse.layers import gold
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import DatePartitionedTable


def backfill_facts(lake: Lake, start_date: date, end_date: date) -> None:
    """Rebuild the fact partitions in the inclusive date range from silver. No other date is read or modified."""
    fact_table = lake.fact_orders
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before its start on {start_date}"
        )
    fact_table.recover()
    if not isinstance(fact_table, DatePartitionedTable) or len(
        fact_table.dates()
    ) != len(lake.files.names(fact_table.path)):
        raise ValueError(
            "a backfill needs a fact table that is partitioned by date; build gold with facts_by_date"
        )
    lake.silver_orders.require()
    date_range = start_date.isoformat(), end_date.isoformat()
    silver_dates = lake.silver_orders.dates_from(*date_range)
    rebuilt_facts = gold.fact_orders(lake.silver_orders.read_dates(silver_dates))
    fact_table.replace_dates(
        rebuilt_facts, {*silver_dates, *fact_table.dates_from(*date_range)}
    )
