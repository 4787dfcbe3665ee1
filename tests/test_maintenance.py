"""Tests that merges, backfills and compactions modify only the affected data and are idempotent."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    INGEST_TIME,
    list_data_files,
    frame,
    loaded,
    order,
    rows,
    stopping,
)
from tillhouse import schemas
from tillhouse.layers import gold, silver
from tillhouse.layers.bronze import LEDGER_SCHEMA, BronzeLoader
from tillhouse.maintenance.backfill import backfill_facts
from tillhouse.maintenance.compaction import CompactionResult, compact_bronze
from tillhouse.maintenance.order_merge import OrderMerge, merge_orders, restate_revenue
from tillhouse.maintenance.product_upsert import upsert_products
from tillhouse.plans.runs import nightly
from tillhouse.reports.revenue import aggregate_daily_totals
from tillhouse.sources.raw_zone import ORDERS
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lake import Lake

EXISTING_ORDERS = [
    order("moves", "2025-01-01"),
    order("stays", "2025-01-02"),
    order("dated later", None),
]
INCREMENTAL_ORDERS = [
    order("moves", "2025-01-03"),
    order("stays", "2025-01-01", price="99"),
    order("stays", "2025-01-02"),
    order("dated later", "2025-01-03"),
    order("new", "2025-01-04"),
]


def silver_of(spark, orders):
    return silver.silver_orders(frame(spark, schemas.RAW_ORDER, orders))


@pytest.fixture
def increment(spark, lake):
    lake.silver_orders.overwrite(silver_of(spark, EXISTING_ORDERS))
    return silver.order_versions(frame(spark, schemas.RAW_ORDER, INCREMENTAL_ORDERS))


def test_merge_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, lake, increment
):
    unaffected_files = list_data_files(
        f"{lake.silver_orders.path}/order_date=2025-01-02"
    )
    assert rows(merge_orders(lake, increment)) == [
        ("dated later", "updated"),
        ("moves", "updated"),
        ("new", "inserted"),
    ]
    assert rows(lake.silver_orders.read()) == rows(
        silver_of(spark, EXISTING_ORDERS + INCREMENTAL_ORDERS)
    )
    assert (
        list_data_files(f"{lake.silver_orders.path}/order_date=2025-01-02")
        == unaffected_files
    )

    merged_files = list_data_files(lake.silver_orders.path)
    assert merge_orders(lake, increment).isEmpty()
    assert list_data_files(lake.silver_orders.path) == merged_files


def test_merge_interrupted_between_partitions_has_no_duplicates_and_can_be_retried(
    spark, lake, increment
):
    with stopping(
        HadoopFileSystem,
        "move",
        when=lambda _, source, target: target.endswith("order_date=2025-01-04"),
    ):
        merge_orders(lake, increment)
    assert rows(lake.silver_orders.read()) == rows(
        silver_of(spark, EXISTING_ORDERS + INCREMENTAL_ORDERS)
    )
    merge_orders(lake, increment)
    assert rows(lake.silver_orders.read()) == rows(
        silver_of(spark, EXISTING_ORDERS + INCREMENTAL_ORDERS)
    )


def test_daily_revenue_is_not_double_counted_after_interruption_or_rerun(
    spark, lake, increment
):
    with stopping(OrderMerge, "apply"):
        restate_revenue(lake, increment)
    restate_revenue(lake, increment)
    assert restate_revenue(lake, increment).isEmpty()
    rebuilt_df = silver_of(spark, EXISTING_ORDERS + INCREMENTAL_ORDERS)
    assert rows(lake.silver_orders.read()) == rows(rebuilt_df)
    assert rows(lake.daily_revenue.read()) == rows(
        aggregate_daily_totals(gold.fact_orders(rebuilt_df))
    )


def test_nightly_rebuild_refreshes_daily_revenue(spark, lake, increment):
    restate_revenue(lake, increment)
    lake.order_events.append_once(
        frame(spark, schemas.BRONZE_ORDERS, [loaded(order("only"))]), "first"
    )
    nightly(lake)
    assert rows(lake.daily_revenue.read()) == [(date(2025, 1, 1), 1, Decimal("37.50"))]


def test_product_upsert_replaces_whole_rows_and_is_idempotent(spark, lake):
    existing_products = [
        ("1", "old", 5.0, "a.jpg", "Unknown", 4.0),
        ("2", "kept", 5.0, None, "Unknown", None),
    ]
    lake.dim_products.overwrite(frame(spark, schemas.DIM_PRODUCTS, existing_products))
    records = [
        {
            "run_at": datetime(2026, 1, 1),
            "vendor_product_id": "1",
            "title": "z, but earlier",
        },
        {"run_at": datetime(2026, 1, 2), "vendor_product_id": "1", "title": "new"},
        {"run_at": datetime(2026, 1, 2), "vendor_product_id": "3"},
    ]
    crawled_df = frame(
        spark, schemas.columns(schemas.RAW_PRODUCT, run_at=schemas.TIME), records
    )
    assert rows(upsert_products(lake, crawled_df)) == [
        ("1", "updated"),
        ("3", "inserted"),
    ]
    assert upsert_products(lake, crawled_df).isEmpty()
    assert rows(lake.dim_products.read(), "title", "price") == [
        (None, None),
        ("kept", 5.0),
        ("new", None),
    ]


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), facts_by_date=True)
    stale_orders = [
        order("moved in", "2025-01-01"),
        order("moved out", "2025-01-02"),
        order("undated", None),
    ]
    lake.fact_orders.overwrite(gold.fact_orders(silver_of(spark, stale_orders)))
    lake.silver_orders.overwrite(
        silver_of(
            spark, [order("moved in", "2025-01-03"), order("moved out", "2025-01-09")]
        )
    )
    out_of_range_files = list_data_files(f"{lake.fact_orders.path}/date_key=2025-01-01")

    for _ in range(2):
        backfill_facts(lake, date(2025, 1, 2), date(2025, 1, 3))
        assert rows(
            lake.fact_orders.read(), "order_id", "date_key", "total_amount"
        ) == [
            ("moved in", date(2025, 1, 1), Decimal("37.50")),
            ("moved in", date(2025, 1, 3), Decimal("37.50")),
            ("undated", None, Decimal("37.50")),
        ]
    assert (
        list_data_files(f"{lake.fact_orders.path}/date_key=2025-01-01")
        == out_of_range_files
    )


def test_lake_reads_facts_using_stored_partition_layout(spark, tmp_path):
    facts_df = gold.fact_orders(silver_of(spark, EXISTING_ORDERS))
    Lake(spark, str(tmp_path), facts_by_date=True).fact_orders.overwrite(facts_df)
    assert rows(Lake(spark, str(tmp_path)).fact_orders.read()) == rows(facts_df)


@pytest.mark.parametrize("facts_by_date", [False, True])
def test_backfill_rejects_unpartitioned_fact_table(spark, tmp_path, facts_by_date):
    Lake(spark, str(tmp_path)).fact_orders.overwrite(
        gold.fact_orders(silver_of(spark, EXISTING_ORDERS))
    )
    with pytest.raises(ValueError, match="partitioned by date"):
        backfill_facts(
            Lake(spark, str(tmp_path), facts_by_date),
            date(2025, 1, 1),
            date(2025, 1, 2),
        )


def test_compaction_keeps_first_load_per_source_file_and_writes_one_file(spark, lake):
    loader = BronzeLoader(lake, ORDERS)
    reload_time = datetime(2025, 1, 3)
    expected = [
        loaded(order("a")),
        loaded(order("a")),
        loaded(order(None)),
        loaded(order("a"), reload_time, "raw/b"),
    ]
    for batch_id, record in enumerate([*expected, loaded(order("a"), reload_time)]):
        loader.table.append_once(
            frame(spark, schemas.BRONZE_ORDERS, [record]), str(batch_id)
        )
    assert [compact_bronze(loader) for _ in range(2)] == [
        CompactionResult(kept=4, removed=1),
        CompactionResult(kept=4, removed=0),
    ]
    assert rows(loader.table.read()) == rows(
        frame(spark, schemas.BRONZE_ORDERS, expected)
    )
    assert len(list_data_files(loader.table.path)) == 1


def test_compaction_raises_on_unfinished_load(spark, lake):
    loader = BronzeLoader(lake, ORDERS)
    loader.ledger.append_once(
        frame(spark, LEDGER_SCHEMA, [("raw/a", INGEST_TIME, INGEST_TIME)]), "1"
    )
    with pytest.raises(RuntimeError, match="unfinished"):
        compact_bronze(loader)
