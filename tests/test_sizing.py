"""Test that the partition count scales with input size, keeping the number of rows per task small."""

from datetime import datetime
from decimal import Decimal

from tests.support import order, rows, session_settings, write_tables
from tillhouse import schemas, sizing
from tillhouse.layers import silver
from tillhouse.layers.views import Views


def rows_per_task(df) -> list[int]:
    return df.rdd.glom().map(len).collect()


def test_highly_compressible_prices_are_not_coalesced_into_one_partition(
    spark, tmp_path, monkeypatch
):
    history = [("2025-01-01", "shop", str(n // 2), str(1 + n % 2)) for n in range(8000)]
    input_dir = write_tables(tmp_path, price_history=history)
    assert max(rows_per_task(Views(spark, input_dir).silver_prices)) < 1000

    monkeypatch.setattr(
        silver,
        "PRICE_TASK_BYTES",
        (tmp_path / "price_history.parquet").stat().st_size // 24,
    )
    prices_df = Views(spark, input_dir).silver_prices
    assert max(rows_per_task(prices_df)) < 300
    assert rows(prices_df, "vendor_product_id", "price") == sorted(
        (str(n), Decimal(2)) for n in range(4000)
    )


def test_prices_use_session_partition_count_when_input_size_is_unknown(spark):
    history_df = spark.sparkContext.parallelize(
        [("2025-01-01", "shop", "1", "2")], 1
    ).toDF(schemas.RAW_PRICE)
    prices_df = silver.silver_prices(history_df)
    assert prices_df.rdd.getNumPartitions() == 8
    assert rows(prices_df) == [("shop", "1", datetime(2025, 1, 1), Decimal(2))]


def test_large_input_uses_more_shuffle_partitions_than_session_default(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path, order_events=[order(str(n)) for n in range(4000)]
    )
    monkeypatch.setattr(
        sizing,
        "SHUFFLE_TASK_BYTES",
        (tmp_path / "order_events.parquet").stat().st_size // 24,
    )
    settings = {
        sizing.INITIAL_PARTITIONS: "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session_settings(spark, settings):
        partition_sizes = rows_per_task(Views(spark, input_dir).silver_orders)
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 300
