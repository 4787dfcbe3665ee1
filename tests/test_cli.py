"""End-to-end CLI tests, from collector output to reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import make_message, order, rows, write_tables
from tillhouse import catalogue
from tillhouse.cli import main
from tillhouse.sources.inputs import INPUT_TABLES

RUN_TIME = datetime(2025, 1, 1)


def test_daily_pipeline_end_to_end(spark, lake, tmp_path, capsys):
    exports_dir = write_tables(
        tmp_path / "exports",
        order_messages=[make_message(0, order("a"))],
        search_responses=[
            (
                1,
                RUN_TIME,
                "north",
                "pot",
                1,
                200,
                '{"data": [{"id": 1, "name": "pot"}]}',
            )
        ],
        price_responses=[(1, RUN_TIME, "north", "1", 200, '{"price": 10}')],
        shop_users=[{"user_id": 1}],
    )
    updates_dir = write_tables(
        tmp_path / "amendments",
        order_messages=[make_message(1, order("a", "2025-01-02", quantity=1))],
    )

    def run_cli(*command, data_dir=exports_dir):
        assert main([*command, "--lake", lake.base, "--data-dir", data_dir]) == 0

    for command in (
        ["stream", "land_orders"],
        ["store-crawls"],
        ["store-prices"],
        ["export-users"],
    ):
        run_cli(*command)
    run_cli("nightly", "--facts-by-date")
    assert "|2025-01-01|  37.50|           1|" in capsys.readouterr().out

    run_cli("merge-orders", data_dir=updates_dir)
    run_cli("backfill", "2025-01-01", "2025-01-02")
    for report in (
        "daily_coverage",
        "order_price_as_of",
        "load_volume_alerts",
        "raw_file_audit",
    ):
        run_cli("report", report, "--output", str(tmp_path / report))
    coverage_df, prices_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("daily_coverage", "order_price_as_of")
    )
    assert rows(coverage_df) == [(date(2025, 1, 2), 1, Decimal("12.50"), 1, 1, True)]
    assert rows(prices_df, "price_gap") == [(Decimal("2.50"),)]

    for command in (
        "copy-shop",
        "build-history",
        "sketch-buyers",
        "replay-orders",
        "upsert-products",
    ):
        run_cli(command)
    run_cli("load-keyed-star")
    run_cli("compact", "users")
    for table in (
        lake.shop_users,
        lake.dim_users_history,
        lake.dim_products_history,
        lake.buyer_sketches,
    ):
        assert table.read().count() == 1
    run_cli("list-expired", "--run-time", "2100-01-01")
    assert f"{lake.workspace('bronze/users')}/replaced/" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["bronze-to-silver", "store-crawls", "insert-products", "check-gold"]
)
def test_command_fails_when_input_is_missing(lake, command):
    assert main([command, "--lake", lake.base]) == 1


def test_store_crawls_fails_on_empty_results(lake, tmp_path):
    exports_dir = write_tables(
        tmp_path / "exports",
        search_responses=[(1, RUN_TIME, "north", "pot", 1, 200, '{"data": []}')],
    )
    assert main(["store-crawls", "--lake", lake.base, "--data-dir", exports_dir]) == 1


def test_registered_reports_and_streams_require_only_known_inputs(lake):
    known_inputs = {*INPUT_TABLES, *vars(lake), "as_of", "lake", "raw", "streams"}
    for function in (*catalogue.REPORTS.values(), *catalogue.STREAMS.values()):
        assert (
            set(catalogue.required_inputs(function)) <= known_inputs
        ), function.__name__
