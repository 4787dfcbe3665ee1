"""Tests for the bronze, silver and gold layers and the pipeline runs that build them."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import EdgeCaseShop
from tests.support import (
    INGEST_TIME,
    assert_same_rows,
    list_data_files,
    final_plan,
    frame,
    loaded,
    local_path,
    order,
    rows,
    run_sql,
    stopping,
)
from tillhouse import schemas
from tillhouse.layers import gold, silver, warehouse
from tillhouse.layers.bronze import BronzeLoader, LoadCounts
from tillhouse.plans import runs
from tillhouse.sources.raw_zone import (
    ALL_SOURCES,
    ORDERS,
    RawFolder,
    RawTable,
    parse_records,
)
from tillhouse.specs import build_spec_sql
from tillhouse.steps import JobFailed
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import Table

NEXT_INGEST_TIME = datetime(2025, 1, 3, 1)

# Synthetic test data, including the malformed line.
RAW_FILES = {
    "raw/order_raw/2025-01-01/a b+c.jsonl": "\n".join(
        [json.dumps(order("a")), "{oops", json.dumps(order(None))]
    ),
    "raw/users/2025-01-01/users.json": '[{"user_id": 1, "email": "A@B.example"}]',
    "raw/products/north/2025-01-01T000000Z/products.json": '[{"vendor_product_id": "1", "price": 1}, {"price": "1.5"}]',
}


def write_raw_files(lake, files):
    for path, text in files.items():
        file = local_path(lake.path(path))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())


def read_star_tables(lake):
    return [
        rows(table.read())
        for table in (lake.fact_orders, lake.dim_users, lake.dim_products)
    ]


@pytest.mark.parametrize("source", ALL_SOURCES, ids=lambda source: source.name)
def test_raw_folder_and_raw_table_return_the_same_records(spark, lake, source):
    files = EdgeCaseShop(seed=2).landing_files()
    write_raw_files(lake, {path: text for path, _, text in files})
    folder_rows, table_rows = (
        rows(
            parse_records(reader.pieces(source), source).selectExpr(
                "file_path", "text", "to_json(record)"
            )
        )
        for reader in (
            RawFolder(lake),
            RawTable(frame(spark, schemas.LANDING_FILES, files)),
        )
    )
    assert folder_rows == table_rows != []


def test_load_scans_only_folders_with_new_files_including_late_arrivals(lake):
    write_raw_files(
        lake,
        {
            f"raw/order_raw/2025-01-0{day}/a.jsonl": json.dumps(order(str(day)))
            for day in (1, 2, 3)
        },
    )
    loader = BronzeLoader(lake, ORDERS)
    loader.load(RawFolder(lake), INGEST_TIME)
    write_raw_files(
        lake, {"raw/order_raw/2025-01-01/late.jsonl": json.dumps(order("late"))}
    )
    input_files = (
        RawFolder(lake).beyond(ORDERS, loader.ledger.read()).lines(ORDERS).inputFiles()
    )
    assert {file.split("/")[-2] for file in input_files} == {"2025-01-01"}
    assert loader.load(RawFolder(lake), NEXT_INGEST_TIME) == LoadCounts(1, 1, 0)


def test_loads_empty_files_hidden_files_and_paths_with_glob_characters(lake):
    line = json.dumps(order("a"))
    files = {
        "d/a.jsonl": line,
        "d/empty.jsonl": "",
        "d/_b.jsonl": line,
        "_e/.c.jsonl": line,
        "[f]/{g}.jsonl": line,
    }
    files = {f"raw/order_raw/{path}": text for path, text in files.items()}
    write_raw_files(lake, files | {"raw/stray.tmp": "x"})
    loader = BronzeLoader(lake, ORDERS)
    assert [loader.load(RawFolder(lake), INGEST_TIME) for _ in range(2)] == [
        LoadCounts(5, 4, 0),
        LoadCounts(0, 0, 0),
    ]
    assert rows(loader.table.read(), "source_file") == sorted(
        (path,) for path, text in files.items() if text
    )
    assert rows(RawFolder(lake).files(), "file_path", "text") == sorted(
        (files | {"raw/stray.tmp": "x"}).items()
    )


def test_bronze_loads_each_file_once_and_quarantines_malformed_records(lake):
    loader = BronzeLoader(lake, ORDERS)
    path = next(iter(RAW_FILES))
    assert loader.load(RawFolder(lake), INGEST_TIME) == LoadCounts(0, 0, 0)
    assert not loader.table.exists()

    write_raw_files(lake, RAW_FILES)
    assert loader.load(RawFolder(lake), INGEST_TIME) == LoadCounts(1, 2, 1)
    write_raw_files(lake, {"raw/order_raw/2025-01-02/b.jsonl": json.dumps(order("b"))})
    assert loader.load(RawFolder(lake), NEXT_INGEST_TIME) == LoadCounts(1, 1, 0)
    assert loader.load(RawFolder(lake), NEXT_INGEST_TIME) == LoadCounts(0, 0, 0)

    assert rows(lake.order_events.read(), "order_id", "ingest_time") == [
        (None, INGEST_TIME),
        ("a", INGEST_TIME),
        ("b", NEXT_INGEST_TIME),
    ]
    assert rows(loader.quarantine.read()) == [
        (INGEST_TIME, path, "order_events", "malformed_line", "{oops")
    ]


@pytest.mark.parametrize(
    ("method", "target"),
    [("move", "bronze/"), ("move", "quarantine/"), ("touch", "_FINISHED")],
)
def test_interrupted_bronze_load_resumes_without_data_loss_or_duplicates(
    lake, method, target
):
    write_raw_files(lake, RAW_FILES)
    loader = BronzeLoader(lake, ORDERS)
    with stopping(HadoopFileSystem, method, when=lambda *args: target in args[-1]):
        loader.load(RawFolder(lake), INGEST_TIME)
    loader.load(RawFolder(lake), NEXT_INGEST_TIME)
    assert rows(loader.table.read(), "order_id", "ingest_time") == [
        (None, INGEST_TIME),
        ("a", INGEST_TIME),
    ]
    assert loader.quarantine.read().count() == 1


def test_interrupted_load_stays_pending_when_its_files_are_not_listed(lake):
    write_raw_files(lake, RAW_FILES)
    loader = BronzeLoader(lake, ORDERS)
    with stopping(
        HadoopFileSystem, "move", when=lambda _, source, target: "bronze/" in target
    ):
        loader.load(RawFolder(lake), INGEST_TIME)
    with pytest.raises(FileNotFoundError, match="cannot see"):
        loader.load(RawFolder(lake, listing={}), NEXT_INGEST_TIME)
    assert loader.load(RawFolder(lake), NEXT_INGEST_TIME) == LoadCounts(0, 2, 1)


def test_silver_keeps_latest_version_and_rows_with_unparseable_values(spark, lake):
    events = [
        order("amended", price="99"),
        order("amended", "2025-01-02T02:00:00+07:00"),
        order("tied", user_id=9),
        order("tied", user_id=10),
        order("odd", "bad", price="x", quantity=2**31),
        order(None),
    ]
    silver.rebuild_orders(
        lake, frame(spark, schemas.BRONZE_ORDERS, map(loaded, events))
    )
    assert rows(
        gold.fact_orders(lake.silver_orders.read()),
        "order_id",
        "user_id",
        "date_key",
        "total_amount",
    ) == [
        ("amended", "1", date(2025, 1, 1), Decimal("37.50")),
        ("odd", "1", None, None),
        ("tied", "10", date(2025, 1, 1), Decimal("37.50")),
    ]
    assert rows(silver.read_rejection_reasons(lake, "orders")) == [("null_order_id",)]


def test_rejected_prices_are_quarantined_with_their_reason(spark, lake):
    rejected_by_reason = {
        "bad_price": ("2025-01-01", "v", "1", "1e30"),
        "bad_time": ("timestamp", "vendor", "vendor_product_id", "price"),
        "null_vendor": ("2025-01-01", None, "1", "5"),
        "null_vendor_product_id": ("2025-01-01", "v", None, "5"),
        "price_not_positive": ("2025-01-01", "v", "1", "0.004"),
    }
    assert (
        silver.rebuild_prices(
            lake, frame(spark, schemas.RAW_PRICE, rejected_by_reason.values())
        )
        == 0
    )
    assert rows(silver.read_rejection_reasons(lake, "prices")) == [
        (reason,) for reason in rejected_by_reason
    ]


def test_dim_date_matches_spec_and_handles_leap_day(spark, tmp_path):
    assert_same_rows(
        gold.dim_date(spark).collect(), run_sql(tmp_path, build_spec_sql("dim_date"))[1]
    )
    leap_day = date(2028, 2, 29)
    assert rows(gold.dim_date(spark, leap_day, leap_day)) == [
        (leap_day, 29, 2, 2028, 1, 3, "Tue", "Feb")
    ]


@pytest.mark.parametrize(
    "run",
    [runs.raw_to_bronze, runs.bronze_to_silver, runs.silver_to_gold, runs.nightly],
)
def test_missing_base_path_fails_fast(spark, tmp_path, run):
    with pytest.raises(FileNotFoundError):
        run(Lake(spark, str(tmp_path / "typo")))
    assert not (tmp_path / "typo").exists()


def test_table_failure_fails_run_without_blocking_other_tables(lake):
    write_raw_files(
        lake,
        {**RAW_FILES, "bronze/users/damaged.parquet": "made up: not a Parquet file"},
    )
    with pytest.raises(JobFailed) as exc_info:
        runs.nightly(lake, INGEST_TIME)
    assert [outcome.name for outcome in exc_info.value.outcomes if outcome.error] == [
        "silver/users"
    ]
    assert rows(lake.fact_orders.read(), "order_id") == [("a",)]
    assert not lake.dim_users.exists()

    # The partially written silver table must not be treated as an empty table.
    with pytest.raises(JobFailed, match="gold/dim_users"):
        runs.silver_to_gold(lake)


def test_nightly_run_resumed_after_each_layer_matches_uninterrupted_run(
    spark, lake, tmp_path
):
    baseline_lake = Lake(spark, str(tmp_path / "unbroken"))
    for target_lake in (lake, baseline_lake):
        write_raw_files(target_lake, RAW_FILES)
    runs.nightly(baseline_lake, INGEST_TIME)

    for layer in ("/silver/", "/gold/"):
        with stopping(
            Table, "overwrite", when=lambda table, _, layer=layer: layer in table.path
        ):
            runs.nightly(lake, INGEST_TIME)
    runs.nightly(lake, INGEST_TIME)
    assert read_star_tables(lake) == read_star_tables(baseline_lake)
    assert rows(lake.order_events.read()) == rows(baseline_lake.order_events.read())


def test_published_facts_are_partitioned_clustered_and_overwritten(spark, lake):
    events = [
        loaded(order(str(n), f"2025-01-0{n % 3 + 1}", product_id=n * 7 % 10))
        for n in range(60)
    ]
    lake.order_events.append_once(frame(spark, schemas.BRONZE_ORDERS, events), "first")
    runs.nightly(lake, INGEST_TIME)
    table_names = warehouse.publish(lake, "published_star")

    single_day_df = spark.sql(
        "SELECT * FROM published_star.fact_orders WHERE date_key = DATE '2025-01-02'"
    )
    assert "PartitionFilters: [isnotnull(date_key" in final_plan(single_day_df)
    assert all("date_key=2025-01-02" in file for file in single_day_df.inputFiles())
    for file in list_data_files(lake.path("warehouse/published_star/fact_orders")):
        product_ids = pq.ParquetFile(file).read()["product_id"].to_pylist()
        assert product_ids == sorted(product_ids)

    lake.fact_orders.overwrite(
        gold.fact_orders(lake.silver_orders.read_dates(["2025-01-01"]))
    )
    warehouse.publish(lake, "published_star")
    assert rows(warehouse.monthly_sales(spark, table_names)) == [
        (date(2025, 1, 1), 20, 0, 0, Decimal(750))
    ]
