"""Tests for ingest job output to the raw zone, the Kafka topic and the shop tables."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    INGEST_TIME,
    assert_same_rows,
    list_data_files,
    frame,
    loaded,
    local_path,
    order,
    rows,
    run_sql,
    session_settings,
    stopping,
)
from tillhouse import schemas
from tillhouse.ingest import collectors, queries, shop
from tillhouse.ingest.order_replay import publish_orders
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.sources import raw_zone
from tillhouse.sources.database import ShopDatabase
from tillhouse.sources.topic import (
    SERVERS_SETTING,
    TOPIC_SETTING,
    Topic,
    to_order_messages,
    decode_orders,
    get_topic_name,
)
from tillhouse.steps import JobFailed
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.raw_files import publish_folders, json_array_writer

RUN = datetime(2026, 1, 15, 0, 7, 43, 5)
NEXT_RUN = datetime(2026, 1, 16)
CRAWLED_PRODUCTS = [
    {"product_id": product_id, "vendor": vendor, "price": 1.005}
    for product_id, vendor in [
        ("1", "north"),
        ("2", "north"),
        ("3", "south"),
        ("4", None),
    ]
]
EXISTING_SHOP_PRODUCTS = [
    {"product_id": 40, "vendor": "north", "vendor_product_id": "1"},
    {"product_id": 41, "vendor": "north", "vendor_product_id": "3"},
]


def load_to_bronze(lake, source):
    loader = BronzeLoader(lake, source)
    assert loader.load(raw_zone.RawFolder(lake), INGEST_TIME).quarantined == 0
    return loader.table.read()


def list_data_folders(lake, source):
    root = lake.path(source.folder)
    return sorted(
        {
            str(file.parent.relative_to(local_path(root)))
            for file in list_data_files(root)
        }
    )


def test_crawl_writes_snapshots_that_load_into_bronze(spark, lake, caplog):
    body = json.dumps(
        {"data": [{"id": 7, "name": "bền", "price": "1.5"}, {"name": "no id"}]}
    )
    runs = [("north", 200), ("south", 503), ("../../escape", 200)]
    responses = [
        (n, RUN, vendor, "pot", 1, status, body)
        for n, (vendor, status) in enumerate(runs)
    ]
    for _ in range(2):
        health_df = collectors.store_product_snapshots(
            lake, frame(spark, schemas.SEARCH_RESPONSES, responses)
        )

    assert rows(health_df, "vendor", "records", "status") == [
        ("../../escape", 2, "ok"),
        ("north", 2, "ok"),
        ("south", 0, "failed"),
    ]
    assert "product crawl of south" in caplog.text
    plain_folder, hashed_folder = list_data_folders(lake, raw_zone.PRODUCTS)
    assert plain_folder == "north/2026-01-15T000743Z"
    assert hashed_folder.startswith("~")
    bronze_df = load_to_bronze(lake, raw_zone.PRODUCTS).filter("vendor = 'north'")
    assert rows(bronze_df, "vendor_product_id", "title", "price") == [
        (None, "no id", None),
        ("7", "bền", 1.5),
    ]


def test_large_snapshot_is_split_into_json_array_files(spark, lake):
    records_df = spark.range(1000).selectExpr(
        "'v/s' AS folder", "id AS record_id", "to_json(struct(id)) AS json"
    )
    records_df = records_df.selectExpr("*", "1000 AS folder_size")
    publish_folders(
        lake,
        json_array_writer(records_df, per_file=100),
        "raw/products",
        "products",
        "json",
    )
    arrays = [
        json.loads(file.read_text())
        for file in list_data_files(lake.path("raw/products"))
    ]
    assert len(arrays) == 10
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(1000)
    )


def test_price_runs_append_csv_files_and_preserve_existing_files(spark, lake):
    def store_price(run_at, body):
        collectors.store_price_history(
            lake,
            frame(
                spark, schemas.PRICE_RESPONSES, [(1, run_at, "north", "7", 200, body)]
            ),
        )

    store_price(RUN, '{"price": 12.50}')
    (first_file,) = list_data_files(lake.path("raw"))
    store_price(NEXT_RUN, '{"price": " 1,5 \\"net\\""}')
    store_price(datetime(2026, 1, 17), '{"price": null}')

    assert (
        first_file.read_text()
        == f"{raw_zone.PRICE_HEADER}\n2026-01-15T00:07:43.000005+00:00,north,7,12.50\n"
    )
    assert list_data_folders(lake, raw_zone.PRICES) == [
        "north/2026-01-15T000743Z",
        "north/2026-01-16T000000Z",
    ]
    assert rows(load_to_bronze(lake, raw_zone.PRICES), "price") == [
        (' 1,5 "net"',),
        ("12.50",),
    ]


def test_edge_case_price_strings_round_trip(spark, lake):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        " ",
        "\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "#",
        "é😀",
        "null",
        "x" * 50_000,
    ]
    responses = [
        (n, RUN, "north", text, 200, json.dumps({"price": text}))
        for n, text in enumerate(texts)
    ]
    collectors.store_price_history(
        lake, frame(spark, schemas.PRICE_RESPONSES, responses)
    )
    actual = rows(
        raw_zone.read_published(lake, raw_zone.PRICES), "vendor_product_id", "price"
    )
    assert actual == [(text, text) for text in sorted(texts)]


def test_user_export_is_published_exactly_once_after_interruption(spark, lake):
    shop.export_users(lake, frame(spark, schemas.SHOP_USERS, []), INGEST_TIME)
    assert not lake.files.exists(lake.path("raw"))

    users_df = frame(
        spark, schemas.SHOP_USERS, [(2**40, " Ánh ", None, datetime(2024, 3, 1, 10))]
    )
    with stopping(HadoopFileSystem, "move"):
        shop.export_users(lake, users_df, RUN)
    for run_time in (RUN, RUN, NEXT_RUN):
        shop.export_users(lake, users_df, run_time)

    first_file, _ = list_data_files(lake.path("raw/users"))
    assert first_file.match("2026-01-15/users_master_2026-01-15T000743Z-*.json")
    expected = {
        "user_id": str(2**40),
        "name": " Ánh ",
        "created_at": "2024-03-01T10:00:00.000000",
    }
    assert json.loads(first_file.read_text(encoding="utf-8")) == [
        dict.fromkeys(schemas.RAW_USER.names) | expected
    ]
    assert load_to_bronze(lake, raw_zone.USERS).count() == 2


def test_published_orders_decode_to_the_same_values(spark, lake):
    orders = [
        order(' "a"\r\n é\\', price=" 1.50 ", user_id=-(2**63)),
        dict.fromkeys(schemas.RAW_ORDER.names),
    ] * 2
    published_df = publish_orders(
        lake, frame(spark, schemas.BRONZE_ORDERS, map(loaded, orders)), topic=None
    )
    decoded = decode_orders(published_df).collect()
    assert_same_rows(
        [row[3:] for row in decoded], [tuple(record.values()) for record in orders]
    )
    assert all(
        row.topic == "order_raw" and json.loads(row.payload) in orders
        for row in decoded
    )


def test_publishing_preserves_all_orders(spark, data_dir):
    published_df = queries.publish_order_messages(spark, data_dir).select(
        schemas.RAW_ORDER.names
    )
    assert_same_rows(
        published_df.collect(),
        run_sql(
            data_dir, f"SELECT {', '.join(published_df.columns)} FROM order_events"
        )[1],
    )


def test_configured_topic_messages_round_trip_as_utf8(spark, lake):
    assert Topic.configured(spark) is None
    # The broker address is fake; the write is mocked, so no connection is opened.
    with session_settings(spark, {SERVERS_SETTING: "broker.example:9092"}):
        topic = Topic.configured(spark)
    assert (
        topic.subscription().items()
        >= {"subscribe": "order_raw", "startingOffsets": "earliest"}.items()
    )

    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_orders(lake, frame(spark, schemas.RAW_ORDER, [order("é")]), topic)
    produced_df = mock_save.call_args.args[0]._df
    consumed_df = to_order_messages(
        produced_df.selectExpr(
            "value", "5L AS offset", "2 AS partition", "now() AS timestamp"
        )
    )
    assert consumed_df.dtypes == frame(spark, schemas.ORDER_MESSAGES, []).dtypes
    assert rows(decode_orders(consumed_df), "order_id") == [("é",)]


def test_duplicate_primary_key_fails_job_without_blocking_other_tables(spark, lake):
    tables = {
        "shop_users": frame(
            spark,
            schemas.SHOP_USERS,
            [{"user_id": 1}, {"user_id": 1}, {"user_id": None}],
        ),
        "shop_products": frame(spark, schemas.SHOP_PRODUCTS, EXISTING_SHOP_PRODUCTS),
    }
    with pytest.raises(
        JobFailed, match="2 rows of shop_users have a null or repeated user_id"
    ):
        shop.copy_to_bronze(lake, tables, INGEST_TIME)
    assert (
        rows(lake.shop_products.read(), "ingest_time", "data_source")
        == [(INGEST_TIME, "shop_products")] * 2
    )


def test_inserting_missing_products_is_atomic_and_idempotent(spark, lake):
    target = lake.table("shop", schemas.SHOP_PRODUCTS)
    crawled_df = frame(spark, schemas.SILVER_PRODUCTS, CRAWLED_PRODUCTS)
    target.append_once(
        frame(spark, schemas.SHOP_PRODUCTS, EXISTING_SHOP_PRODUCTS), "first"
    )
    with stopping(HadoopFileSystem, "move"):
        shop.insert_products(target, crawled_df, RUN)
    assert target.read().count() == 2
    assert rows(
        shop.insert_products(target, crawled_df, RUN), "product_id", "vendor_product_id"
    ) == [(42, "2"), (43, "3")]
    assert shop.insert_products(target, crawled_df, RUN).isEmpty()
    assert target.read().count() == 4


def test_database_insert_uses_staging_table(spark):
    # The URL and credentials are fake; the three methods that would open a connection are mocked.
    settings = {
        "spark.tillhouse.shop.url": "jdbc:postgresql://db.example/shop",
        "spark.tillhouse.shop.password": "fake",
    }
    with session_settings(spark, settings):
        database = ShopDatabase.configured(spark)
    assert "fake" not in repr(database)

    query_results = [
        frame(spark, "lowest long, highest long", [(40, 41)]),
        frame(spark, schemas.SHOP_PRODUCTS, EXISTING_SHOP_PRODUCTS),
    ]
    with (
        patch.object(ShopDatabase, "_load", side_effect=query_results) as mock_load,
        patch.object(ShopDatabase, "_append") as mock_append,
        patch.object(ShopDatabase, "_execute") as mock_execute,
    ):
        shop.insert_products(
            database, frame(spark, schemas.SILVER_PRODUCTS, CRAWLED_PRODUCTS), RUN
        )

    partition_options = {
        "partitionColumn": "product_id",
        "lowerBound": 40,
        "upperBound": 41,
    }
    assert mock_load.call_args.kwargs.items() >= partition_options.items()
    staged_df, staging_table = mock_append.call_args.args
    assert rows(staged_df, "product_id") == [(42,), (43,)]
    create_sql, insert_sql, drop_sql, setval_sql = (
        call.args[0] for call in mock_execute.call_args_list
    )
    assert create_sql.startswith(f"CREATE TABLE {staging_table} ")
    assert insert_sql.startswith("INSERT INTO products ")
    assert insert_sql.endswith(f"FROM {staging_table}")
    assert drop_sql == f"DROP TABLE {staging_table}"
    assert "setval" in setval_sql


@pytest.mark.parametrize(("drain", "least_batch"), [(False, "20"), (True, "1")])
def test_stream_uses_topic_and_options_from_session_config(spark, drain, least_batch):
    # The broker, consumer group and record are fake; the read is mocked, so no connection is opened.
    settings = {
        SERVERS_SETTING: "broker.example:9092",
        TOPIC_SETTING: "returns",
        "spark.tillhouse.kafka.option.kafka.group.id": "lake",
        "spark.tillhouse.kafka.option.maxOffsetsPerTrigger": "1000",
    }
    records_df = spark.sql(
        "SELECT binary('{}') AS value, 5L AS offset, 2 AS partition, now() AS timestamp"
    )
    with (
        session_settings(spark, settings),
        patch.object(DataStreamReader, "load", return_value=records_df) as mock_load,
    ):
        messages_df = Topic.configured(spark).stream(spark, drain)
    assert rows(messages_df, "msg_offset", "partition_id", "payload") == [(5, 2, "{}")]
    expected = {
        "format": "kafka",
        "subscribe": "returns",
        "kafka.group.id": "lake",
        "minPartitions": "8",
    }
    expected |= {"minOffsetsPerTrigger": least_batch, "maxOffsetsPerTrigger": "1000"}
    assert mock_load.call_args.kwargs.items() >= expected.items()


def test_topic_name_rejects_path_traversal(spark):
    with (
        session_settings(spark, {TOPIC_SETTING: "../gold"}),
        pytest.raises(ValueError, match="one topic"),
    ):
        get_topic_name(spark)


def test_database_read_uses_jdbc_driver_and_properties_from_session_config(spark):
    # The URL and driver class are fake; the read is mocked, so no connection is opened.
    properties = {
        "url": "jdbc:example://db.example/shop",
        "driver": "example.Connector",
        "ssl": "true",
    }
    settings = {
        f"spark.tillhouse.shop.{name}": value for name, value in properties.items()
    }
    query_results = [
        frame(spark, "lowest long, highest long", [(1, 9)]),
        frame(spark, schemas.SHOP_USERS, []),
    ]
    with (
        session_settings(spark, settings),
        patch.object(DataFrameReader, "load", side_effect=query_results) as mock_load,
    ):
        ShopDatabase.configured(spark).read("users", schemas.SHOP_USERS)
    assert [
        call.kwargs.items() >= properties.items() for call in mock_load.call_args_list
    ] == [True, True]
