"""Test that streaming results match batch results for any arrival order and batch size, across restarts and replays.

All messages, including the malformed ones, are synthetic.
"""

import json
import re
import signal
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    INGEST_TIME,
    arrow_table,
    assert_same_rows,
    list_data_files,
    local_path,
    make_message,
    order,
    rows,
    run_sql,
    session_settings,
    stopping,
)
from tillhouse import catalogue
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.layers.views import Views
from tillhouse.sources.inputs import INPUT_TABLES, stream_input
from tillhouse.sources.raw_zone import ORDERS, RawFolder
from tillhouse.sources.topic import TOPIC_SETTING
from tillhouse.specs import build_spec_sql, with_dependencies
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import DatePartitionedTable
from tillhouse.streaming import (
    cart_matches,
    dashboards,
    landing,
    orders,
    price_alerts,
    sessions,
)
from tillhouse.streaming.streams import Streams, run_until_signalled, await_queries

# Maps each spec name to the streaming job that must match it and the job's output table.
JOBS = {
    "stream_orders_to_gold": (orders.upsert_order_facts, orders.live_facts_table),
    "stream_live_orders": (orders.feed_live_orders, orders.live_feed_table),
    "stream_hourly_vendor_revenue": (
        dashboards.track_hourly_revenue,
        dashboards.hourly_revenue_table,
    ),
    "stream_trending_products": (
        dashboards.track_trending_products,
        dashboards.trending_table,
    ),
    "stream_user_sessions": (sessions.track_sessions, sessions.sessions_table),
    "stream_cart_order_join": (cart_matches.match_carts, cart_matches.matches_table),
    "stream_price_drop_alerts": (
        price_alerts.alert_on_price_drops,
        price_alerts.alerts_table,
    ),
}


class MicroBatchRunner:
    """Runs a job one micro-batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(self, lake, job):
        self.lake = lake
        self.job = job
        self.streams = Streams(lake)
        self.inbox = local_path(lake.path("inbox"))

    def arrive(self, **tables):
        for name, records in tables.items():
            folder = self.inbox / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(INPUT_TABLES[name], records),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )

    def deliver(self, **tables):
        self.arrive(**tables)
        queries = catalogue.call_with_inputs(self.job, self._input)
        await_queries(queries)
        return queries

    def lose_last_commit(self):
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        for commits_dir in local_path(self.lake.path("checkpoints")).glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def _input(self, name):
        static_inputs = {
            "streams": self.streams,
            "silver_products": self.lake.silver_products,
        }
        return static_inputs.get(name) or stream_input(
            self.lake.spark, str(self.inbox), name, files_per_batch=1
        )


@pytest.fixture(scope="module")
def after_rough_delivery(spark, odd_tables, odd_dir):
    """Provide each job's lake after processing shuffled input in three uneven batches, replaying the first two."""

    def run_job(job):
        runner = MicroBatchRunner(Lake.temporary(spark), job)
        input_names = catalogue.required_inputs(job)
        if "silver_products" in input_names:
            runner.lake.silver_products.overwrite(Views(spark, odd_dir).silver_products)
        for batch_slice in (slice(0, 200), slice(200, -15), slice(-15, None)):
            runner.lose_last_commit()
            runner.deliver(
                **{
                    name: odd_tables[name][batch_slice]
                    for name in input_names
                    if name in odd_tables
                }
            )
        return runner.lake

    with ThreadPoolExecutor(5) as pool:
        futures = {job: pool.submit(run_job, job) for job in catalogue.STREAMS.values()}
    return lambda job: futures[job].result()


@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_result(after_rough_delivery, odd_dir, name):
    job, get_table = JOBS[name]
    columns, expected = run_sql(odd_dir, build_spec_sql(name))
    assert expected
    assert_same_rows(
        get_table(after_rough_delivery(job)).read().select(columns).collect(), expected
    )


def test_deduplication_keeps_one_version_per_order(after_rough_delivery, odd_dir):
    deduplicated = rows(
        orders.get_first_seen_table(
            after_rough_delivery(orders.deduplicate_orders)
        ).read()
    )
    statement = """-- uses: message_versions
        SELECT order_id, user_id::VARCHAR, product_id::VARCHAR, price, quantity, order_time FROM message_versions"""
    _, versions = run_sql(odd_dir, with_dependencies(statement))
    assert [row[0] for row in deduplicated] == sorted(
        {version[0] for version in versions}
    )
    assert set(deduplicated) <= set(versions)


def test_messages_are_either_loaded_to_bronze_or_quarantined(
    after_rough_delivery, odd_tables, odd_dir
):
    lake = after_rough_delivery(landing.land_orders)
    _, expected = run_sql(odd_dir, build_spec_sql("land_order_stream"))
    assert (
        BronzeLoader(lake, ORDERS).load(RawFolder(lake), INGEST_TIME).quarantined == 0
    )
    landed = lake.order_events.read().selectExpr(
        "date(split(source_file, '/')[2])", *ORDERS.schema.names
    )
    assert_same_rows(landed.collect(), expected)
    assert orders.get_quarantine_table(lake, landing.JOB_NAME).read().count() == len(
        odd_tables["order_messages"]
    ) - len(expected)


def test_invalid_and_late_messages_are_quarantined_with_reason(lake):
    received_at = datetime(2025, 1, 2, 10)
    payloads = [
        "{oops",
        order(None),
        order("a", "bad"),
        order("b", "2025-01-02T10:00:01"),
        order("c", "2025-01-01T09:59:59"),
    ]
    payloads += [
        order("a day old", "2025-01-01T10:00:00"),
        order("just now", "2025-01-02T10:00:00"),
    ]
    messages = [
        make_message(offset, payload, received_at)
        for offset, payload in enumerate(payloads)
    ]
    MicroBatchRunner(lake, orders.feed_live_orders).deliver(order_messages=messages)
    reasons = ["undecodable", "null_order_id", "bad_time", "future_dated", "late"]
    assert rows(
        orders.get_quarantine_table(lake, "live_orders").read(), "msg_offset", "reason"
    ) == list(enumerate(reasons))
    assert rows(orders.live_feed_table(lake).read(), "order_id") == [
        ("a day old",),
        ("just now",),
    ]


def test_landing_preserves_unknown_fields_and_resumes_mid_batch(lake):
    runner = MicroBatchRunner(lake, landing.land_orders)
    runner.deliver(order_messages=[make_message(0, "{oops")])
    assert not lake.files.exists(lake.path("raw"))

    payload = order("a", gift={"note": "two\nlines"})
    batch = [
        make_message(day, json.dumps(payload, indent=2), datetime(2025, 1, day))
        for day in (1, 2)
    ]
    with stopping(
        HadoopFileSystem, "move", when=lambda _, source, target: "2025-01-02" in target
    ):
        runner.deliver(order_messages=batch)
    runner.deliver()
    files = list_data_files(lake.path("raw"))
    assert [file.parent.name for file in files] == ["2025-01-01", "2025-01-02"]
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [payload] * 2


def test_landing_flushes_final_partial_batch_on_sigterm(spark, lake):
    runner = MicroBatchRunner(lake, landing.land_orders)
    runner.arrive(order_messages=[make_message(0, order("first"))])

    def start_queries(streams):
        queries = landing.land_orders(
            streams, stream_input(spark, str(runner.inbox), "order_messages")
        )
        if streams.every:
            while not queries[0].lastProgress:
                queries[0].awaitTermination(0.2)
            runner.arrive(order_messages=[make_message(1, order("last"))])
            signal.raise_signal(signal.SIGTERM)
        return queries

    run_until_signalled(Streams(lake, every="1 day"), start_queries)
    assert [
        json.loads(file.read_text())["order_id"]
        for file in list_data_files(lake.path("raw"))
    ] == ["first", "last"]


def test_late_order_merges_two_stored_sessions(lake):
    runner = MicroBatchRunner(lake, sessions.track_sessions)
    received_at = datetime(2025, 1, 2, 1)
    order_times = [
        "2025-01-01T23:10:00",
        "2025-01-01T23:30:00",
        "2025-01-02T00:30:00",
        "2025-01-02T00:00:00",
    ]
    messages = [
        make_message(n, order(str(n), time), received_at)
        for n, time in enumerate(order_times)
    ]
    runner.deliver(order_messages=messages[:3])
    assert rows(sessions.sessions_table(lake).read(), "orders") == [(1,), (2,)]
    runner.deliver(order_messages=messages[3:])
    merged = (datetime(2025, 1, 1, 23, 10), datetime(2025, 1, 2, 0, 30), 4)
    assert rows(
        sessions.sessions_table(lake).read(), "session_start", "session_end", "orders"
    ) == [merged]


def test_late_observation_retracts_alert_across_months(lake):
    runner = MicroBatchRunner(lake, price_alerts.alert_on_price_drops)
    runner.deliver(price_history=[("2024-01-05", "v", "1", "100")])
    runner.deliver(price_history=[("2025-06-05", "v", "1", "90")])
    assert rows(
        price_alerts.alerts_table(lake).read(), "previous_price", "drop_ratio"
    ) == [(Decimal(100), 0.1)]
    runner.deliver(price_history=[("2024-08-05", "v", "1", "95")])
    assert price_alerts.alerts_table(lake).read().isEmpty()


def test_on_time_message_is_processed_regardless_of_consumer_lag(lake):
    runner = MicroBatchRunner(lake, orders.feed_live_orders)
    for year in (2030, 2031, 2020, 2020):
        runner.deliver(
            order_messages=[
                make_message(
                    year, order(str(year), f"{year}-01-01"), datetime(year, 1, 1)
                )
            ]
        )
    assert rows(orders.live_feed_table(lake).read(), "order_id") == [
        ("2020",),
        ("2030",),
        ("2031",),
    ]


def test_multi_day_session_is_fully_recomputed(lake):
    order_times = [
        datetime(2025, 1, 1) + n * sessions.SESSION_GAP for n in range(48 * 9)
    ]
    messages = [
        make_message(n, order(str(n), time.isoformat()), time)
        for n, time in enumerate(order_times)
    ]
    runner = MicroBatchRunner(lake, sessions.track_sessions)
    runner.deliver(order_messages=messages[:300] + messages[301:])
    runner.deliver(order_messages=[messages[300]])
    stored_sessions = rows(
        sessions.sessions_table(lake).read(), "session_start", "session_end", "orders"
    )
    assert stored_sessions == [(order_times[0], order_times[-1], len(order_times))]


def test_landing_writes_each_topic_to_its_own_folder(spark, lake):
    with session_settings(spark, {TOPIC_SETTING: "returns"}):
        MicroBatchRunner(lake, landing.land_orders).deliver(
            order_messages=[make_message(0, order("a"))]
        )
    assert [file.parts[-3:-1] for file in list_data_files(lake.path("raw"))] == [
        ("returns", "2025-01-01")
    ]


def make_order_message(user_id: int, month: int, hour: int = 12) -> dict:
    order_time = datetime(2025, month, 15, hour)
    return make_message(
        user_id,
        order(f"{user_id} {order_time}", order_time.isoformat(), user_id=user_id),
        order_time,
    )


# For each job: the months it may scan and the number of existing files it may replace for one new row in March.
@pytest.mark.parametrize(
    ("job", "months", "replaced"),
    [
        (orders.upsert_order_facts, {3}, 0),
        (sessions.track_sessions, {3}, 0),
        (cart_matches.match_carts, {3}, 1),
        (price_alerts.alert_on_price_drops, {2, 3, 4}, 1),
    ],
)
def test_new_row_reads_and_writes_only_affected_partitions(
    spark, lake, job, months, replaced
):
    history = [(key, month) for key in range(24) for month in range(1, 7)]
    initial_batch = {
        "order_messages": [make_order_message(key, month) for key, month in history],
        "shop_carts": [
            (n, key, 1, 1, datetime(2025, month, 15, 8))
            for n, (key, month) in enumerate(history)
        ],
        "price_history": [
            (f"2025-0{month}-15", "v", str(key), str(2 ** (9 - month)))
            for key, month in history
        ],
    }
    new_batch = {
        "order_messages": [make_order_message(5, 3, hour=9)],
        "price_history": [("2025-03-10", "v", "5", "100")],
    }
    runner = MicroBatchRunner(Lake(spark, lake.base, buckets=4), job)
    input_names = catalogue.required_inputs(job)

    def list_table_files() -> set:
        return {
            file
            for folder in ("live", "gold")
            for file in list_data_files(lake.path(folder))
        }

    runner.deliver(
        **{
            name: records
            for name, records in initial_batch.items()
            if name in input_names
        }
    )
    files_before = list_table_files()
    with patch.object(
        DatePartitionedTable,
        "_scan",
        autospec=True,
        side_effect=DatePartitionedTable._scan,
    ) as scan_spy:
        runner.deliver(
            **{
                name: records
                for name, records in new_batch.items()
                if name in input_names
            }
        )

    scanned_paths = [path for call in scan_spy.call_args_list for path in call.args[1:]]
    accessed_paths = " ".join(
        [*scanned_paths, *map(str, files_before ^ list_table_files())]
    )
    assert len({file.parent.name for file in files_before}) == 4
    assert len(set(re.findall(r"bucket=\d", accessed_paths))) == 1
    assert {
        int(month) for month in re.findall(r"(?<!year)=2025-(\d\d)", accessed_paths)
    } == months
    assert len(files_before - list_table_files()) == replaced
    assert len(list_table_files() - files_before) in (1, 2)
