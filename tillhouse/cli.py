"""Run lakehouse jobs from a shell or a scheduler. A failed job exits with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillhouse import catalogue
from tillhouse.functions.times import to_utc
from tillhouse.ingest import collectors, shop
from tillhouse.ingest.order_replay import publish_orders
from tillhouse.layers import history, warehouse
from tillhouse.layers.bronze import BronzeLoader
from tillhouse.layers.keyed_star import SurrogateKeyStar
from tillhouse.layers.silver import order_versions
from tillhouse.maintenance import backfill, compaction, order_merge, product_upsert
from tillhouse.plans import runs
from tillhouse.reports.estimates import store_buyer_sketches
from tillhouse.session import get_spark
from tillhouse.sources.database import SETTING_PREFIX, ShopDatabase
from tillhouse.sources.inputs import read_input, stream_input
from tillhouse.sources.raw_zone import ALL_SOURCES, RawFolder
from tillhouse.sources.topic import Topic, decode_orders
from tillhouse.steps import JobFailed
from tillhouse.storage.lake import Lake
from tillhouse.streaming.streams import Streams, run_until_signalled

log = logging.getLogger(__name__)

SOURCES = {source.name: source for source in ALL_SOURCES}


class Commands:
    """CLI subcommands, one per public method. Each method's docstring is used as its help text."""

    def __init__(self, lake: Lake, args: Namespace):
        self.lake = lake
        self.args = args

    def raw_to_bronze(self) -> None:
        """Incrementally load new raw files into bronze."""
        runs.raw_to_bronze(self.lake, self.args.run_time, feeds=runs.ALL_FEEDS)

    def bronze_to_silver(self) -> None:
        """Rebuild the silver tables from bronze."""
        runs.bronze_to_silver(self.lake, runs.ALL_FEEDS)

    def silver_to_gold(self) -> None:
        """Rebuild the star schema from silver."""
        runs.silver_to_gold(self.lake, self.args.calendar)

    def check_gold(self) -> None:
        """Show sample fact rows, the order count and revenue for the first few days."""
        runs.check_gold(self.lake).show()

    def nightly(self) -> None:
        """Process new raw files through bronze, silver and gold, then check the result."""
        runs.nightly(
            self.lake,
            self.args.run_time,
            feeds=runs.ALL_FEEDS,
            calendar=self.args.calendar,
        )
        self.check_gold()

    def build_history(self) -> None:
        """Rebuild the slowly changing user and product dimensions from bronze."""
        lake = self.lake
        lake.dim_users_history.overwrite(
            history.dim_users_history(lake.user_snapshots.read())
        )
        lake.dim_products_history.overwrite(
            history.dim_products_history(lake.product_crawls.read())
        )

    def load_keyed_star(self) -> None:
        """Update the surrogate-key star schema from gold."""
        lake = self.lake
        SurrogateKeyStar(lake).load(
            lake.dim_users.read(), lake.dim_products.read(), lake.fact_orders.read()
        )

    def sketch_buyers(self) -> None:
        """Rebuild the daily sketches used to estimate active buyers."""
        store_buyer_sketches(
            self.lake, self.lake.fact_orders.read(), self.lake.dim_date.read()
        )

    def publish_warehouse(self) -> None:
        """Publish the star schema as catalog tables for SQL queries."""
        warehouse.publish(self.lake, self.args.database)

    def store_crawls(self) -> None:
        """Write exported search responses as raw product snapshots, then fail if any run produced no records."""
        collectors.require_records(
            collectors.store_product_snapshots(
                self.lake, self._exported("search_responses")
            )
        )

    def store_prices(self) -> None:
        """Write exported price responses to the raw zone as price history files."""
        collectors.store_price_history(self.lake, self._exported("price_responses"))

    def copy_shop(self) -> None:
        """Copy the shop's users, products and carts to bronze."""
        shop.copy_to_bronze(self.lake, self._shop_tables(), self.args.run_time)

    def export_users(self) -> None:
        """Add a snapshot of the shop's users to the raw zone."""
        shop.export_users(
            self.lake, self._shop_tables()["shop_users"], self.args.run_time
        )

    def insert_products(self) -> None:
        """Insert crawled products that are missing from the shop database."""
        database = ShopDatabase.configured(self.lake.spark)
        if database is None:
            raise ValueError(
                f"name the shop database with --conf {SETTING_PREFIX}.url=..."
            )
        shop.insert_products(
            database, self.lake.silver_products.read(), self.args.run_time
        )

    def replay_orders(self) -> None:
        """Publish all bronze orders to the order topic, or to the lake's outbox if no topic is configured."""
        publish_orders(
            self.lake, self.lake.order_events.read(), Topic.configured(self.lake.spark)
        )

    def merge_orders(self) -> None:
        """Upsert the exported order messages into silver, and show the days whose revenue changed."""
        versions = order_versions(decode_orders(self._exported("order_messages")))
        order_merge.restate_revenue(self.lake, versions).orderBy("date_key").show()

    def upsert_products(self) -> None:
        """Refresh the product dimension from the exported search responses."""
        product_upsert.upsert_products(
            self.lake,
            collectors.extract_crawled_products(self._exported("search_responses")),
        )

    def backfill(self) -> None:
        """Backfill the fact table from silver for a date range."""
        backfill.backfill_facts(self.lake, self.args.first, self.args.last)

    def compact(self) -> None:
        """Compact a bronze table into fewer files and remove duplicate loads."""
        compaction.compact_bronze(BronzeLoader(self.lake, SOURCES[self.args.source]))

    def list_expired(self) -> None:
        """Print the folders of superseded data that are past their retention period and can be deleted."""
        for folder in self.lake.expired_versions(self.args.run_time):
            print(folder)

    def report(self) -> None:
        """Run a report, audit or model on the stored tables, and show or save the result."""
        result = catalogue.call_with_inputs(
            catalogue.REPORTS[self.args.name], self._batch_input
        )
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    def stream(self) -> None:
        """Run a streaming job from its last checkpoint. On a stop signal, drain pending input before exiting."""
        job = catalogue.STREAMS[self.args.name]
        run_until_signalled(
            Streams(self.lake, self.args.every),
            lambda streams: catalogue.call_with_inputs(
                job, partial(self._stream_input, streams)
            ),
        )

    def _data_dir(self, table: str) -> str:
        if not self.args.data_dir:
            raise ValueError(
                f"this command reads the exported table {table}; name its folder with --data-dir"
            )
        return self.args.data_dir

    def _exported(self, table: str) -> DataFrame:
        return read_input(self.lake.spark, self._data_dir(table), table)

    def _shop_tables(self) -> dict[str, DataFrame]:
        database = ShopDatabase.configured(self.lake.spark)
        if database:
            return shop.read_shop_tables(database)
        return {name: self._exported(name) for name in shop.SHOP_TABLES}

    def _batch_input(self, name: str) -> Any:
        if name == "lake":
            return self.lake
        if name == "as_of":
            return to_utc(self.args.run_time).date()
        if name == "raw":
            return RawFolder(self.lake)
        return (
            getattr(self.lake, name).read()
            if hasattr(self.lake, name)
            else self._exported(name)
        )

    def _stream_input(self, streams: Streams, name: str) -> Any:
        if name == "streams":
            return streams
        if name == "silver_products":
            return self.lake.silver_products
        topic = Topic.configured(self.lake.spark)
        if name == "order_messages" and topic:
            return topic.stream(self.lake.spark, drain=not streams.every)
        return stream_input(self.lake.spark, self._data_dir(name), name)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and their options."""
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--lake",
        required=True,
        help="base path of the lake, on any file system that Spark can write",
    )
    shared.add_argument(
        "--data-dir", help="folder of exported tables, for commands that read one"
    )
    shared.add_argument(
        "--facts-by-date",
        action="store_true",
        help="keep the gold fact table partitioned by date",
    )
    shared.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now, UTC",
    )
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers: dict[Callable, ArgumentParser] = {}
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            parsers[method] = subparsers.add_parser(
                name.replace("_", "-"), parents=[shared], help=method.__doc__
            )
            parsers[method].set_defaults(run=method)

    for method in (Commands.silver_to_gold, Commands.nightly):
        parsers[method].add_argument(
            "--calendar",
            nargs=2,
            type=date.fromisoformat,
            default=runs.CALENDAR_RANGE,
            metavar=("FIRST", "LAST"),
        )
    parsers[Commands.publish_warehouse].add_argument("database")
    parsers[Commands.backfill].add_argument("first", type=date.fromisoformat)
    parsers[Commands.backfill].add_argument("last", type=date.fromisoformat)
    parsers[Commands.compact].add_argument("source", choices=SOURCES)
    parsers[Commands.report].add_argument("name", choices=catalogue.REPORTS)
    parsers[Commands.report].add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parsers[Commands.stream].add_argument("name", choices=catalogue.STREAMS)
    parsers[Commands.stream].add_argument(
        "--every", help='keep running, with a batch every, say, "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = get_spark(
        f"tillhouse {args.run.__name__}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    try:
        args.run(Commands(Lake(spark, args.lake, args.facts_by_date), args))
    except (JobFailed, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
