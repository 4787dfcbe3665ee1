"""Utilities for running Structured Streaming queries with checkpoints stored in the lake."""

import logging
import signal
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import set_default_conf
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize_with_count, scratch_scope
from tillhouse.storage.tables import Table

log = logging.getLogger(__name__)

# Use RocksDB with changelog checkpointing so state size is not limited by the JVM heap or batch duration.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Streams:
    """Start streaming queries on ``lake`` with shared trigger and checkpoint settings.

    By default, a query processes all available data and stops. Set ``every`` to a trigger interval, such as
    "1 minute", to keep it running. No job uses a watermark, so late and out-of-order messages are never dropped.
    """

    lake: Lake
    every: str | None = None

    def checkpoint(self, query_name: str) -> str:
        """Return the query's checkpoint directory (offsets and state), which must be kept with its output tables."""
        return self.lake.path(f"checkpoints/{query_name}")

    def append(
        self, query_name: str, stream_df: DataFrame, table: Table
    ) -> StreamingQuery:
        """Append the stream to ``table`` with exactly-once semantics using Spark's file sink."""
        writer = (
            stream_df.select(table.schema.names)
            .writeStream.format("parquet")
            .option("path", table.path)
        )
        return self._start(query_name, writer)

    def each_batch(
        self,
        query_name: str,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each non-empty micro-batch and its sortable, zero-padded batch ID.

        Each batch is materialized once to avoid recomputation. On restart, the last batch can be replayed with the
        same rows and ID, so ``batch_fn`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.lake.spark):
                materialized_df, row_count = materialize_with_count(batch_df)
                if row_count:
                    batch_fn(materialized_df, f"{batch_id:010d}")

        return self._start(
            query_name,
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def _start(self, query_name: str, writer: DataStreamWriter) -> StreamingQuery:
        for key, value in STATE_STORE_CONFIG.items():
            set_default_conf(self.lake.spark, key, value)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint(query_name))
            .trigger(**trigger)
            .start()
        )


def await_queries(
    queries: Iterable[StreamingQuery], stop_event: Event | None = None
) -> None:
    """Block until all queries terminate or ``stop_event`` is set. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_until_signalled(
    runner: Streams, start_queries: Callable[[Streams], list[StreamingQuery]]
) -> None:
    """Run a streaming job from the main thread. On SIGINT or SIGTERM, drain the backlog and shut down."""
    stop_event = Event()
    # Only set a flag: PySpark's default handler calls into the JVM, which fails while this thread is blocked on it.
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        await_queries(start_queries(runner), stop_event)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
    if stop_event.is_set():
        log.info(
            "working off what has arrived; a second signal leaves it for the next start"
        )
        await_queries(start_queries(replace(runner, every=None)))
