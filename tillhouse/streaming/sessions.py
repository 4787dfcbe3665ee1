"""Build shopping sessions from live orders.

Spark's session windows emit a session only after the watermark closes it, and process each user in a single task.
Instead, orders are logged by day and user, and each micro-batch recomputes its users' sessions on the affected days.
Open sessions are therefore visible immediately, and a late order can merge two existing sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.aggregates import orders_and_revenue
from tillhouse.functions.money import order_amount
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.schemas import DATE, LONG, MONEY_TOTAL, TEXT, TIME, columns
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, materialize_with_count
from tillhouse.streaming.orders import FIRST_SEEN_ORDERS, get_live_order_versions
from tillhouse.streaming.streams import Streams

SESSION_GAP = timedelta(minutes=30)

LOGGED_ORDERS = columns(FIRST_SEEN_ORDERS, day=DATE)
SESSIONS = columns(
    user_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    orders=LONG,
    products=LONG,
    revenue=MONEY_TOTAL,
    end_day=DATE,
)


def sessions_table(lake: Lake) -> BucketedTable:
    """Return the sessions table, partitioned by the date of each session's last order and bucketed by user."""
    return lake.bucketed_table("live/user_sessions", SESSIONS, "end_day", "user_id")


def sessionize(orders_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's orders into sessions. Inactivity longer than ``gap`` starts a new session."""
    events_df = materialize(
        orders_df.groupBy("user_id", "order_time", "product_id").agg(
            *orders_and_revenue()
        )
    )
    by_user = OrderedGroups(events_df, ["user_id"], ["order_time", "product_id"])
    order_time = F.col("order_time")
    new_session_start = F.when(
        F.isnull("before") | (order_time > F.col("before") + gap), order_time
    )
    flagged_df = by_user.previous(events_df, order_time, "before").withColumn(
        "opens", new_session_start
    )
    flagged_df = by_user.previous(flagged_df, F.col("opens"), "opened")
    return flagged_df.groupBy(
        "user_id", F.coalesce("opens", "opened").alias("session_start")
    ).agg(
        F.max(order_time).alias("session_end"),
        F.sum("orders").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum("revenue").alias("revenue"),
    )


def track_sessions(streams: Streams, order_messages: DataFrame) -> list[StreamingQuery]:
    """Update the sessions table after every micro-batch."""
    table = sessions_table(streams.lake)
    order_log = streams.lake.bucketed_table(
        "live/state/session_orders", LOGGED_ORDERS, "day", "user_id"
    )

    def update_sessions(batch_df: DataFrame, _: str) -> None:
        order_log.append(batch_df)
        table.recover()
        user_days_df, session_orders_df = _expand_to_session_boundaries(
            batch_df, order_log
        )
        updated_df = sessionize(
            session_orders_df.withColumn("total_amount", order_amount())
        )
        existing_df = table.rows_at(user_days_df.withColumnRenamed("day", "end_day"))
        table.revise(
            existing_df, updated_df.withColumn("end_day", F.to_date("session_end"))
        )

    orders_df = filter_not_null(
        get_live_order_versions(order_messages), "user_id"
    ).withColumn("day", F.to_date("order_time"))
    return [streams.each_batch("user_sessions", orders_df, update_sessions)]


def _expand_to_session_boundaries(
    batch_df: DataFrame, order_log: BucketedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the (user, day) pairs affected by the batch, expanded to cover whole sessions, and their orders.

    The step size doubles on each iteration, so a session spanning many days needs only a few passes.
    """
    user_days_df = materialize(
        _get_candidate_session_days(batch_df).drop("direction").distinct()
    )
    step_days = 1
    while True:
        orders_df = materialize(order_log.rows_at(user_days_df))
        missing_days_df, missing_count = materialize_with_count(
            _get_candidate_session_days(orders_df).join(
                user_days_df, user_days_df.columns, "left_anti"
            )
        )
        if not missing_count:
            return user_days_df, orders_df
        days_to_add = F.sequence(
            "day", F.date_add("day", F.col("direction") * (step_days - 1))
        )
        user_days_df = materialize(
            user_days_df.union(
                missing_days_df.select("user_id", F.explode(days_to_add))
            ).distinct()
        )
        step_days = 2 * step_days


def _get_candidate_session_days(orders_df: DataFrame) -> DataFrame:
    """Return the (user, day) pairs within ``SESSION_GAP`` of an order, with ``direction`` -1 (before) or 1 (after)."""
    order_time = F.col("order_time")
    candidate_days = F.stack(
        F.lit(2),
        F.to_date(order_time - SESSION_GAP),
        F.lit(-1),
        F.to_date(order_time + SESSION_GAP),
        F.lit(1),
    )
    return orders_df.select(
        "user_id", candidate_days.alias("day", "direction")
    ).distinct()
