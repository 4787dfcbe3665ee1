"""Match the stream of cart additions to the stream of live orders.

A stream-stream join would emit every cart-order pair for a user and product, and could not evict state because either
side may lag indefinitely. Instead, both streams are logged by day, user and product. Each micro-batch uses an as-of
join to recompute only the cart lines for its users and products on the affected days.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import filter_not_null
from tillhouse.reports.carts import with_first_order
from tillhouse.schemas import DATE, LONG, TEXT, TIME, columns
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, materialize_with_count
from tillhouse.streaming.orders import get_live_order_versions
from tillhouse.streaming.streams import Streams

# An order within this window converts a cart line, so a matching order falls on the same day or the next.
MATCH_WINDOW = timedelta(hours=24)

JOIN_KEYS = ("user_id", "product_id")

LOGGED_CARTS = columns(
    cart_id=LONG, user_id=LONG, product_id=LONG, added_at=TIME, day=DATE
)
LOGGED_ORDERS = columns(
    order_id=TEXT, user_id=LONG, product_id=LONG, order_time=TIME, day=DATE
)
MATCHES = columns(
    cart_id=LONG,
    user_id=LONG,
    product_id=LONG,
    added_at=TIME,
    order_id=TEXT,
    order_time=TIME,
    day=DATE,
)


def matches_table(lake: Lake) -> BucketedTable:
    """Return the table of converted cart lines and their first orders, partitioned by day added and by join key."""
    return lake.bucketed_table("live/cart_matches", MATCHES, "day", *JOIN_KEYS)


def match_carts(
    streams: Streams, shop_carts: DataFrame, order_messages: DataFrame
) -> list[StreamingQuery]:
    """Match each cart line to its first order within 24 hours, regardless of which event arrives first."""
    table = matches_table(streams.lake)
    cart_log = streams.lake.bucketed_table(
        "live/state/matching_carts", LOGGED_CARTS, "day", *JOIN_KEYS
    )
    order_log = streams.lake.bucketed_table(
        "live/state/matching_orders", LOGGED_ORDERS, "day", *JOIN_KEYS
    )

    def update_matches(batch_df: DataFrame, _: str) -> None:
        cart_log.append(filter_not_null(batch_df, "cart_id"))
        order_log.append(filter_not_null(batch_df, "order_id"))
        table.recover()
        affected_keys_df = materialize(
            _expand_keys_by_day(batch_df, F.when(F.isnull("order_id"), 0).otherwise(-1))
        )
        candidate_orders_df, order_count = materialize_with_count(
            order_log.rows_at(_expand_keys_by_day(affected_keys_df, F.lit(1)))
        )
        if order_count:
            # A cart line with no order on the same or next day has no new match and no existing one to update.
            update_keys_df = materialize(
                affected_keys_df.intersect(
                    _expand_keys_by_day(candidate_orders_df, F.lit(-1))
                )
            )
            cart_lines_df = with_first_order(
                materialize(cart_log.rows_at(update_keys_df)),
                candidate_orders_df,
                MATCH_WINDOW,
            )
            table.revise(
                table.rows_at(update_keys_df),
                filter_not_null(cart_lines_df, "order_id"),
            )

    carts_df = filter_not_null(
        shop_carts, "user_id", "product_id", "added_at"
    ).withColumn("day", F.to_date("added_at"))
    orders_df = filter_not_null(
        get_live_order_versions(order_messages), "user_id", "product_id"
    ).withColumn("day", F.to_date("order_time"))
    orders_df = orders_df.select(
        [F.col(field.name).cast(field.dataType) for field in LOGGED_ORDERS]
    )
    events_df = carts_df.select(LOGGED_CARTS.names).unionByName(
        orders_df, allowMissingColumns=True
    )
    return [streams.each_batch("cart_matches", events_df, update_matches)]


def _expand_keys_by_day(df: DataFrame, day_offset: Column) -> DataFrame:
    """Return the distinct (user, product, day) keys for each row's day and that day plus ``day_offset``."""
    return df.select(
        *JOIN_KEYS,
        F.explode(F.array("day", F.date_add("day", day_offset))).alias("day")
    ).distinct()
