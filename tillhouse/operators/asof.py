"""As-of joins that match each row to the nearest preceding or following event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ordered import OrderedGroups


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before ``row_time_col``.

    With ``forward``, match the earliest event at or after that time instead. ``events_df`` must have one row per key
    and timestamp. Null keys and timestamps never match. Both inputs are unioned into one timeline per key, so each
    row matches at most one event. The inputs are read more than once and should be stored or materialized.
    """
    event_struct = F.struct(
        *[col_name for col_name in events_df.columns if col_name not in join_keys]
    )
    timeline_df = df.select(
        "*",
        F.col(row_time_col).alias("_time"),
        F.lit(0).alias("_side"),
        F.xxhash64(*df.columns).alias("_spread"),
    ).unionByName(
        filter_not_null(events_df, *join_keys, event_time_col).select(
            *join_keys,
            F.col(event_time_col).alias("_time"),
            F.lit(1 if forward else -1).alias("_side"),
            event_struct.alias("_event")
        ),
        allowMissingColumns=True,
    )
    groups = OrderedGroups(timeline_df, join_keys, ["_time", "_side", "_spread"])
    add_nearest_event = groups.following if forward else groups.previous
    return (
        add_nearest_event(timeline_df, F.col("_event"), "_match")
        .filter(F.col("_side") == 0)
        .withColumn("_match", F.when(F.col("_time").isNotNull(), F.col("_match")))
        .select(*df.columns, "_match.*")
    )
