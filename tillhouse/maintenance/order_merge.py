"""Upsert new and amended orders into a table partitioned by order date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero
from tillhouse.layers import gold
from tillhouse.layers.silver import (
    ORDER_RANKING_COLUMNS,
    to_silver_orders,
    to_order_versions,
)
from tillhouse.operators.survivors import deduplicate_by_rank
from tillhouse.reports.revenue import aggregate_daily_totals
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from tillhouse.storage.tables import DatePartitionedTable, partition_name


class OrderMerge:
    """A planned upsert of ``updates`` into ``table``. Call ``apply`` to write the changes.

    ``updates`` must be materialized and contain one version per order. Versions are ranked as in the silver rebuild, so
    an older version never replaces a newer one and the merged table matches a full rebuild. An amendment can move an
    order from any date partition, so the whole table is searched for its existing version.
    """

    def __init__(self, table: DatePartitionedTable, updates: DataFrame):
        table.recover()
        self._table = table
        candidates = table.read_dates(_find_candidate_partitions(table, updates))
        version = F.struct(*ORDER_RANKING_COLUMNS)
        existing = to_order_versions(candidates.join(updates, "order_id", "left_semi"))
        joined = updates.join(
            existing.select("order_id", version.alias("stored")), "order_id", "left"
        )

        new_partitions = F.collect_set(partition_name(F.to_date("order_time")))
        old_partitions = F.collect_set(
            F.when(
                F.isnotnull("stored"), partition_name(F.to_date("stored.order_time"))
            )
        )
        upserts = joined.filter(F.isnull("stored") | (version > F.col("stored")))
        self._winners, self.dates = materialize_with_metric(
            upserts, F.array_union(new_partitions, old_partitions)
        )

    def actions(self) -> DataFrame:
        """Return the ``merge_action`` (inserted or updated) for each changed order."""
        action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        return self._winners.select("order_id", action.alias("merge_action"))

    def merged_dates(self) -> DataFrame:
        """Return the full post-merge contents of every partition where a row is added, removed or updated."""
        unchanged = self._table.read_dates(self.dates).join(
            self._winners, "order_id", "left_anti"
        )
        return unchanged.unionByName(to_silver_orders(self._winners))

    def apply(self) -> None:
        """Overwrite only the affected partitions."""
        if self.dates:
            self._table.replace_dates(self.merged_dates(), self.dates)


def merge_orders(lake: Lake, versions: DataFrame) -> DataFrame:
    """Upsert order versions into silver, and return the ``merge_action`` of the orders that changed."""
    merge = _prepare_silver_merge(lake, versions)
    merge.apply()
    return merge.actions()


def restate_revenue(lake: Lake, versions: DataFrame) -> DataFrame:
    """Upsert order versions into silver, update the daily revenue table, and return the days whose totals changed.

    Totals for the affected days are recomputed and written before silver is modified, so a retry after a failure at
    any point produces the same totals without double counting.
    """
    merge = _prepare_silver_merge(lake, versions)
    revenue_table = lake.daily_revenue
    revenue_table.recover()
    if not revenue_table.exists():
        revenue_table.overwrite(
            aggregate_daily_totals(gold.fact_orders(lake.silver_orders.read_or_empty()))
        )

    existing = revenue_table.read()
    is_affected = partition_name(F.col("date_key")).isin(merge.dates)
    recomputed = materialize(
        aggregate_daily_totals(gold.fact_orders(merge.merged_dates()))
    )
    changes, change_count = materialize_with_count(
        _diff_daily_revenue(existing.filter(is_affected), recomputed)
    )
    if change_count:
        revenue_table.overwrite(existing.filter(~is_affected).unionByName(recomputed))
    merge.apply()
    return changes


def _prepare_silver_merge(lake: Lake, versions: DataFrame) -> OrderMerge:
    return OrderMerge(
        lake.silver_orders,
        materialize(deduplicate_by_rank(versions, ["order_id"], ORDER_RANKING_COLUMNS)),
    )


def _find_candidate_partitions(
    table: DatePartitionedTable, orders: DataFrame
) -> list[str]:
    """Return the partitions that may contain any of ``orders``. The full-table scan shuffles id hashes, not whole rows."""
    id_hash = F.xxhash64("order_id").alias("id_hash")
    existing = table.read_or_empty().select(id_hash, table.date_column)
    return table.dates_of(existing.join(orders.select(id_hash), "id_hash", "left_semi"))


def _diff_daily_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.toDF("old_date", "old_orders", "old_revenue")
    new = after.toDF("new_date", "new_orders", "new_revenue")
    daily_diff = old.join(
        new, F.col("old_date").eqNullSafe(F.col("new_date")), "full"
    ).select(
        F.coalesce("old_date", "new_date").alias("date_key"),
        F.zeroifnull("old_orders").alias("old_orders"),
        F.zeroifnull("new_orders").alias("new_orders"),
        coalesce_to_zero("old_revenue").alias("old_revenue"),
        coalesce_to_zero("new_revenue").alias("new_revenue"),
        (coalesce_to_zero("new_revenue") - coalesce_to_zero("old_revenue")).alias(
            "revenue_change"
        ),
    )
    return daily_diff.filter(
        (F.col("old_orders") != F.col("new_orders")) | (F.col("revenue_change") != 0)
    )
