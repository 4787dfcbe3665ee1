"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The iteration count is logarithmic in the longest path length, and the edge count never increases. A node's neighbours
are only aggregated to their minimum, so a hub with millions of neighbours is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize_with_count, materialize_with_metric


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum node reachable from it.

    The minimum node of each component is omitted from the result.
    """
    src_col, dst_col = edge_list_df.columns
    edges_df = edge_list_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df, changed_count = materialize_with_count(
        edges_df.filter(F.col("high") != F.col("low")).distinct()
    )
    while changed_count:
        edges_df, changed_count = materialize_with_metric(
            _small_star(_large_star(edges_df)), F.count_if("moved")
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = (
        edges_df.groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("least"))
        .toDF("low", "least")
    )
    return lookup_join(edges_df.select("high", "low"), min_neighbours_df, "low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    is_min_neighbour = F.col("low") == F.col("least")
    rewired_df = lookup_join(edges_df, min_neighbours_df, "high").select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
