"""Weighted PageRank with one join and one aggregation per iteration.

Dangling nodes (nodes with no outgoing edges) distribute their score uniformly across all nodes. Summing those scores
separately would branch the query plan in every iteration. Instead, a virtual teleport node always holds their sum: it
receives every contribution sent to a dangling node and has an edge to every node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize, materialize_with_metric

# Real nodes have non-negative IDs.
TELEPORT_NODE_ID = -1

ITERATIONS_PER_CHECKPOINT = 5

# Broadcast up to this many scores (two numbers per row) to avoid shuffling the edges.
MAX_BROADCAST_SCORES = 1_000_000


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Add a PageRank ``score`` to each distinct ``node``, given edges with ``source``, ``target`` and ``weight``."""
    out_weights_df = edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    indexed_df = nodes_df.join(out_weights_df, "node", "left").withColumn(
        "id", F.monotonically_increasing_id()
    )
    count_metrics = F.array(F.count("*"), F.count_if(F.isnull("outgoing")))
    indexed_df, (node_count, dangling_count) = materialize_with_metric(
        indexed_df, count_metrics
    )
    if not node_count:
        return nodes_df.withColumn("score", F.lit(0.0))

    transitions_df = materialize(_build_transitions(indexed_df, edges_df, node_count))
    uniform_score = (
        F.when(F.col("id") == TELEPORT_NODE_ID, dangling_count).otherwise(1)
        / node_count
    )
    incoming_score = F.zeroifnull(F.sum(F.col("share") * F.col("score"))).alias(
        "received"
    )
    next_score = ((1 - damping) * uniform_score + damping * F.col("received")).alias(
        "score"
    )

    scores_df = (
        indexed_df.select("id")
        .union(nodes_df.sparkSession.range(TELEPORT_NODE_ID, 0, 1, 1))
        .withColumn("score", uniform_score)
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        if node_count <= MAX_BROADCAST_SCORES:
            contributions_df = transitions_df.join(F.broadcast(scores_df), "id", "left")
        else:
            contributions_df = lookup_join(transitions_df, scores_df, "id")
        scores_df = (
            contributions_df.groupBy("receiver")
            .agg(incoming_score)
            .toDF("id", "received")
            .select("id", next_score)
        )
    return indexed_df.join(scores_df, "id").select(*nodes_df.columns, "score")


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, node_count: int
) -> DataFrame:
    """Return transition probabilities (``share``) from each ``id`` to each ``receiver``, including the teleport node."""
    receivers = F.when(
        F.isnull("outgoing"), F.array("id", F.lit(TELEPORT_NODE_ID))
    ).otherwise(F.array("id"))
    targets_df = nodes_df.select(
        F.col("node").alias("target"), receivers.alias("receivers")
    )
    sources_df = nodes_df.select(F.col("node").alias("source"), "id", "outgoing")
    joined_df = lookup_join(
        lookup_join(edges_df, sources_df, "source"), targets_df, "target"
    )
    edge_transitions_df = joined_df.select(
        "id", (F.col("weight") / F.col("outgoing")).alias("share"), "receivers"
    )
    teleport_transitions_df = targets_df.select(
        F.lit(TELEPORT_NODE_ID), F.lit(1 / node_count), "receivers"
    )
    return edge_transitions_df.union(teleport_transitions_df).select(
        "id", "share", F.explode("receivers").alias("receiver")
    )
