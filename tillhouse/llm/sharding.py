"""Balanced sharding that co-locates linked documents by balanced label propagation (Ugander and Backstrom, WSDM 2013).

Linked documents are first assigned round-robin. In each iteration, every linked document counts its neighbours per
shard and requests a move to the shard with the most. Quotas per shard pair, computed from the request counts alone,
allow as many moves as capacity permits, highest gain first. Unlinked documents then fill the remaining capacity.

Everything runs in Spark SQL on ids; no text is shuffled, and no adjacency lists are collected.
"""

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    content_hash,
    doc_id,
    stored,
    checkpoint_and_count,
    sanitized_text,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups

# Bytes used by a document's id and length, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# Bounds the shards-by-shards quota matrix held on the driver.
MAX_SHARDS = 1024

# Stop propagating when an iteration would move at most this fraction of the linked documents.
CONVERGENCE_THRESHOLD = 0.001

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

Route = tuple[int, int]


def assign_shards(
    docs: DataFrame, num_shards: int, links: DataFrame | None = None, max_iter: int = 6
) -> DataFrame:
    """Assign each row to one of ``num_shards`` shards whose row counts differ by at most one.

    ``links`` has two id columns pairing documents that should share a shard; by default, documents with identical text
    are linked. Returns one row per input row: ``doc_id``, ``size`` (UTF-8 text bytes plus record overhead),
    ``text_crc32``, ``shard`` and ``slot`` (zero-based position in the shard). The result is independent of input order
    and partitioning; ties are broken by hash. A connected component larger than a shard is split.

    Null text is treated as empty, and text is never truncated. Rows with a null or duplicate id are treated as
    unlinked. Duplicate links count once; self-links and links to null, duplicate or unknown ids are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    content = sanitized_text().cast("binary")
    size = (F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    df, row_count = checkpoint_and_count(
        docs.select(
            doc_id(),
            size,
            F.crc32(content).alias("text_crc32"),
            content_hash(content).alias("content"),
        )
    )
    edges = _build_symmetric_edges(
        _link_duplicate_texts(df) if links is None else links, df
    )
    capacities = _split_evenly(row_count, num_shards)
    labels, loads = _propagate_labels(edges, capacities, max_iter)
    return _fill_remaining_slots(
        lookup_join(df.drop("content"), labels.select("doc_id", "shard"), "doc_id"),
        loads,
        capacities,
    )


def allocate_move_quotas(
    requests: dict[Route, int], free_capacity: list[int]
) -> dict[Route, int]:
    """Return how many requested moves to allow per (source, target) pair without exceeding any shard's capacity.

    Requests in opposite directions are matched as swaps, which need no free capacity. The remaining moves consume
    capacity in the target shard and release it in the source shard.
    """
    quotas = {
        (source, target): min(n, requests.get((target, source), 0))
        for (source, target), n in requests.items()
    }
    free_capacity = list(free_capacity)
    for source, target in 3 * sorted(requests):
        extra_moves = min(
            requests[source, target] - quotas[source, target], free_capacity[target]
        )
        quotas[source, target] += extra_moves
        free_capacity[source] += extra_moves
        free_capacity[target] -= extra_moves
    return quotas


def _link_duplicate_texts(df: DataFrame) -> DataFrame:
    """Link each group of documents with identical text to its smallest id, forming a star graph."""
    groups = df.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    return lookup_join(
        df, groups.filter(F.col("copies") > 1), "content", "inner"
    ).select("doc_id", "first")


def _build_symmetric_edges(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Return deduplicated (``doc_id``, ``neighbour``) edges in both directions between rows with unique ids."""
    endpoints = [F.col(name).cast("long") for name in ("one", "other")]
    pairs = links.toDF("one", "other").select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    )
    pairs = pairs.filter(F.col("one") < F.col("other")).distinct()
    unique_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") == 1).select("doc_id")
    )
    for join_key in ("one", "other"):
        pairs = lookup_join(pairs, unique_ids.toDF(join_key), join_key, "left_semi")
    return stored(
        pairs.selectExpr("stack(2, one, other, other, one) AS (doc_id, neighbour)")
    )


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_iter: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` of each linked ``doc_id`` and the number of linked documents per shard."""
    num_shards = len(capacities)
    nodes = (
        edges.groupBy("doc_id")
        .agg(F.count("*").alias("degree"))
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    nodes, node_count = checkpoint_and_count(nodes)
    numbered = OrderedGroups(nodes, [], ["lot", "doc_id"]).total_before(
        nodes, F.lit(1), "place"
    )
    labels = stored(
        numbered.select(
            "doc_id", "degree", (F.col("place") % num_shards).cast("int").alias("shard")
        )
    )
    loads = _split_evenly(node_count, num_shards)
    for iteration in range(max_iter):
        proposals = stored(_propose_moves(edges, labels, iteration))
        moves = proposals.filter(F.col("target").isNotNull())
        requests = {
            (source, target): n
            for source, target, n in moves.groupBy("shard", "target").count().collect()
        }
        quotas = allocate_move_quotas(
            requests, [capacity - load for capacity, load in zip(capacities, loads)]
        )
        if sum(quotas.values()) <= CONVERGENCE_THRESHOLD * node_count:
            break
        if quotas != requests:
            proposals = stored(
                proposals.filter(F.col("target").isNull()).union(
                    _apply_move_quotas(moves, quotas, num_shards)
                )
            )
        labels = proposals.select(
            "doc_id", "degree", F.coalesce("target", "shard").alias("shard")
        )
        for (source, target), move_count in quotas.items():
            loads[source] -= move_count
            loads[target] += move_count
    return labels, loads


def _propose_moves(edges: DataFrame, labels: DataFrame, iteration: int) -> DataFrame:
    """Add each document's proposed ``target`` shard (or null) and ``loss``, the change in edge cut (negative is better).

    A document moves only if a neighbour in the target shard outranks it; otherwise two neighbours could swap shards
    indefinitely. Even iterations rank by degree, which clusters groups around their hubs; odd ones rank by hash.
    """
    rank = F.struct(
        (F.col("degree") * (1 - iteration % 2)).alias("weight"),
        F.xxhash64("doc_id", F.lit(iteration)),
    )
    ranked = labels.withColumn("rank", rank)
    votes = lookup_join(edges, ranked, "doc_id", "inner").select(
        F.col("neighbour").alias("doc_id"), "shard", "rank"
    )
    current_labels = ranked.withColumnRenamed("rank", "own_rank")
    vote_counts = (
        votes.unionByName(current_labels, allowMissingColumns=True)
        .groupBy("doc_id", "shard")
        .agg(
            F.count("rank").alias("votes"),
            *[F.max(name).alias(name) for name in ("rank", "own_rank", "degree")],
        )
    )
    is_current_shard = F.col("own_rank").isNotNull()
    candidates = vote_counts.groupBy("doc_id").agg(
        F.max(
            F.when(is_current_shard, F.struct("votes", "own_rank", "shard", "degree"))
        ).alias("home"),
        F.max(F.when(~is_current_shard, F.struct("votes", "rank", "shard"))).alias(
            "best"
        ),
    )
    loss = F.col("home.votes") - F.col("best.votes")
    target = F.when(
        (loss < 0) & (F.col("best.rank") > F.col("home.own_rank")), F.col("best.shard")
    )
    return candidates.select(
        "doc_id",
        "home.degree",
        "home.shard",
        target.alias("target"),
        loss.alias("loss"),
    )


def _apply_move_quotas(
    moves: DataFrame, quotas: dict[Route, int], num_shards: int
) -> DataFrame:
    """Set ``target`` to null for moves that exceed the quota of their (source, target) pair."""
    ranked = OrderedGroups(moves, ["shard", "target"], ["loss", "doc_id"]).total_before(
        moves, F.lit(1), "place"
    )
    quota_array = _array_literal(
        [
            quotas.get((src, dst), 0)
            for src in range(num_shards)
            for dst in range(num_shards)
        ]
    )
    within_quota = F.col("place") < F.get(
        quota_array, F.col("shard") * num_shards + F.col("target")
    )
    return ranked.withColumn("target", F.when(within_quota, F.col("target"))).drop(
        "place"
    )


def _fill_remaining_slots(
    df: DataFrame, loads: list[int], capacities: list[int]
) -> DataFrame:
    """Number the rows that already have a ``shard`` and assign the rest to the remaining slots.

    Unassigned rows are sorted by size and permuted with a golden-ratio stride. Each shard takes a contiguous range of
    that permutation, so it gets a balanced mix of long and short texts.
    """
    is_unassigned = F.col("shard").isNull()
    df = stored(
        df.withColumn(
            "lot", F.when(is_unassigned, F.col("size")).otherwise(F.xxhash64("doc_id"))
        )
    )
    df = OrderedGroups(df, ["shard"], ["lot", "doc_id", "text_crc32"]).total_before(
        df, F.lit(1), "place"
    )
    starts = [
        0,
        *accumulate(capacity - load for capacity, load in zip(capacities, loads)),
    ]
    num_slots = max(starts[-1], 1)
    stride = next(
        step
        for step in range(int(num_slots / GOLDEN_RATIO), num_slots + 1)
        if math.gcd(step, num_slots) == 1
    )

    permuted_index = F.when(
        is_unassigned,
        (F.col("place").cast("decimal(18, 0)") * stride % num_slots).cast("long"),
    )
    target = F.when(
        is_unassigned,
        F.size(
            F.filter(_array_literal(starts[1:]), lambda start: start <= F.col("queued"))
        ),
    )
    slot_offset = F.get(
        _array_literal([load - start for load, start in zip(loads, starts)]),
        F.col("filling"),
    )
    shard = F.coalesce("shard", "filling")
    slot = F.coalesce(F.col("queued") + slot_offset, "place")
    df = df.withColumn("queued", permuted_index).withColumn("filling", target)
    return df.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot")
    )


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _array_literal(values: list[int]) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
