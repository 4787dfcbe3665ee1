"""Test operators against brute-force implementations on heavily skewed inputs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    final_plan,
    frame,
    sort_rows,
    rows,
    session_settings,
)
from tillhouse.operators import cooccurrence, pagerank, tiles
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.frames import top_n_per_group
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.similarity import find_similar_across_groups
from tillhouse.operators.survivors import deduplicate_by_rank

# Disable broadcast joins and lower the AQE thresholds so that small inputs trigger skew handling.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def test_deduplicate_keeps_one_whole_row_ranking_nulls_lowest_and_nan_highest(spark):
    records = [
        ("a", None, 9.0),
        ("a", 1, None),
        ("a", 1, None),
        ("b", 1, float("inf")),
        ("b", 1, float("nan")),
    ]
    deduplicated_df = deduplicate_by_rank(
        frame(spark, "key string, first int, second double", records),
        ["key"],
        ["first", "second"],
    )
    assert_same_rows(
        deduplicated_df.collect(), [("a", 1, None), ("b", 1, float("nan"))]
    )


def test_lookup_join_handles_skew_with_aggregated_lookup_table(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
        assert "skew=true" in final_plan(joined_df)
        assert joined_df.filter("key = 0 AND count = 20000").count() == 20_000


@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(20, 2)"])
def test_lookup_join_matches_keys_of_different_types(spark, other_type):
    lookup_df = spark.range(3).select(
        F.col("id").cast(other_type).alias("key"), (10 * F.col("id")).alias("value")
    )
    assert rows(
        lookup_join(frame(spark, "key int", [(1,), (7,)]), lookup_df, "key")
    ) == [(1, 10), (7, None)]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100, numPartitions=4).selectExpr("id", "id % 2 AS key"),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert "Partial" in final_plan(top_df)
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_brute_force(spark, keys):
    rng = Random(2)
    key_values = [None] * 10 + ["hot"] * 15 + [f"cold {n}" for n in range(15)]
    records = [
        (rng.choice(key_values), pos, rng.choice([None] * 150 + [-2, 5]))
        for pos in range(3000)
    ]
    df = frame(spark, "key string, at int, value long", records)
    groups = OrderedGroups(df, keys, ["at"])
    value_col = F.col("value")
    result_df = groups.total_before(
        groups.following(groups.previous(df, value_col, "a"), value_col, "b"),
        value_col,
        "c",
    )

    expected = []
    for _, group_rows in groupby(
        sort_rows(records) if keys else records, lambda record: record[0] if keys else 0
    ):
        group_rows = list(group_rows)
        non_null = [(pos, value) for _, pos, value in group_rows if value is not None]
        for record in group_rows:
            earlier = [value for pos, value in non_null if pos < record[1]]
            later = [value for pos, value in non_null if pos > record[1]]
            expected.append(
                (
                    *record,
                    earlier[-1] if earlier else None,
                    later[0] if later else None,
                    sum(earlier),
                )
            )
    assert_same_rows(result_df.collect(), expected)


def test_ordered_groups_distribute_skewed_group_across_partitions(spark):
    df = spark.range(50_000).withColumn("key", F.lit("hot"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = OrderedGroups(df, ["key"], ["id"]).previous(
            df, F.col("id"), "before"
        )
        partition_sizes_df = lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("before").alias("rows")
        )
        assert (
            max(partition.rows for partition in partition_sizes_df.collect()) < 25_000
        )


def test_ordered_groups_can_be_planned_with_many_partition_boundaries(spark):
    df = spark.range(30_000).withColumn("key", F.col("id") % 2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        groups = OrderedGroups(df, ["key"], ["id"])
    assert (
        groups.total_before(df, F.lit(1), "before").filter("before = id div 2").count()
        == 30_000
    )


def test_ordered_groups_use_smaller_blocks_with_more_shuffle_partitions(spark):
    df = spark.range(1_000_000).withColumn("key", F.lit("hot"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        groups = OrderedGroups(df, ["key"], ["id"])
    block_sizes_df = groups._with_block(df, F.lit(True)).groupBy("_block").count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 1.5 * 1_000_000 / 5000


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_event(spark, forward):
    rng = Random(4)
    keys = [None, 1, 1, 1, 1, 2, 3, 4]
    times = [None, *range(60), *[30] * 30]
    left_rows = [(n, rng.choice(keys), rng.choice(times)) for n in range(1500)]
    events = [
        (*key_time, n)
        for n, key_time in enumerate(
            {(rng.choice(keys[:-1]), rng.choice(times)) for _ in range(40)}
        )
    ]
    joined_df = asof_join(
        frame(spark, "n int, key int, at int", left_rows),
        frame(spark, "key int, seen int, value int", events),
        ["key"],
        "at",
        "seen",
        forward,
    )

    def find_nearest_event(key, ts):
        candidates = [
            event[1:]
            for event in events
            if None not in (key, ts, event[1]) and event[0] == key
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] >= ts), default=(None, None)
            )
        return max(
            (event for event in candidates if event[0] <= ts), default=(None, None)
        )

    assert_same_rows(
        joined_df.collect(),
        [(n, key, ts, *find_nearest_event(key, ts)) for n, key, ts in left_rows],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = Random(6)
    nodes = rng.sample(range(10_000), 1000)
    chain = nodes[:300]
    star = nodes[300:900]
    ring = nodes[900:910]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        frame(
            spark, "one int, other int", edges + edges[:50] + [(nodes[-1], nodes[-1])]
        )
    )
    assert rows(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize(("sources", "broadcast_limit"), [(20, 1000), (30, 0)])
def test_pagerank_matches_power_iteration(spark, monkeypatch, sources, broadcast_limit):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_SCORES", broadcast_limit)
    rng, nodes = Random(7), range(30)
    weights = {
        (source, rng.choice([0, *nodes[:25]])): rng.randint(1, 9)
        for source in [*range(sources)] * 3
    }
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 30)
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes if not out_weights[node]) / 30
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 30 + 0.85 * contributions[node] for node in nodes}

    edges_df = frame(
        spark,
        "source int, target int, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = pagerank.pagerank(
        frame(spark, "node int", [(node,) for node in nodes]), edges_df, iterations=7
    )
    assert_same_rows(ranks_df.collect(), scores.items())


def test_tiled_join_distributes_skewed_key_and_preserves_all_matches(spark):
    left_df = spark.range(6000).selectExpr("if(id < 4000, 0, id) AS key", "id AS one")
    right_df = spark.range(5000).selectExpr(
        "if(id < 4000, 0, id) AS key", "id AS other"
    )
    joined_df = tiles.tiled_join(left_df, right_df, ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 * 4000 + 1000
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_similarity_join_skips_near_duplicates_within_group(spark):
    # Comparing all pairs within the large group would take five billion comparisons.
    words_expr = "sort_array(split(concat('a b c d e f g h i ', id), ' ')) AS words"
    items_df = spark.range(100_001).selectExpr(
        "int(id = 0) AS group", words_expr, "id AS item"
    )
    assert find_similar_across_groups(items_df, Fraction(4, 5)).count() == 100_000


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(Fraction(4, 5), 3), (Fraction(1, 2), 1000)]
)
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold, tile_rows):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    rng = Random(8)
    items = [
        (n % 3, sorted(rng.sample("abcdefghijkl", rng.randrange(12))), n)
        for n in range(250)
    ]
    expected = [
        (left[2], right[2], len(intersection) / len(union))
        for left, right in combinations(items, 2)
        for intersection, union in [
            (set(left[1]) & set(right[1]), set(left[1]) | set(right[1]))
        ]
        if left[0] != right[0]
        and intersection
        and len(intersection) >= threshold * len(union)
    ]
    pairs_df = find_similar_across_groups(
        frame(spark, "group int, words array<string>, item int", items), threshold
    )
    assert_same_rows(
        pairs_df.select(
            F.least("one", "other"), F.greatest("one", "other"), "similarity"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("min_baskets", "masked", "listed"),
    [(1, 5, 256), (3, 5, 11), (3, 70, 2), (3, 1024, 256)],
)
def test_frequent_pairs_match_brute_force_for_all_basket_sizes(
    spark, monkeypatch, min_baskets, masked, listed
):
    limits = {
        "SMALL_BASKET": 2,
        "TILE_ITEMS": 4,
        "MASKED_BASKETS": masked,
        "LISTED_BASKETS": listed,
    }
    for name, value in limits.items():
        monkeypatch.setattr(cooccurrence, name, value)
    rng = Random(9)
    baskets = [
        rng.sample(range(150), rng.choice([1, 2, 2, 3, 9, 12, 40])) for _ in range(200)
    ] + [range(150)]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = defaultdict(int)
    for basket in baskets:
        for pair in combinations(sorted(basket), 2):
            pair_counts[pair] += 1
    items_df = frame(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(find_frequent_pairs(items_df, min_baskets).collect(), expected)


def test_infrequent_pairs_in_many_large_baskets_are_pruned_before_shuffle(spark):
    rng = Random(10)
    baskets = [rng.sample(range(4000), 40) for _ in range(1500)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    items_df = frame(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    with patch.object(
        type(items_df), "groupBy", autospec=True, side_effect=type(items_df).groupBy
    ) as group_by_spy:
        pairs_df = find_frequent_pairs(items_df, 3)
    assert rows(pairs_df, "item_a", "item_b", "baskets") == expected
    assert (
        group_by_spy.call_args.args[0].count() == len(expected) < len(pair_counts) / 100
    )


def test_very_large_baskets_are_counted_without_enumerating_pairs(spark):
    # Each of the two large baskets contains five billion pairs.
    items_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L, id div 2)) AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(items_df, 3)
    assert rows(
        pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    ) == [(1, 3, 50_000)]
