"""Exact co-occurrence counts for item pairs that meet a minimum support (number of shared baskets).

Infrequent items are pruned first. Pairs from small baskets are then enumerated and aggregated directly. Large baskets
produce too many pairs for that, so they are handled differently:

* Each item has a bitmask of the largest baskets containing it and an overflow list of its other large baskets, so a
  pair's support in large baskets can be computed from any one co-occurrence.
* A pair that also occurs in a small basket is emitted there. A large basket therefore emits a pair only if it is
  frequent in large baskets alone and this is the last large basket containing it. Infrequent pairs from large baskets
  are filtered out before the shuffle.
* That last basket cannot be among an item's ``min_support - 1`` largest, so the item is skipped in those. The cost of
  one or two very large baskets is therefore linear in their size.
* The remaining items are split into tiles, and each pair of tiles is an independent, bounded unit of work.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize, materialize_with_metric

SMALL_BASKET = 32
TILE_ITEMS = 512

# Number of largest baskets covered by the bitmasks. Wider masks would generate code too long for the JVM to compile.
MASKED_BASKETS = 1024

# Maximum overflow list length. An item above this limit is so frequent that its list would be copied to most rows.
# It gets no list, and its pairs in overflow baskets are counted individually, as in small baskets.
LISTED_BASKETS = 256


def find_frequent_pairs(basket_items_df: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs (``item_a`` < ``item_b``) with support counts ``baskets``, ``baskets_a`` and ``baskets_b``.

    ``basket_items_df`` must contain distinct (``basket``, ``item``) rows and should be stored or materialized.
    """
    basket_counts = F.struct(F.count("place"), F.count("*"))
    large_baskets_df, (masked_count, large_count) = materialize_with_metric(
        _find_large_baskets(basket_items_df), basket_counts
    )
    masks = (
        _BasketBitmasks(masked_count)
        if masked_count == large_count
        else _BasketBitmasksWithOverflow(masked_count)
    )
    basket_items_df = lookup_join(basket_items_df, large_baskets_df, "basket")
    items = basket_items_df.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.get(F.sort_array(F.collect_list("place")), min_support - 1).alias(
            "first_place"
        ),
        *masks.of_places(),
    )
    items = materialize(
        masks.completed(items.filter(F.col("baskets") >= min_support), basket_items_df)
    )
    pruned_df = lookup_join(basket_items_df, items, "item", "inner")

    pairs_df = _generate_pairs_by_tile(
        pruned_df.filter(F.isnull("place") | (F.col("place") >= F.col("first_place"))),
        masks,
    )
    candidates_df = pairs_df.filter(
        masks.miss_basket() | (masks.meet_no_later() & (masks.shared() >= min_support))
    )
    item_structs = [
        F.struct(
            F.col(f"{side}_item").alias("item"),
            F.col(f"{side}_baskets").alias("baskets"),
        )
        for side in "ab"
    ]
    item_a = F.least(*item_structs)
    item_b = F.greatest(*item_structs)
    pair_counts_df = candidates_df.groupBy(
        item_a["item"].alias("item_a"),
        item_b["item"].alias("item_b"),
        item_a["baskets"].alias("baskets_a"),
        item_b["baskets"].alias("baskets_b"),
    ).agg((F.max(masks.shared()) + F.count_if(masks.miss_basket())).alias("baskets"))
    frequent_pairs_df = pair_counts_df.filter(F.col("baskets") >= min_support)
    return frequent_pairs_df.select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b"
    )


class _BasketBitmasks:
    """Membership bitmasks with one bit per basket rank (``place``), stored in the 64-bit columns named in ``words``."""

    def __init__(self, basket_count: int):
        self.words = [f"word{i}" for i in range(max(math.ceil(basket_count / 64), 1))]

    def completed(self, items: DataFrame, basket_items_df: DataFrame) -> DataFrame:
        """Return ``items`` unchanged. Subclasses add any columns they need besides the bitmasks."""
        return items

    def carried(self) -> dict[str, Column]:
        """Return the per-item membership columns to include in a tile."""
        return {word: F.zeroifnull(word) for word in self.words}

    def miss_basket(self) -> Column:
        """Check whether the current row's basket is excluded from the ``shared`` count."""
        return F.isnull("place")

    def of_places(self) -> list[Column]:
        """Return aggregate expressions that build a bitmask from a group's basket ranks."""
        bit_exprs = (
            f"if(place div 64 = {i}, shiftleft(1L, place % 64), 0)"
            for i in range(len(self.words))
        )
        return [
            F.bit_or(F.expr(bit_expr)).alias(word)
            for word, bit_expr in zip(self.words, bit_exprs)
        ]

    def of_later_places(self) -> dict[str, Column]:
        """Return the bitmask of all baskets ranked after the current row's basket."""
        return {
            f"later_{word}": F.expr(
                f"if(place div 64 = {i}, shiftleft(-2L, place % 64), if(place < {64 * i}, -1, 0))"
            )
            for i, word in enumerate(self.words)
        }

    def shared(self) -> Column:
        """Count the masked baskets that contain both items of a pair."""
        return F.expr(
            " + ".join(f"bit_count(a_{word} & b_{word})" for word in self.words)
        )

    def meet_no_later(self) -> Column:
        """Check that no masked basket ranked after the current one contains both items of a pair."""
        return (
            F.expr(
                " | ".join(
                    f"(a_{word} & b_{word} & later_{word})" for word in self.words
                )
            )
            == 0
        )


class _BasketBitmasksWithOverflow(_BasketBitmasks):
    """Adds a per-item overflow ``list`` of unmasked large baskets and a 64-bit ``hint`` that prefilters overlaps."""

    def completed(self, items: DataFrame, basket_items_df: DataFrame) -> DataFrame:
        overflow_df = basket_items_df.filter(F.isnotnull("size") & F.isnull("place"))
        eligible_items_df = (
            overflow_df.groupBy("item").count().filter(F.col("count") <= LISTED_BASKETS)
        )
        overflow_lists_df = (
            lookup_join(overflow_df, eligible_items_df, "item", "left_semi")
            .groupBy("item")
            .agg(
                F.collect_list("basket").alias("list"),
                F.bit_or(F.expr("shiftleft(1L, int(xxhash64(basket) & 63))")).alias(
                    "hint"
                ),
            )
        )
        return items.join(overflow_lists_df, "item", "left")

    def carried(self) -> dict[str, Column]:
        return super().carried() | {"list": F.col("list"), "hint": F.zeroifnull("hint")}

    def miss_basket(self) -> Column:
        return super().miss_basket() & (
            F.isnull("size") | F.isnull("a_list") | F.isnull("b_list")
        )

    def shared(self) -> Column:
        return super().shared() + F.expr(
            "if(a_hint & b_hint = 0, 0, size(array_intersect(a_list, b_list)))"
        )

    def meet_no_later(self) -> Column:
        # Overflow baskets sort after all masked baskets, ordered by basket ID.
        last_overflow_basket = F.expr(
            "if(a_hint & b_hint = 0, NULL, array_max(array_intersect(a_list, b_list)))"
        )
        return super().meet_no_later() & F.coalesce(
            last_overflow_basket == F.col("basket"), F.lit(True)
        )


def _find_large_baskets(basket_items_df: DataFrame) -> DataFrame:
    """Return each large basket's ``size`` and, for masked baskets, its rank as ``place`` (0 is the largest)."""
    large_baskets_df = (
        basket_items_df.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > SMALL_BASKET)
    )
    top_baskets_df = large_baskets_df.orderBy(F.desc("size"), F.desc("basket")).limit(
        MASKED_BASKETS
    )
    sorted_df = top_baskets_df.agg(
        F.sort_array(F.collect_list(F.struct("size", "basket")), asc=False).alias(
            "largest"
        )
    )
    return large_baskets_df.join(
        sorted_df.select(F.posexplode("largest.basket").alias("place", "basket")),
        "basket",
        "left",
    )


def _generate_pairs_by_tile(
    basket_items_df: DataFrame, masks: _BasketBitmasks
) -> DataFrame:
    """Generate one row per item pair in each basket, with item columns prefixed ``a_`` and ``b_``."""
    tile_count = F.coalesce(F.ceil(F.col("size") / TILE_ITEMS), F.lit(1))
    item_struct = F.struct(
        "item", "baskets", *[expr.alias(name) for name, expr in masks.carried().items()]
    )
    partition_keys = ["basket", "a_tile", "b_tile"]
    pairs_df = (
        basket_items_df.withColumn("tile", F.pmod(F.xxhash64("item"), tile_count))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .withColumns(
            {
                "a_tile": F.least("tile", "partner"),
                "b_tile": F.greatest("tile", "partner"),
            }
        )
        # Use a fixed partition count: the input may be small, but each tile pair fans out into many comparisons.
        .repartition(
            get_shuffle_partitions(basket_items_df.sparkSession), *partition_keys
        )
        .groupBy(*partition_keys, "size", "place")
        .agg(
            *[
                F.collect_list(
                    F.when(F.col("tile") == F.col(f"{side}_tile"), item_struct)
                ).alias(side)
                for side in "ab"
            ]
        )
        .withColumns(masks.of_later_places())
    )
    for side in "ab":
        prefixed_cols = [
            f"{side}_{name}" for name in ("item", "baskets", *masks.carried())
        ]
        pairs_df = pairs_df.select("*", F.inline(side).alias(*prefixed_cols))
    return pairs_df.filter(
        (F.col("a_tile") != F.col("b_tile")) | (F.col("a_item") < F.col("b_item"))
    )
