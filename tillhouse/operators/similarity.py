"""Exact Jaccard similarity join with prefix, length and position filters (Xiao et al., WWW 2008).

Each set's tokens are sorted by ascending frequency. Two similar sets must then share a token in their prefixes, so
only prefix tokens are used as join keys and frequent tokens outside the prefixes never generate candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.tiles import tiled_join
from tillhouse.storage.scratch import materialize


def find_similar_across_groups(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the unique pairs of items from different groups with a Jaccard similarity of at least ``threshold``.

    ``items`` has a ``group``, a sorted array of distinct ``words`` and an ``item`` of any type. The result has the
    two items as ``one`` and ``other``, and their ``similarity``. Identical sets in a group are compared only once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    set_id = F.unhex(F.sha2(F.to_json(F.struct("group", "words")), 256))
    items = materialize(items.withColumn("set_id", set_id))
    sets_df = items.select("set_id", "group", "words").distinct()

    pairs_df = _generate_candidate_pairs(sets_df, threshold)
    for side in ("one", "other"):
        pairs_df = lookup_join(
            pairs_df,
            sets_df.select("set_id", "words").toDF(f"{side}_id", f"{side}_words"),
            f"{side}_id",
        )
    intersection_size = F.size(F.array_intersect("one_words", "other_words"))
    union_size = F.size("one_words") + F.size("other_words") - intersection_size
    similar_df = pairs_df.filter(
        _meets_min_ratio(intersection_size, threshold, union_size)
    ).withColumn("similarity", intersection_size / union_size)

    left_df, right_df = (
        items.select("set_id", "item").toDF(f"{side}_id", side)
        for side in ("one", "other")
    )
    matched_df = materialize(
        lookup_join(left_df, similar_df, "one_id", "inner").select(
            "one", "other_id", "similarity"
        )
    )
    return tiled_join(matched_df, right_df, ["other_id"]).select(
        "one", "other", "similarity"
    )


def _generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    tokens_df = sets_df.select(
        "set_id",
        "group",
        F.size("words").alias("size"),
        F.explode("words").alias("word"),
    )
    frequency_window = Window.partitionBy("set_id").orderBy("count", "word")
    # Upper bound on the overlap of two sets if this is their first shared token.
    max_overlap = F.col("size") - F.row_number().over(frequency_window) + 1
    prefixes_df = materialize(
        lookup_join(tokens_df, tokens_df.groupBy("word").count(), "word")
        .withColumn("reach", max_overlap)
        .filter(
            (F.col("count") > 1)
            & _meets_min_ratio(F.col("reach"), threshold, F.col("size"))
        )
    )
    # The smaller set of a pair must share a larger fraction of its tokens, so its prefix is even shorter.
    short_prefixes_df = prefixes_df.filter(
        _meets_min_ratio(F.col("reach"), 2 * threshold / (1 + threshold), F.col("size"))
    )

    # Probe only the other groups that contain the token, so near-duplicates within a group are never compared.
    index_entry = F.struct("size", "set_id", "reach")
    index_df = prefixes_df.select(
        "word", F.col("group").alias("host"), index_entry.alias("other")
    )
    group_matches_df = lookup_join(
        short_prefixes_df, index_df.select("word", "host").distinct(), "word", "inner"
    )
    probe_df = group_matches_df.filter(F.col("group") != F.col("host")).select(
        "word", "host", index_entry.alias("one")
    )

    left, right = F.col("one"), F.col("other")
    passes_position_filter = _meets_min_ratio(
        F.least(left.reach, right.reach),
        threshold / (1 + threshold),
        left.size + right.size,
    )
    candidates_df = tiled_join(probe_df, index_df, ["word", "host"]).filter(
        (left < right) & passes_position_filter
    )
    return candidates_df.select(
        left.set_id.alias("one_id"), right.set_id.alias("other_id")
    ).distinct()


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count / total >= min_ratio`` using integer arithmetic, so no pair is lost to rounding."""
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )
