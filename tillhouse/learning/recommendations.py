"""Item-to-item product recommendations based on consecutive purchases."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.gold import CALENDAR_END, CALENDAR_START
from tillhouse.operators.frames import filter_not_null, top_n_per_group, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.reports.products import get_purchase_transitions
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2025, 9, 30)

# Minimum share of a product's adjacent purchases for another product to count as related. Weaker links are noise.
MIN_RELATED_SHARE = 0.02

# Added to each product's adjacent purchase count to down-weight the links of rarely purchased products.
SHRINKAGE = 10

PURCHASE_KEY = ["user_id", "product_id"]


def related_products(facts: DataFrame) -> DataFrame:
    """Return the ``related`` products bought directly before or after each product, with their transition ``share``."""
    transitions = get_purchase_transitions(facts).filter(
        F.col("source") != F.col("target")
    )
    symmetric_pairs = transitions.selectExpr(
        "stack(2, source, target, target, source) AS (product_id, related)"
    )
    pair_counts = symmetric_pairs.groupBy("product_id", "related").count()
    totals = pair_counts.groupBy("product_id").agg(F.sum("count").alias("neighbours"))
    share = F.col("count") / (F.col("neighbours") + SHRINKAGE)
    related_pairs = lookup_join(pair_counts, totals, "product_id").filter(
        share >= MIN_RELATED_SHARE
    )
    return related_pairs.select("product_id", "related", share.alias("share"))


def most_popular_unpurchased(purchased: DataFrame, places: int) -> DataFrame:
    """Return each user's top unpurchased products by buyer count, with their 1-based global ``rank``.

    These rank within ``places`` of the top or of a product the user has purchased, so only those ranks are checked.
    """
    popularity = materialize(
        purchased.groupBy("product_id").agg((-F.count("*")).alias("most_first"))
    )
    ranks = OrderedGroups(popularity, [], ["most_first", "product_id"]).total_before(
        popularity, F.lit(1), "ahead"
    )
    ranks = materialize(ranks.select("product_id", (F.col("ahead") + 1).alias("rank")))

    users = purchased.groupBy("user_id").count()
    ranked_purchases = lookup_join(
        lookup_join(purchased, ranks, "product_id"), users, "user_id"
    )
    excluded_ranks = ranked_purchases.filter(
        F.col("rank") <= F.col("count") + places
    ).select("user_id", "rank")
    start_ranks = excluded_ranks.unionByName(
        users.select("user_id", F.lit(0).cast("long").alias("rank"))
    )
    steps = start_ranks.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(places)))
    )
    candidates = steps.groupBy(
        "user_id", (F.col("rank") + F.col("step")).alias("rank")
    ).agg(F.min("step").alias("step"))
    top_unpurchased = top_n_per_group(
        candidates.filter(F.col("step") > 0), ["user_id"], [F.asc("rank")], places
    )
    return lookup_join(top_unpurchased, ranks, "rank", "inner").select(
        *PURCHASE_KEY, "rank"
    )


def compute_hit_rates(
    new_purchases: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Return each recommendation set's hit rate: the share of users in ``new_purchases`` with at least one match."""
    combined = union_all(
        df.select(*PURCHASE_KEY, F.lit(name).alias("by"))
        for name, df in recommendations.items()
    )
    hits = [
        F.max(F.col("by").eqNullSafe(name).cast("int")).alias(name)
        for name in recommendations
    ]
    user_hits = (
        new_purchases.join(combined, PURCHASE_KEY, "left").groupBy("user_id").agg(*hits)
    )
    return (
        user_hits.agg(*[F.avg(name).alias(name) for name in recommendations])
        .first()
        .asDict()
    )


def recommend_products(
    fact_orders: DataFrame,
    first: date = CALENDAR_START,
    trained_through: date = TRAINING_CUTOFF,
    tested_through: date = CALENDAR_END,
    places: int = 10,
) -> DataFrame:
    """Recommend the top ``places`` unpurchased products for every buyer in the training period.

    A product's score is the sum of its transition shares across the user's purchased products. Remaining slots are
    backfilled with unrelated products in order of popularity. Logs the test-period hit rate of the recommendations
    and of a popularity-only baseline.
    """
    facts = filter_not_null(fact_orders, *PURCHASE_KEY)
    train_facts = facts.filter(F.col("date_key").between(first, trained_through))
    purchased = materialize(train_facts.select(PURCHASE_KEY).distinct())
    popular = materialize(most_popular_unpurchased(purchased, places))

    # Popularity scores stay below the minimum related share; a score of -inf excludes already purchased products.
    partial_scores = (
        lookup_join(purchased, related_products(train_facts), "product_id", "inner")
        .select("user_id", "related", "share")
        .union(popular.select(*PURCHASE_KEY, MIN_RELATED_SHARE / (F.col("rank") + 1)))
        .union(purchased.select(*PURCHASE_KEY, F.lit(float("-inf"))))
        .toDF(*PURCHASE_KEY, "score")
    )
    scores = (
        partial_scores.groupBy(PURCHASE_KEY)
        .agg(F.sum("score").alias("score"))
        .filter(F.col("score") > 0)
    )
    top_n = materialize(
        top_n_per_group(
            scores, ["user_id"], [F.desc("score"), F.asc("product_id")], places
        )
    )

    test_facts = facts.filter(
        (F.col("date_key") > trained_through) & (F.col("date_key") <= tested_through)
    )
    new_purchases = (
        test_facts.select(PURCHASE_KEY)
        .distinct()
        .join(purchased, PURCHASE_KEY, "left_anti")
    )
    log.info(
        "hit rates after the training period: %s",
        compute_hit_rates(new_purchases, recommended=top_n, popular=popular),
    )
    return top_n.select("user_id", "place", "product_id", "score")
