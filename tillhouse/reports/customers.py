"""Customer reports: lifetime summaries, RFM scores, cohort retention and identity resolution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.aggregates import orders_and_revenue, sum_columns
from tillhouse.functions.money import coalesce_to_zero, safe_ratio, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.layers.gold import CALENDAR_END, join_calendar
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.storage.scratch import materialize, materialize_with_count

DAY_AFTER_CALENDAR = CALENDAR_END + timedelta(days=1)
RFM_LEVELS = 5
MIN_PHONE_DIGITS = 7


def customer_summary(
    fact_orders: DataFrame, dim_users: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Summarize each user's lifetime orders, revenue, order frequency and most ordered product.

    The calendar join excludes orders with out-of-range timestamps.
    """
    facts = join_calendar(fact_orders, dim_date)
    order_stats = (
        facts.groupBy("user_id", "date_key")
        .agg(
            *orders_and_revenue(),
            F.min("order_time").alias("first"),
            F.max("order_time").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("orders", "revenue"),
            F.count("*").alias("order_days"),
            F.min("first").alias("first_order"),
            F.max("last").alias("last_order"),
        )
    )
    product_stats = (
        filter_not_null(facts, "product_id")
        .groupBy("user_id", "product_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("products"),
            F.min(F.struct(-F.col("count"), "product_id")).product_id.alias(
                "favourite_product"
            ),
        )
    )
    users = dim_users.join(order_stats, "user_id", "left").join(
        product_stats, "user_id", "left"
    )
    return users.select(
        "user_id",
        F.zeroifnull("orders").alias("orders"),
        coalesce_to_zero("revenue").alias("revenue"),
        F.zeroifnull("order_days").alias("order_days"),
        F.zeroifnull("products").alias("products"),
        "first_order",
        "last_order",
        safe_ratio(
            F.datediff("last_order", "first_order"), F.col("order_days") - 1
        ).alias("avg_gap_days"),
        "favourite_product",
    )


def compute_rfm_metrics(
    fact_orders: DataFrame, dim_date: DataFrame, as_of: date = DAY_AFTER_CALENDAR
) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend from orders within the calendar."""
    return (
        join_calendar(filter_not_null(fact_orders, "user_id"), dim_date)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date_key")).alias("recency_days"),
            F.count("*").alias("frequency"),
            coalesce_to_zero(total("total_amount")).alias("monetary"),
        )
    )


def customer_rfm(
    fact_orders: DataFrame, dim_date: DataFrame, as_of: date = DAY_AFTER_CALENDAR
) -> DataFrame:
    """Score each buyer from 1 to 5 by exact quintile of recency, frequency and monetary value. Ties share a score."""
    buyers, buyer_count = materialize_with_count(
        compute_rfm_metrics(fact_orders, dim_date, as_of)
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metrics = {
        name: metric.cast(schemas.MONEY_TOTAL) for name, metric in metrics.items()
    }

    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = materialize(metric_values.groupBy("measure", "merit").count())
    ranked = OrderedGroups(histogram, ["measure"], ["merit"]).total_before(
        histogram, F.col("count"), "worse"
    )
    quintile = F.expr(f"1 + {RFM_LEVELS} * worse div {max(buyer_count, 1)}").alias(
        "level"
    )
    # Collect the lower bound per measure and quintile (at most 15 rows) to avoid three joins back to the buyers.
    thresholds = (
        ranked.groupBy("measure", quintile).agg(F.min("merit").alias("merit")).collect()
    )

    def compute_score(measure: str) -> Column:
        scores = [
            F.when(metrics[measure] >= row.merit, row.level)
            for row in thresholds
            if row.measure == measure
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return buyers.withColumns({measure: compute_score(measure) for measure in metrics})


def cohort_retention(fact_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Compute active users, retention and revenue by sign-up month and months since sign-up."""
    user_cohorts = filter_not_null(dim_users, "created_at").select(
        "user_id", truncate_to_month("created_at").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = fact_orders.groupBy(
        "user_id", truncate_to_month("date_key").alias("month")
    ).agg(total("total_amount").alias("revenue"))
    return (
        activity.join(user_cohorts, "user_id")
        .withColumn(
            "month_offset", F.months_between("month", "cohort_month").cast("int")
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_users"), *sum_columns("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", safe_ratio("active_users", "cohort_size"))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_users",
            "retention",
            "revenue",
        )
    )


def user_identity_clusters(dim_users: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or phone number.

    Return every account with its cluster ID (the minimum user ID in the cluster) and the cluster size.
    """
    email = F.trim("email")
    digits = F.regexp_replace("phone", r"\D", "")
    # Emails contain an @ and phone numbers do not, so the two contact types cannot collide.
    contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    users = materialize(
        dim_users.select("user_id", F.array_compact(contacts).alias("contacts"))
    )

    # Link each user to the minimum user ID sharing the contact, which connects them without generating all pairs.
    user_contacts = users.select("user_id", F.explode("contacts").alias("contact"))
    per_contact = user_contacts.groupBy("contact").agg(
        F.min("user_id").alias("least"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        user_contacts, per_contact.filter(F.col("holders") > 1), "contact", "inner"
    ).select("user_id", "least")

    non_roots = connected_components(edges).toDF("user_id", "cluster_id")
    clustered = users.join(non_roots, "user_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "user_id")
    )
    with_counts = lookup_join(
        clustered, non_roots.groupBy("cluster_id").count(), "cluster_id"
    )
    return with_counts.select(
        "user_id", "cluster_id", (F.zeroifnull("count") + 1).alias("cluster_size")
    )
