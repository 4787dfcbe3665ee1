"""The probability that a customer orders again in the coming period."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.gold import CALENDAR_END, CALENDAR_START
from tillhouse.operators.frames import filter_not_null
from tillhouse.storage.scratch import materialize_with_metric

log = logging.getLogger(__name__)

HISTORY_CUTOFF = date(2025, 9, 30)

# The model learns from this many earlier periods, each seen from the day before it began.
TRAINING_PERIODS = 2

# Order days are also counted with weights that halve every so many days.
HALF_LIVES = (30, 90, 270)


def customer_snapshots(
    order_days: DataFrame, cutoffs: list[date], horizon: timedelta
) -> DataFrame:
    """Each buyer's ``features`` as of each ``cutoff``, and whether they ``bought_again`` within ``horizon``."""
    days = order_days.withColumn("cutoff", F.explode(F.lit(cutoffs)))
    days = days.withColumn("ago", F.datediff("cutoff", "date_key"))
    ago = F.when(F.col("ago") >= 0, F.col("ago"))
    recency = F.min(ago)
    tenure = F.max(ago)
    visits = F.count(ago)
    usual_gap = (tenure - recency + horizon.days) / F.greatest(visits, F.lit(1))
    recent_visits = [F.sum(F.pow(0.5, ago / half_life)) for half_life in HALF_LIVES]
    features = [
        F.log1p(value)
        for value in (recency, tenure, visits, recency / usual_gap, *recent_visits)
    ]
    snapshots = days.groupBy("user_id", "cutoff").agg(
        F.sum(F.when(F.col("ago") >= 0, F.col("orders"))).alias("past_orders"),
        F.bool_or(F.col("ago").between(-horizon.days, -1)).alias("bought_again"),
        F.array(*features).alias("features"),
    )
    return filter_not_null(snapshots, "past_orders")


def repeat_purchase_scores(
    fact_orders: DataFrame,
    first: date = CALENDAR_START,
    history_through: date = HISTORY_CUTOFF,
    predicted_through: date = CALENDAR_END,
) -> DataFrame:
    """Every buyer's ``probability`` of ordering between the end of the history and ``predicted_through``.

    A logistic regression learns from equally long periods inside the history. Later facts only tell
    ``bought_again``, against which the area under the ROC curve is logged.
    """
    horizon = predicted_through - history_through
    facts = filter_not_null(fact_orders, "user_id").filter(
        F.col("date_key").between(first, predicted_through)
    )
    order_days = facts.groupBy("user_id", "date_key").agg(F.count("*").alias("orders"))
    cutoffs = [
        history_through - periods * horizon for periods in range(TRAINING_PERIODS + 1)
    ]

    is_training = F.col("cutoff") < history_through
    snapshots = customer_snapshots(order_days, cutoffs, horizon)
    snapshots, examples = materialize_with_metric(snapshots, F.count_if(is_training))
    snapshots = snapshots.withColumn("label", F.col("bought_again").cast("double"))
    log_odds = _fit_log_odds(snapshots.filter(is_training)) if examples else F.lit(0.0)
    scored = snapshots.filter(~is_training).withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )

    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored
    )
    log.info("repeat purchase scores have an area of %.4f under the ROC curve", area)
    return scored.select("user_id", "past_orders", "bought_again", "probability")


def _fit_log_odds(examples: DataFrame) -> Column:
    """The fitted model as a plain expression of ``features``, so that scoring runs in generated code."""
    vectors = examples.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    terms = (
        F.col("features")[at] * float(weight)
        for at, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
