"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import DAY_AFTER_CALENDAR, compute_rfm_metrics
from tillhouse.storage.scratch import materialize_with_metric

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    fact_orders: DataFrame,
    dim_date: DataFrame,
    segments: int = 5,
    as_of: date = DAY_AFTER_CALENDAR,
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, numbered from 0 by ascending centroid monetary value.

    The metrics are log-transformed and standardized so that neither their units nor outliers like resellers dominate.
    """
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    moments = F.array(*[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols])
    rfm, moments = materialize_with_metric(
        compute_rfm_metrics(fact_orders, dim_date, as_of), moments
    )
    if not any(stddev for _, stddev in moments):
        return rfm.withColumn("segment", F.lit(0))

    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    points = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, maxIter=100, tol=0.01, seed=1, solver="row").fit(points)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *rfm.columns, segment_ids[F.col("prediction")].alias("segment")
    )
