"""Product category classification, trained on the shop's manually labelled titles."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_blank
from tillhouse.functions.words import word_set
from tillhouse.layers.silver import LISTING_KEY, UNKNOWN
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Feature hashing keeps the model size independent of the catalogue size.
NUM_WORD_FEATURES = 1 << 16

# Hold out one in N labelled products, selected by id so that the split is deterministic.
HOLDOUT_MODULUS = 5


def classify_titles(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Train a title classifier on ``examples`` and add ``predicted_category`` and ``confidence`` to ``products``.

    Naive Bayes on title words trains in one pass and is robust to a little label noise. If the title is blank or
    there are no examples, the category is "Unknown" and the confidence is null.
    """
    if examples.isEmpty():
        return products.withColumns(
            {
                "predicted_category": F.lit(UNKNOWN),
                "confidence": F.lit(None).cast("double"),
            }
        )
    # Upper-case first to normalize letters that have two lower-case forms.
    words = word_set(F.upper(F.coalesce("title", F.lit(""))))
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
        ),
        NaiveBayes(smoothing=0.1),
    ]
    training = examples.select(
        F.col("category").alias("known_category"), words.alias("words")
    )
    model = Pipeline(stages=stages).fit(training)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="likeliest", labels=model.stages[0].labels
    )
    has_title = ~is_blank(F.col("title"))
    return label_decoder.transform(
        model.transform(products.withColumn("words", words))
    ).select(
        *products.columns,
        F.when(has_title, F.col("likeliest"))
        .otherwise(UNKNOWN)
        .alias("predicted_category"),
        F.when(has_title, F.array_max(vector_to_array("probability"))).alias(
            "confidence"
        ),
    )


def predict_product_category(
    shop_products: DataFrame, silver_products: DataFrame
) -> DataFrame:
    """Predict a category for every crawled product and log the accuracy on the held-out shop products."""
    labelled = filter_not_null(shop_products, "title", "category")
    is_holdout = F.col("product_id") % HOLDOUT_MODULUS == 0
    predicted = classify_titles(
        labelled.filter(~is_holdout),
        silver_products.select("product_id", "vendor", "title"),
    )
    predicted = materialize(predicted.drop("title"))

    listing_predictions = predicted.withColumnRenamed("product_id", "vendor_product_id")
    holdout = lookup_join(
        labelled.filter(is_holdout), listing_predictions, LISTING_KEY, "inner"
    )
    is_correct = (F.col("predicted_category") == F.col("category")).cast("int")
    log.info(
        "category accuracy is %s on %d held-out products",
        *holdout.agg(F.avg(is_correct), F.count("*")).first(),
    )
    return predicted.drop("vendor")
