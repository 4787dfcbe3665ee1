"""Parse the vendor API responses that the collectors store as rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.json_text import extract_array_field, object_fields
from tillhouse.functions.times import run_stamp
from tillhouse.sizing import repartition_for_parsing
from tillhouse.storage.raw_files import safe_path_segment

MIN_ERROR_STATUS = 400


def request_succeeded() -> Column:
    """Return whether the request has a non-error HTTP status. Timeouts have a null status and count as failures."""
    return F.coalesce(F.col("http_status") < MIN_ERROR_STATUS, F.lit(False))


def run_folder() -> Column:
    """Build a response's run directory from its vendor and run start timestamp."""
    return F.concat_ws(
        "/", safe_path_segment(F.col("vendor")), run_stamp(F.col("run_at"))
    )


def with_product_items(search_responses: DataFrame) -> DataFrame:
    """Replace the response body with ``items`` (JSON objects in its ``data`` array) and ``records`` (their count)."""
    json_objects = F.filter(
        extract_array_field(F.col("response_body"), "data"),
        lambda item: item.startswith("{"),
    )
    responses = _with_parsed_body(search_responses, "items", json_objects)
    return responses.withColumn("records", F.zeroifnull(F.array_size("items")))


def with_price(price_responses: DataFrame) -> DataFrame:
    """Replace the response body with its top-level ``price`` as a string and ``records`` (1 if present, else 0)."""
    responses = _with_parsed_body(
        price_responses, "price", object_fields(F.col("response_body"), ["price"]).price
    )
    return responses.withColumn("records", F.col("price").isNotNull().cast("int"))


def run_health(responses: DataFrame) -> DataFrame:
    """Aggregate request and record counts per run and derive its status.

    The status is ``failed`` if the run has no records, ``partial`` if any request returned none, and ``ok`` otherwise.
    """
    run_metrics = responses.groupBy("vendor", "run_at").agg(
        F.count("*").alias("requests"),
        F.count_if(~request_succeeded()).alias("failed_requests"),
        F.count_if(request_succeeded() & (F.col("records") == 0)).alias(
            "empty_responses"
        ),
        F.sum("records").alias("records"),
    )
    is_incomplete = F.col("failed_requests") + F.col("empty_responses") > 0
    status = (
        F.when(F.col("records") == 0, "failed")
        .when(is_incomplete, "partial")
        .otherwise("ok")
    )
    return run_metrics.withColumn("status", status)


def _with_parsed_body(
    responses: DataFrame, output_col: str, parse_expr: Column
) -> DataFrame:
    parsed_body = evaluate_once(F.when(request_succeeded(), parse_expr))
    return (
        repartition_for_parsing(responses)
        .withColumn(output_col, parsed_body)
        .drop("response_body")
    )
