"""Convert product crawler and price tracker responses into timestamped snapshots in the raw zone."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.csv_text import CSV_OPTIONS
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.json_text import object_fields, to_json_object
from tillhouse.functions.parsing import parse_as
from tillhouse.functions.times import format_iso_timestamp
from tillhouse.ingest.responses import (
    run_folder,
    run_health,
    with_price,
    with_product_items,
)
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.raw_zone import PRICE_HEADER, PRICES, PRODUCTS
from tillhouse.storage.lake import Lake
from tillhouse.storage.raw_files import publish_folders, json_array_writer, line_writer
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maps each raw product column to its field name in the search API.
SEARCH_API_FIELDS = {
    "vendor_product_id": "id",
    "title": "name",
    "price": "price",
    "original_price": "original_price",
    "rating_average": "rating_average",
    "review_count": "review_count",
    "image_url": "thumbnail_url",
}


def extract_crawled_products(search_responses: DataFrame) -> DataFrame:
    """Return one raw product record, with its ``run_at``, per item in each successful response. Duplicates are kept."""
    return _explode_product_records(_with_item_fields(search_responses), "run_at").drop(
        "record_id"
    )


def store_product_snapshots(lake: Lake, search_responses: DataFrame) -> DataFrame:
    """Write each crawl run to its own folder as JSON array files, and return per-run health metrics.

    A run with no products writes nothing and is reported as failed. Previously stored runs are not overwritten.
    """
    responses = materialize(
        _with_item_fields(search_responses).withColumn("folder", run_folder())
    )
    folder_sizes = responses.groupBy("folder").agg(
        F.sum("records").alias("folder_size")
    )
    records = _explode_product_records(
        lookup_join(responses, folder_sizes, "folder"), "folder", "folder_size"
    )
    records = records.withColumn("json", to_json_object(*schemas.RAW_PRODUCT.names))
    publish_folders(
        lake, json_array_writer(records), PRODUCTS.folder, "products", "json"
    )
    return _report_run_health("product crawl", responses)


def store_price_history(lake: Lake, price_responses: DataFrame) -> DataFrame:
    """Write each tracking run's prices to its own folder as CSV files, and return per-run health metrics.

    Prices are stored as unvalidated strings. Failed requests do not abort the job, and earlier runs' files are kept.
    """
    responses = materialize(with_price(price_responses))
    prices = filter_not_null(responses, "price").select(
        run_folder(),
        format_iso_timestamp(F.col("run_at"), "+00:00"),
        "vendor",
        "vendor_product_id",
        "price",
    )
    writer = (
        line_writer(prices.toDF("folder", *PRICE_HEADER.split(",")))
        .format("csv")
        .options(header=True, **CSV_OPTIONS)
    )
    publish_folders(lake, writer, PRICES.folder, "prices", "csv")
    return _report_run_health("price tracking", responses)


def require_records(health: DataFrame) -> None:
    """Raise if there are no runs or any run produced no records, so the scheduler can detect the failure and retry."""
    total_runs, failed_runs = health.agg(
        F.count("*"), F.count_if(F.col("status") == "failed")
    ).first()
    if failed_runs or not total_runs:
        raise ValueError(
            f"only {total_runs - failed_runs} of {total_runs} runs brought any records"
        )


def _with_item_fields(search_responses: DataFrame) -> DataFrame:
    fields = F.transform(
        "items", lambda item: object_fields(item, list(SEARCH_API_FIELDS.values()))
    )
    return with_product_items(search_responses).withColumn(
        "items", evaluate_once(fields)
    )


def _explode_product_records(responses: DataFrame, *extra_columns: str) -> DataFrame:
    items = responses.select(
        "response_id",
        *extra_columns,
        "vendor",
        F.posexplode("items").alias("position", "item"),
    )
    fields = [
        parse_as(F.col("item")[api_name], schemas.RAW_PRODUCT[name].dataType).alias(
            name
        )
        for name, api_name in SEARCH_API_FIELDS.items()
    ]
    return items.select(
        F.struct("response_id", "position").alias("record_id"),
        *extra_columns,
        "vendor",
        *fields,
    )


def _report_run_health(job_name: str, responses: DataFrame) -> DataFrame:
    health = run_health(responses)
    for run in health.toLocalIterator():
        level = logging.WARNING if run.status == "failed" else logging.INFO
        summary = f"{run.status}, {run.records} records, {run.failed_requests} of {run.requests} requests failed"
        log.log(level, "%s of %s at %s: %s", job_name, run.vendor, run.run_at, summary)
    return health
