"""Audits of the raw files and of the collectors that produce them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import field_types
from tillhouse.ingest.responses import run_health, with_price, with_product_items
from tillhouse.operators.frames import filter_not_null, union_all
from tillhouse.sources.raw_zone import (
    ALL_SOURCES,
    JSON_SOURCES,
    RawSource,
    RawZone,
    parse_records,
)


def raw_schema_drift(raw: RawZone) -> DataFrame:
    """Count accepted records per top-level field and JSON type, and flag whether the field is in the bronze schema."""

    def extract_fields(source: RawSource) -> DataFrame:
        accepted = filter_not_null(parse_records(raw.pieces(source), source), "record")
        return accepted.select(
            "file_path", "modified_at", F.inline(field_types(F.col("text")))
        ).withColumns(
            {
                "data_source": F.lit(source.name),
                "is_declared": F.col("field_name").isin(source.schema.names),
            }
        )

    group_cols = ["data_source", "field_name", "json_type"]
    return (
        union_all(map(extract_fields, JSON_SOURCES))
        .groupBy(*group_cols, "is_declared")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.min("modified_at").alias("first_seen"),
        )
        .select(*group_cols, "records", "files", "first_seen", "is_declared")
    )


def raw_file_audit(raw: RawZone) -> DataFrame:
    """List each raw file with its matching source, if any, its valid and invalid record counts, and a status."""
    records = union_all(
        parse_records(raw.pieces(source), source).select(
            "file_path", F.col("record").isNotNull().alias("is_good")
        )
        for source in ALL_SOURCES
    )
    is_valid = F.col("is_good")
    counts = records.groupBy("file_path").agg(
        F.count_if(is_valid).alias("good"), F.count_if(~is_valid).alias("bad")
    )
    data_source = F.coalesce(
        *[
            F.when(source.matches(F.col("file_path")), source.name)
            for source in ALL_SOURCES
        ]
    )
    files = (
        raw.files()
        .join(counts, "file_path", "left")
        .select(
            "file_path",
            data_source.alias("data_source"),
            "size_bytes",
            F.zeroifnull("good").alias("good_records"),
            F.zeroifnull("bad").alias("bad_records"),
        )
    )
    has_valid = F.col("good_records") > 0
    has_invalid = F.col("bad_records") > 0
    status = (
        F.when(F.isnull("data_source"), "ignored")
        .when(has_valid & has_invalid, "partial")
        .when(has_valid, "ok")
        .when(has_invalid, "broken")
        .otherwise("empty")
    )
    return files.withColumn("status", status)


def crawl_run_health(
    search_responses: DataFrame, price_responses: DataFrame
) -> DataFrame:
    """Report failed requests, empty responses and yield for each product crawler and price tracker run."""
    jobs = {
        "search": with_product_items(search_responses),
        "price": with_price(price_responses),
    }
    return union_all(
        run_health(responses).select(F.lit(job).alias("job_name"), "*")
        for job, responses in jobs.items()
    )
