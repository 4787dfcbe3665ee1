"""Queries that run each corpus operator with production settings on exported tables and return a flat report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe_encoding import encode_documents
from tillhouse.llm.corpus import doc_id
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.host_quality import evaluate_quality
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.license_scan import scan_licenses
from tillhouse.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tillhouse.session import configure_session

TOKENIZER_NAME = "word_bpe_49k.json"
SHARDS = 40

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), BlobLedger.temporary(spark)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    counts = [
        F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(_format_spans(filter_secrets(*base_kinds), "kind"), 256).alias(
        "base_sha256"
    )
    return scanned.select(
        doc_id(),
        *counts,
        digest,
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, flagged ``held_out``, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(doc_id().cast("string")) % 3 == 1
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it and its host pass all rules."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (F.col("too_short") | F.col("repetitive")).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_columns, base_failed, "kept", "host_rate", "host_blocked"
    )


def bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to a tree model trained on the pages those rules label."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their spans as ``license:start:end``, and the highest template coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        _format_spans(F.col("matches"), "license").alias("spans"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. Sharding is by row count, not by key, so ``grown_shard`` is null."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as repeats of earlier 20-word windows, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched item count and contamination flag."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return the ``bpe_encoding`` report plus the token ``ids``, using the tokenizer in ``$TOKENIZER_DIR``."""
    return encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
