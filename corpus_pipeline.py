"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` is the
directory of exported tables. All stages except the last preserve the input schema, including extra columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import stored
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.host_quality import drop_low_quality
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.queries import read_table, tokenize_documents
from tillhouse.llm.secret_scan import BlobLedger, redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped as too short. Documents without a source are evaluated on their text alone.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Duplicate rows are reduced to one. Null IDs sort last, and a text without words forms its own group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(docs, BlobLedger.temporary(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and decoded text. Null texts have no IDs."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
