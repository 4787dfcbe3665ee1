"""Incremental secret scanning: each distinct text is scanned once per rule version.

A file history mostly repeats the same content across paths and revisions. Each text is therefore treated as a blob,
content-addressed by SHA-256, and a ledger records which rule versions have scanned each blob and their findings. A run
scans only the (blob, rule version) pairs missing from the ledger, so new revisions need only their new content scanned
and a changed rule needs one pass of that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import (
    content_hash,
    map_blocks,
    prepare_workers,
    stored,
    sanitized_text,
)
from tillhouse.llm.sparse_joins import sparse_lookup, split_by_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.sizing import estimate_bytes, repartition_for_parsing
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import Table

LEDGER_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<rule_version: string, start: int, end: int>>"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of ``pattern`` whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @cached_property
    def version(self) -> str:
        """A fingerprint of the rule, covering every field that could affect its findings."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets, in code points, of each full match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# A private key matches through its END line, regardless of indentation, quoting or escaping. A truncated key matches to
# the end of its Base64. The END search stops at the next five dashes, so it stays linear with many BEGIN lines.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_TERMINATED_KEY_BODY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_BODY = r"(?:[A-Za-z0-9+/=\\]++|[\r\n][ \t]*+)*+"

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_TERMINATED_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


class BlobLedger:
    """A log of completed scans, stored in a folder shared by all executors. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(LEDGER_SCHEMA)
        self.scans = Table(
            spark,
            HadoopFileSystem(spark, folder),
            f"{folder}/scans",
            f"{folder}/_workspace",
            schema,
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "BlobLedger":
        """Create an empty ledger scoped to the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "ledger"))

    def per_blob(self, column: str) -> DataFrame:
        """Aggregate ``rule_versions`` or ``findings`` by blob across all runs, omitting blobs that have none."""
        scans = self.scans.read_or_empty().filter(F.size(column) > 0)
        return scans.groupBy("blob").agg(F.flatten(F.collect_set(column)).alias(column))

    def record(self, scans: DataFrame) -> None:
        """Atomically append the scans of one run."""
        self.scans.append_once(scans, uuid4().hex)


def scan_secrets(
    docs: DataFrame,
    ledger: BlobLedger,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` column of ``docs``, update ``ledger`` and return each row's secrets.

    Returns one row per input row: the identifying ``path_columns``, ``blob`` and ``secrets``, an array of ``kind``,
    ``start`` and ``end`` (code point offsets, end exclusive) sorted by start and then by the order of ``rules``.

    A null text is treated as the empty blob and has no secrets. Texts are never truncated. Paths may be null or
    duplicated, and identical texts get identical results. Other columns are ignored; empty input gives empty output.
    """
    texts = docs.select(F.struct(*path_columns).alias("path"), sanitized_text())
    texts = texts.withColumn("blob", content_hash(F.col("text")))
    references = stored(texts.drop("text"))
    current_versions = F.array(*[F.lit(rule.version) for rule in rules]).cast(
        "array<string>"
    )

    pending_scans = stored(_get_pending_scans(references, ledger, current_versions))
    top_rule_sets = (
        pending_scans.groupBy("rule_versions")
        .count()
        .orderBy(F.desc("count"), "rule_versions")
        .take(2)
    )
    if any(row.rule_versions for row in top_rule_sets):
        # Most texts have the same pending rules (all, none or a changed one), so only the exceptions need a join.
        default_versions = F.lit(top_rule_sets[0].rule_versions).cast("array<string>")
        to_scan = repartition_for_parsing(
            texts.select(_blob_reference(), "text"), estimate_bytes(docs)
        )
        to_scan = sparse_lookup(
            to_scan,
            pending_scans.filter(F.col("rule_versions") != default_versions),
            "holding",
        )
        to_scan = to_scan.select(
            "holding.blob",
            "text",
            F.coalesce("rule_versions", default_versions).alias("rule_versions"),
        )
        scan_block = partial(_scan, {rule.version: rule for rule in rules})
        ledger.record(
            map_blocks(
                to_scan.filter(F.size("rule_versions") > 0), scan_block, LEDGER_SCHEMA
            )
        )

    findings = F.coalesce("findings", F.array())
    results = lookup_join(references, ledger.per_blob("findings"), "blob")
    return results.select(
        "path.*",
        "blob",
        _filter_current_findings(findings, current_versions).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each secret span in ``text`` with ``REDACTED``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged. If an ``n_chars`` column exists, it is recomputed for redacted rows. Texts without
    secrets, including nulls, are unchanged.
    """
    flagged = scan_secrets(docs, ledger, rules=rules).filter(F.size("secrets") > 0)
    secrets = stored(flagged.select("blob", "secrets").distinct())
    keyed_docs = docs.select(
        F.struct("*").alias("document"), content_hash(sanitized_text()).alias("blob")
    )
    candidates, clean_docs = split_by_keys(keyed_docs, secrets, "blob")
    prepare_workers(docs.sparkSession)
    # Send only the texts that contain secrets to the Python UDF.
    text_to_redact = F.when(
        F.col("secrets").isNotNull(), F.make_valid_utf8("document.text")
    )
    redacted_text = F.udf(_redact_spans, "string", useArrow=True)(
        text_to_redact, "secrets.start", "secrets.end"
    )
    document = F.col("document").withField(
        "text", F.coalesce("cleaned", "document.text")
    )
    if "n_chars" in docs.columns:
        length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    redacted = (
        lookup_join(candidates, secrets, "blob")
        .withColumn("cleaned", redacted_text)
        .select(document.alias("document"))
    )
    return clean_docs.select("document").union(redacted).select("document.*")


def _blob_reference() -> Column:
    """Build the ``holding`` join key, which identifies a blob reference by blob and path hash."""
    return F.struct("blob", F.xxhash64("path").alias("holder")).alias("holding")


def _get_pending_scans(
    references: DataFrame, ledger: BlobLedger, current_versions: Column
) -> DataFrame:
    """Return the pending ``rule_versions`` per ``holding``, assigning each blob's missing versions to one path only."""
    blob_refs = (
        references.select(_blob_reference())
        .distinct()
        .withColumn("blob", F.col("holding.blob"))
    )
    blobs = references.groupBy("blob").agg(
        F.min(_blob_reference()["holder"]).alias("first")
    )
    blob_refs = lookup_join(
        blob_refs,
        blobs.join(ledger.per_blob("rule_versions"), "blob", "left"),
        "blob",
        "inner",
    )
    to_skip = F.when(
        F.col("holding.holder") == F.col("first"),
        F.coalesce("rule_versions", F.array()),
    ).otherwise(current_versions)
    return blob_refs.select(
        "holding", F.array_except(current_versions, to_skip).alias("rule_versions")
    )


def _scan(rules: dict[str, Rule], block: pa.RecordBatch) -> list:
    findings = [
        [
            (version, *span)
            for version in versions
            for span in rules[version].spans(text)
        ]
        for text, versions in zip(
            block["text"].to_pylist(), block["rule_versions"].to_pylist()
        )
    ]
    return [block["blob"], block["rule_versions"], findings]


def _filter_current_findings(findings: Column, current_versions: Column) -> Column:
    """Return the findings of ``current_versions``, labelled by rule kind and sorted by start, then rule order."""

    def add_sort_keys(finding: Column) -> Column:
        version = finding["rule_version"]
        kind = F.regexp_replace(version, "@[0-9a-f]+$", "")
        secret = F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )
        return F.struct(
            finding["start"],
            F.array_position(current_versions, version).alias("rank"),
            secret.alias("secret"),
        )

    return F.sort_array(
        F.filter(
            F.transform(findings, add_sort_keys), lambda finding: finding["rank"] > 0
        )
    )["secret"]


def _redact_spans(
    text: str | None, starts: Sequence[int], ends: Sequence[int]
) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for start, end in zip(starts, ends):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
