"""Document quality rules and host-level blocking.

If nearly all of a host's documents fail a rule, its other documents are unlikely to be useful. Raw failure rates would
block small hosts on sampling noise, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    map_blocks,
    row_key,
    stored,
    select_texts,
    to_utf8_bytes,
)
from tillhouse.llm.sparse_joins import exclude_keys
from tillhouse.llm.words import TextBuffer, Words, get_duplicate_masks, salt_hashes
from tillhouse.operators.lookup import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
UTF8_CONTINUATION_PATTERN = r"[\x80-\xBF]"
REPEAT_WINDOW = 3

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    To be blocked, a host must exceed ``max_host_failure_rate`` by ``deviations`` standard deviations.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.75
    deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over ``METRIC_COLUMNS``."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
        }


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, and mark a document as kept if it passes every rule and its host is not blocked.

    Returns one row per input row: ``doc_id``, ``row_key``, ``host``, the ``METRIC_COLUMNS``, a flag per rule,
    ``host_rate``, ``host_blocked`` and ``kept``. Words are runs of characters other than ASCII whitespace. Lines count
    if they contain a word, and are duplicates if they equal an earlier line. Repeat words are those in a word trigram
    that occurs more than once in the text.

    A null or empty text has all-zero metrics and is too short. Texts are never truncated. Hosts are read from
    ``host_col``, trimmed and lowercased; a row with a null or blank host is checked against the document rules only
    and has a null ``host_rate``. A value exactly at a threshold passes. Ids may be null, and duplicate rows each count
    towards their host. Other columns are ignored; empty input returns no rows.
    """
    schema = "row_key struct<doc_id: long, text_hash: long>, host string, " + ", ".join(
        f"{m} long" for m in METRIC_COLUMNS
    )
    metrics = stored(
        map_blocks(
            select_texts(docs, row_key(), _normalize_host(host_col)),
            _compute_metrics,
            schema,
        )
    )
    metrics = metrics.withColumns(rules.failures()).withColumn(
        "failed", F.greatest(*rules.failures())
    )
    host_stats = evaluate_hosts(metrics, rules).select(
        "host", "host_rate", "host_blocked"
    )
    evaluated_docs = lookup_join(metrics, host_stats, "host").fillna(
        {"host_blocked": False}
    )
    is_accepted = ~F.col("failed") & ~F.col("host_blocked")
    return evaluated_docs.select("row_key.doc_id", "*", is_accepted.alias("kept")).drop(
        "failed"
    )


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``evaluate_quality`` rejects, preserving all columns."""
    rejected_keys = (
        evaluate_quality(docs, host_col, rules)
        .filter(~F.col("kept"))
        .select(F.struct("row_key", "host"))
    )
    return exclude_keys(
        docs, F.struct(row_key(), _normalize_host(host_col)), rejected_keys
    )


def evaluate_hosts(rule_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's document count, per-rule and total failures, smoothed ``host_rate`` and ``host_blocked``.

    A host is blocked if the lower credible bound of its failure rate exceeds both the threshold and the prior mean.
    """
    failure_counts = [
        F.count_if(name).alias(name) for name in [*rules.failures(), "failed"]
    ]
    docs_with_host = rule_results.filter(F.col("host").isNotNull())
    host_stats = stored(
        docs_with_host.groupBy("host").agg(
            F.count("*").alias("documents"), *failure_counts
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(host_stats)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failed") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.deviations * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > max(rules.max_host_failure_rate, prior_mean)
    return host_stats.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior on host failure rates by the method of moments.

    Hosts are weighted equally, so the largest host cannot dominate the prior that it is evaluated against.
    """
    rate = F.col("failed") / F.col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not variance or sampling_noise >= 1:
        return mean or 0.0, max_strength
    # Overdispersion: the variation in observed rates beyond what sampling noise alone would explain.
    dispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(dispersion, 1 / (max_strength + 1)) - 1)


def _normalize_host(host_col: str) -> Column:
    return F.nullif(F.lower(F.trim(F.col(host_col).cast("string"))), F.lit("")).alias(
        "host"
    )


def _compute_metrics(block: pa.RecordBatch) -> list:
    texts = TextBuffer(to_utf8_bytes(block))
    words = Words(texts)
    word_bytes = np.bincount(
        words.rows, words.ends - words.starts, block.num_rows
    ).astype(np.int64)
    word_chars = word_bytes - texts.count(
        np.flatnonzero(texts.matching(UTF8_CONTINUATION_PATTERN))
    )
    n_symbols = texts.count(np.flatnonzero(texts.matching(SYMBOL_PATTERN)))

    line_ends = np.flatnonzero(texts.bytes == ord("\n"))
    has_word = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_starts = np.append(0, line_ends[:-1] + 1)[has_word]
    line_ends = line_ends[has_word]
    _, is_duplicate = get_duplicate_masks(
        salt_hashes(
            texts.span_hashes(line_starts, line_ends), texts.rows_at(line_starts)
        )
    )

    is_repeated, _ = get_duplicate_masks(
        salt_hashes(words.window_hashes(REPEAT_WINDOW), words.rows)
    )
    in_repeat = words.covered(
        is_repeated & (words.remaining >= REPEAT_WINDOW), REPEAT_WINDOW
    )
    line_counts = [texts.count(line_starts), texts.count(line_starts[is_duplicate])]
    return [
        block["row_key"],
        block["host"],
        words.counts,
        word_chars,
        n_symbols,
        *line_counts,
        words.count(in_repeat),
    ]
