"""Licence detection by aligning texts with templates.

A prefilter pairs each document with the templates whose required words it contains, leaving few candidates. Candidate
texts are deduplicated and aligned with their templates around each occurrence of the template's keyword. The matches
are then joined back to all documents.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import content_hash, map_blocks, row_key, stored, select_texts
from tillhouse.llm.license_templates import (
    DEFAULT_TEMPLATES,
    SPELLING_VARIANTS,
    WORD_PATTERN,
    LicenseTemplate,
    normalize_word,
)
from tillhouse.llm.patience import Pair, align_words
from tillhouse.operators.lookup import lookup_join

# Each aligned word offsets this many insertions, so a match can span about this many times its template's length.
INSERTIONS_PER_WORD = 3

MATCH_TYPE = "struct<license: string, start: int, end: int, aligned_words: int, coverage: double>"


class Match(NamedTuple):
    """A licence match at code points ``[start, end)``, with the count and fraction of template words aligned."""

    license: str
    start: int
    end: int
    aligned_words: int
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Find the spans of each text that match at least ``min_coverage`` of a template's words, in order.

    Matching ignores case, punctuation and whitespace. Returns one row per input row: ``doc_id``, ``row_key``,
    ``matches`` (``Match`` structs ordered by position) and ``licenses`` (their sorted distinct names).

    Overlaps are resolved by most aligned words, then highest coverage, then start offset and licence name. Null or
    empty texts have no matches. Texts are never truncated. Ids may be duplicated or null, other columns are ignored,
    and empty input gives empty output.
    """
    schema = "row_key struct<doc_id: long, text_hash: long>, templates array<int>, text string"
    prefiltered = map_blocks(
        select_texts(docs, row_key()),
        partial(_find_candidate_templates, templates),
        schema,
    )
    prefiltered = stored(prefiltered.withColumn("content", content_hash(F.col("text"))))
    candidates = (
        prefiltered.filter(F.col("content").isNotNull()).drop("row_key").distinct()
    )
    matches = map_blocks(
        candidates,
        partial(_find_block_matches, templates, min_coverage),
        f"content binary, matches array<{MATCH_TYPE}>",
    )
    results = lookup_join(prefiltered.select("row_key", "content"), matches, "content")
    results = results.select(
        "row_key.doc_id", "row_key", F.coalesce("matches", F.array()).alias("matches")
    )
    return results.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )


def find_text_matches(
    text: str, templates: Sequence[LicenseTemplate], min_coverage: float
) -> list[Match]:
    """Return the best non-overlapping matches in a text, ordered by start offset."""
    tokens = list(WORD_PATTERN.finditer(text))
    words = [normalize_word(token[0]) for token in tokens]
    matches = [
        Match(
            template.license,
            tokens[pairs[0][0]].start(),
            tokens[pairs[-1][0]].end(),
            len(pairs),
            coverage,
        )
        for template in templates
        for pairs in _find_alignments(words, template)
        if (coverage := len(pairs) / len(template.words)) >= min_coverage
    ]
    covered_mask, selected = bytearray(len(text)), []
    for match in sorted(
        matches,
        key=lambda match: (
            -match.aligned_words,
            -match.coverage,
            match.start,
            match.license,
        ),
    ):
        if not any(covered_mask[match.start : match.end]):
            covered_mask[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _find_alignments(
    words: list[str], template: LicenseTemplate
) -> Iterator[list[Pair]]:
    """Yield the alignments that contain all of the template's required words.

    Each search window contains the keyword at most as often as the template does, so adjacent copies align separately.
    """
    keyword = template.required[0]
    radius = INSERTIONS_PER_WORD * len(template.words)
    positions = [pos for pos, word in enumerate(words) if word == keyword]
    end_limits = chain(positions[template.words.count(keyword) :], repeat(len(words)))
    for prev_pos, pos, end_limit in zip([-1, *positions], positions, end_limits):
        start, end = max(prev_pos + 1, pos - radius), min(end_limit, pos + radius)
        alignment = _trim_outlier_pairs(
            [(start + i, j) for i, j in align_words(words[start:end], template.words)]
        )
        if set(template.required) <= {words[i] for i, _ in alignment}:
            yield alignment


def _trim_outlier_pairs(pairs: list[Pair]) -> list[Pair]:
    """Return the highest-scoring contiguous slice of pairs, dropping outliers where common words matched by chance."""
    best_slice = slice(0)
    best_score = 0
    score = 0
    start = 0
    for index, (pos, _) in enumerate(pairs):
        score -= pos - pairs[index - 1][0] - 1 if index else 0
        if score <= 0:
            score, start = 0, index
        score += INSERTIONS_PER_WORD
        if score > best_score:
            best_slice = slice(start, index + 1)
            best_score = score
    return pairs[best_slice]


def _find_candidate_templates(
    templates: Sequence[LicenseTemplate], block: pa.RecordBatch
) -> list:
    """Find the indexes of the templates whose required words each text contains, and null out texts with none."""
    candidate_indexes, texts = [], []
    for text in block["text"].to_pylist():
        normalized = text.lower()
        for variant, canonical in SPELLING_VARIANTS.items():
            normalized = normalized.replace(variant, canonical)
        contains = cache(normalized.__contains__)
        candidate_indexes.append(
            [
                i
                for i, template in enumerate(templates)
                if all(map(contains, template.required))
            ]
        )
        texts.append(text if candidate_indexes[-1] else None)
    return [block["row_key"], candidate_indexes, texts]


def _find_block_matches(
    templates: Sequence[LicenseTemplate], min_coverage: float, block: pa.RecordBatch
) -> list:
    rows = zip(block["text"].to_pylist(), block["templates"].to_pylist())
    return [
        block["content"],
        [
            find_text_matches(text, [templates[i] for i in indexes], min_coverage)
            for text, indexes in rows
        ],
    ]
