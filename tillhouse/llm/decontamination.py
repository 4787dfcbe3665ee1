"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

A benchmark window is a set of word shingles, and a document that contains the window has all of them. At that
threshold the prefix filter needs only one token, so each window is indexed by its rarest shingle in the corpus.
Occurrences of those tokens in the documents are joined to the windows. The token's offset gives the window's start,
the document's length determines whether it fits, and the match is then verified word by word.

Only a Bloom filter of bounded size is broadcast, so the benchmark may be of any size. The only document text that is
shuffled is the few words of context around each occurrence.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.corpus import (
    to_list_array,
    map_blocks,
    row_key,
    stored,
    select_texts,
    to_utf8_bytes,
    sanitized_text,
)
from tillhouse.llm.sparse_joins import exclude_keys
from tillhouse.llm.words import LOWER_ALPHANUMERIC, TextBuffer, Words, concat_ranges
from tillhouse.operators.lookup import lookup_join

# Words per shingle. A shorter window becomes a single shingle of its own length.
SHINGLE_WORDS = 3

PROBE_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, n_words long, "
    "probes array<struct<token: long, place: int, context_start: int, context: string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words from a ``benchmark`` item.

    Words are runs of characters other than ASCII punctuation, control characters and space, with A-Z lowercased. An
    item with fewer words forms one window. Returns one row per input row: ``doc_id``, ``row_key``, ``n_words``,
    ``hit_words`` (the positions of matched words), ``n_hit``, ``item_ids`` (as sorted strings) and ``contaminated``,
    which is true if any words match and they make up at least ``percent`` percent of the document's words.

    A document or item with null or empty text has no words and matches nothing. Texts are never truncated. Documents
    are evaluated on text alone, so ids may be duplicated or null. Item ids are deduplicated; an item with a null id
    still matches but is not listed. Other columns are ignored. An empty benchmark flags no documents, and an empty
    corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(docs)
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    widths = sorted(
        width for (width,) in windows.select("shingle_words").distinct().collect()
    )
    prefixes = stored(_with_rarest_token(windows, texts, widths))
    build_probes = partial(
        _build_probes, BloomFilter(prefixes.select("token")), widths, window_words
    )
    doc_probes = stored(
        map_blocks(texts.select(row_key(), "text"), build_probes, PROBE_SCHEMA)
    )

    expand_spans = partial(
        F.transform,
        f=lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits = (
        _find_occurrences(doc_probes, prefixes)
        .groupBy("row_key")
        .agg(
            F.flatten(expand_spans(F.collect_set(F.struct("start", "length")))).alias(
                "hit_words"
            ),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        )
    )
    doc_hits = doc_probes.drop("probes").join(hits, "row_key", "left")
    doc_hits = doc_hits.withColumns(
        {
            name: F.sort_array(F.array_distinct(F.coalesce(name, F.array())))
            for name in ("hit_words", "item_ids")
        }
    )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    return doc_hits.select(
        "row_key.doc_id",
        "*",
        n_hit.alias("n_hit"),
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    doc_hits = find_contamination(docs, benchmark, window_words, percent)
    return exclude_keys(
        docs, row_key(), doc_hits.filter("contaminated").select("row_key")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows with their words, ordered shingle hashes and source item ids."""
    items = benchmark.select(F.col("item_id").cast("string"), sanitized_text())
    schema = "item_id string, passage string, shingle_words int, tokens array<long>"
    windows = map_blocks(items, partial(_extract_item_windows, window_words), schema)
    words = F.regexp_extract_all("passage", F.lit(LOWER_ALPHANUMERIC), 0).alias("words")
    windows = windows.groupBy(words, "shingle_words", "tokens").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return windows.withColumn("window_id", F.monotonically_increasing_id())


def _with_rarest_token(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Add the ``token`` and ``offset`` of each window's least frequent shingle in ``texts``."""
    shingles = windows.select(
        "window_id", F.posexplode("tokens").alias("offset", "token")
    )
    count_tokens = partial(
        _count_tokens, BloomFilter(shingles.select("token").distinct()), widths
    )
    block_counts = map_blocks(
        texts.select("text"), count_tokens, "token long, count long"
    )
    shingle_counts = lookup_join(
        shingles,
        block_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token",
    )
    rarest = shingle_counts.groupBy("window_id").agg(
        F.min(F.struct(F.zeroifnull("count"), "token", "offset")).alias("rarest")
    )
    return windows.join(rarest, "window_id").select(
        "rarest.token",
        "rarest.offset",
        F.size("words").alias("length"),
        "words",
        "item_ids",
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified window match with its ``row_key``, ``start``, ``length`` and ``item_ids``."""
    probes = doc_probes.select("row_key", "n_words", F.inline("probes"))
    probes = probes.withColumn(
        "context", F.regexp_extract_all("context", F.lit(LOWER_ALPHANUMERIC), 0)
    )
    start = F.col("place") - F.col("offset")
    in_bounds = (start >= F.col("context_start")) & (
        start + F.col("length") <= F.col("n_words")
    )
    doc_words = F.when(
        in_bounds,
        F.slice("context", start - F.col("context_start") + 1, F.col("length")),
    )
    return (
        lookup_join(probes, prefixes, "token", "inner")
        .filter(doc_words == F.col("words"))
        .withColumn("start", start)
    )


def _words(block: pa.RecordBatch) -> Words:
    return Words(TextBuffer(to_utf8_bytes(block), lower=True), LOWER_ALPHANUMERIC)


def _extract_passages(
    words: Words, start_indices: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    spans = zip(
        words.starts[start_indices].tolist(),
        words.ends[start_indices + lengths - 1].tolist(),
    )
    return pa.array([words.texts.data[start:end] for start, end in spans], pa.string())


def _extract_item_windows(window_words: int, block: pa.RecordBatch) -> list:
    words = _words(block)
    start_indices = np.flatnonzero(
        (words.remaining >= window_words) | (words.places == 0)
    )
    lengths = np.minimum(words.remaining[start_indices], window_words)
    widths = np.minimum(lengths, SHINGLE_WORDS)
    shingle_counts = lengths - widths + 1
    hashes_by_width = np.stack(
        [words.window_hashes(width) for width in range(1, SHINGLE_WORDS + 1)]
    )
    tokens = hashes_by_width[
        np.repeat(widths - 1, shingle_counts),
        concat_ranges(start_indices, shingle_counts),
    ].view(np.int64)
    item_ids = block["item_id"].take(words.rows[start_indices])
    return [
        item_ids,
        _extract_passages(words, start_indices, lengths),
        widths,
        to_list_array(tokens, shingle_counts),
    ]


def _find_candidate_shingles(
    words: Words, tokens: BloomFilter, widths: list[int]
) -> np.ndarray:
    """Return the start word indices, widths and hashes of the shingles that pass the Bloom filter, in text order."""
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        hashes = words.window_hashes(width)
        start_indices = tokens.passing(hashes)
        candidates.append(
            np.stack(
                [
                    start_indices,
                    np.full(len(start_indices), width),
                    hashes[start_indices].view(np.int64),
                ]
            )
        )
    candidates = np.hstack(candidates)
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _count_tokens(
    tokens: BloomFilter, widths: list[int], block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    _, _, hashes = _find_candidate_shingles(_words(block), tokens, widths)
    return np.unique(hashes, return_counts=True)


def _build_probes(
    tokens: BloomFilter, widths: list[int], window_words: int, block: pa.RecordBatch
) -> list:
    """Return each text's candidate prefix tokens, with the surrounding words that a matching window could cover."""
    words = _words(block)
    start_indices, width, hashes = _find_candidate_shingles(words, tokens, widths)
    margin = np.where(width < SHINGLE_WORDS, 0, window_words - width)
    lookback = np.minimum(margin, words.places[start_indices])
    lookahead = np.minimum(width + margin, words.remaining[start_indices])
    positions = words.places[start_indices]
    contexts = _extract_passages(words, start_indices - lookback, lookback + lookahead)
    probes = pa.StructArray.from_arrays(
        [hashes, positions, positions - lookback, contexts],
        ["token", "place", "context_start", "context"],
    )
    return [
        block["row_key"],
        words.counts,
        to_list_array(probes, words.count(start_indices)),
    ]
