"""Substring deduplication using difference-cover anchors (after Burkhardt and Kärkkäinen, CPM 2003).

A difference cover is a set of residues whose pairwise differences give every residue modulo a period. Wherever two
copies of a passage start, both reach a cover position at the same offset within one period. It is therefore enough to
hash an anchor, an n-gram of ``window - period + 1`` words, at cover positions only: 4 in 13 for 20-word windows.
Duplicate anchors are then extended to the full windows around them, and a single aggregation finds each window's first
occurrence. Duplicates are never compared pairwise, so the cost stays linear however many documents share a passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    content_hash,
    to_list_array,
    map_blocks,
    row_key,
    stored,
    select_texts,
    to_utf8_bytes,
)
from tillhouse.llm.recurrence import owner, find_duplicate_features
from tillhouse.llm.words import MIX_1, TextBuffer, Words
from tillhouse.operators.lookup import lookup_join

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter n-grams repeat by chance too often to be worth extending.
MIN_ANCHOR_WORDS = 8

RESULT_SCHEMA = (
    "doc_id long, row_key struct<doc_id: long, text_hash: long>, n_words long, n_removed long, "
    "removed array<struct<start: int, end: int>>, kept_text string"
)


def remove_repeated_passages(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts earlier in the same document. Words are
    split on ASCII whitespace, and windows are compared by a 96-bit hash. Returns one row per input row:
    ``doc_id``, ``row_key``, ``n_words``, ``n_removed``, ``removed`` (end-exclusive ranges of word positions) and
    ``kept_text`` (the text without the removed words and their trailing whitespace).

    Null or empty text has no words, and text shorter than a window is unchanged. Input text is never truncated.
    Rows with the same id and text count as one document and each receive its result. Different texts sharing an id are
    ordered by hash, as are rows with a null id, which sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    cover = _DifferenceCover(window_size)
    texts = select_texts(docs, owner())
    anchors = (
        find_duplicate_features(texts, cover.anchors)
        .groupBy("owner")
        .agg(F.collect_set("tag").alias("anchors"))
    )
    duplicate_info = stored(
        anchors.join(_find_exact_duplicates(texts), "owner", "left")
    )

    # Both consumers of this join reuse the same shuffle of the texts.
    text_hash = F.col("row_key.text_hash")
    with_anchors = texts.join(duplicate_info, "owner", "left").select("*", row_key())
    with_anchors = with_anchors.withColumns(
        {
            "is_copy": F.coalesce(F.array_contains("copies", text_hash), F.lit(False)),
            "variant": F.when(F.col("has_variants"), text_hash).otherwise(0),
        }
    )
    windows = map_blocks(
        with_anchors.filter(F.col("anchors").isNotNull() & ~F.col("is_copy")),
        cover.extended_windows,
        "hash long, more_hash int, lacks_id boolean, owner long, variant long, place int",
    )
    first_occurrences = windows.groupBy("hash", "more_hash").agg(
        F.min(F.struct("lacks_id", "owner", "variant", "place")).alias("copy")
    )
    originals = first_occurrences.groupBy("copy.owner").agg(
        F.collect_list(F.struct("copy.variant", "copy.place")).alias("originals")
    )
    variant_originals = F.filter(
        "originals", lambda occurrence: occurrence["variant"] == F.col("variant")
    )
    with_originals = with_anchors.join(originals, "owner", "left").withColumn(
        "originals", variant_originals["place"]
    )
    return map_blocks(with_originals, cover.cut_copies, RESULT_SCHEMA)


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return, per ``owner``, the hashes of texts that duplicate an earlier document and whether its texts differ.

    An exact duplicate cannot contain the first occurrence of any window, so its windows need not be compared.
    """
    hashed = stored(
        texts.select("owner", row_key(), content_hash(F.col("text")).alias("content"))
    )
    earliest_key = F.min(F.struct(F.col("row_key.doc_id").isNull(), "row_key"))[
        "row_key"
    ].alias("earliest")
    joined = lookup_join(
        hashed, hashed.groupBy("content").agg(earliest_key), "content", "inner"
    )
    text_hash = F.col("row_key.text_hash")
    return joined.groupBy("owner").agg(
        F.collect_set(F.when(F.col("row_key") != F.col("earliest"), text_hash)).alias(
            "copies"
        ),
        (F.min(text_hash) != F.max(text_hash)).alias("has_variants"),
    )


@dataclass(frozen=True)
class _DifferenceCover:
    """Per-batch deduplication steps for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window - MIN_ANCHOR_WORDS + 1)
        )

    def anchors(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(TextBuffer(to_utf8_bytes(batch)))
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        indices = np.flatnonzero(
            in_cover[words.places % self.period] & (words.remaining >= width)
        )
        return (
            words.rows[indices],
            words.places[indices],
            words.window_hashes(width)[indices],
        )

    def extended_windows(self, batch: pa.RecordBatch) -> list:
        words = Words(TextBuffer(to_utf8_bytes(batch)))
        window_starts = np.flatnonzero(self._around_anchors(words, batch["anchors"]))
        rows = words.rows[window_starts]
        return [
            words.window_hashes(self.window)[window_starts].view(np.int64),
            words.window_hashes(self.window, MIX_1)[window_starts].astype(np.int32),
            batch["doc_id"].is_null().take(rows),
            batch["owner"].take(rows),
            batch["variant"].take(rows),
            words.places[window_starts],
        ]

    def cut_copies(self, batch: pa.RecordBatch) -> list:
        words = Words(TextBuffer(to_utf8_bytes(batch)))
        is_duplicate = self._around_anchors(
            words, batch["anchors"]
        ) & ~_build_word_mask(words, batch["originals"])
        is_removed = words.covered(is_duplicate, self.window)
        first_words = np.flatnonzero(
            is_removed & ((words.places == 0) | ~np.roll(is_removed, 1))
        )
        last_words = np.flatnonzero(
            is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
        )
        spans = pa.StructArray.from_arrays(
            [words.places[first_words], words.places[last_words] + 1], ["start", "end"]
        )
        stats = [
            words.counts,
            words.count(is_removed),
            to_list_array(spans, words.count(first_words)),
        ]
        return [
            batch["doc_id"],
            batch["row_key"],
            *stats,
            _remove_word_spans(words, first_words, last_words),
        ]

    def _around_anchors(self, words: Words, anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of words that start a full window with a duplicate anchor in its first ``period`` words."""
        has_anchor = words.covered(_build_word_mask(words, anchors)[::-1], self.period)[
            ::-1
        ]
        return has_anchor & (words.remaining >= self.window)


def _build_word_mask(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Return a mask of the words at each text's ``positions``, skipping out-of-range ones (from another text)."""
    rows = pc.list_parent_indices(positions).to_numpy()
    positions = positions.flatten().to_numpy()
    row_offsets = np.cumsum(words.counts) - words.counts
    mask = np.zeros(len(words.rows), bool)
    mask[(row_offsets[rows] + positions)[positions < words.counts[rows]]] = True
    return mask


def _remove_word_spans(
    words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> list[bytes]:
    data = words.texts.data
    bounds = words.texts.bounds
    slice_offsets = [[start] for start in bounds[:-1]]
    for first, last in zip(first_words, last_words):
        row = words.rows[first]
        span_end = (
            words.starts[last + 1] if words.remaining[last] > 1 else bounds[row + 1] - 1
        )
        slice_offsets[row] += [words.starts[first], span_end]
    return [
        b"".join(
            data[start:end]
            for start, end in zip(offsets[::2], [*offsets[1::2], bound - 1])
        )
        for offsets, bound in zip(slice_offsets, bounds[1:])
    ]
