"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training is a single aggregation of n-gram counts over all labelled texts. The model is a log-probability matrix whose
size is independent of the corpus; it is broadcast, and each task multiplies it by the sparse counts of its texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    map_blocks,
    row_key,
    stored,
    select_texts,
    sanitized_text,
)
from tillhouse.sizing import repartition_for_parsing

UNDETERMINED = "und"

LONGEST_NGRAM = 3
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 512

# Count n-grams in chunks of this many characters, regardless of text length, so that row and bucket fit in 32 bits.
STRIDE = 1 << 16

_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted ``languages``, each with a log prior and a row of per-bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Rows are not deduplicated. If there are no usable rows, the model has no languages.
    """
    examples = labelled.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    counts = map_blocks(
        repartition_for_parsing(examples),
        _count_by_language,
        "lang string, bucket int, count long",
        4 << 20,
    )
    counts = stored(counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")))
    classes = sorted(
        counts.filter(F.col("bucket") == BUCKETS)
        .select("lang", "count")
        .take(MAX_LANGUAGES + 1)
    )
    if len(classes) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    languages = [name for name, _ in classes]
    doc_counts = np.array([count for _, count in classes])
    bucket_counts = counts.filter(F.col("bucket") < BUCKETS).toArrow()
    matrix = np.full((len(languages), BUCKETS), smoothing)
    rows = pc.index_in(
        bucket_counts["lang"], pa.array(languages, bucket_counts["lang"].type)
    ).to_numpy()
    matrix[rows, bucket_counts["bucket"].to_numpy()] += bucket_counts[
        "count"
    ].to_numpy()
    log_probabilities = np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most probable language of each document from its text alone.

    Returns one row per input row: ``doc_id``, ``row_key``, ``lang_pred`` and ``score`` (the posterior probability).
    The prediction is ``UNDETERMINED`` with score 0 if the text is null, empty or has no letters, or if the model has no
    languages. Texts are never truncated. Ties go to the language that sorts first. Ids may be duplicated or null,
    other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, row_key struct<doc_id: long, text_hash: long>, lang_pred string, score double"
    return map_blocks(
        select_texts(docs, row_key()), partial(_predict_block, broadcast_model), schema
    )


def ngram_counts(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield partial n-gram counts as sparse ``(rows, buckets, counts)`` chunks that sum to the full count matrix.

    Texts are lowercased, and non-letter ASCII characters are treated as word separators.
    """
    padded = [
        b" ".join(
            [b"", *text.lower().encode().translate(_ASCII_LETTERS_ONLY).split(), b""]
        )
        for text in texts
    ]
    padded = [text.decode() for text in padded]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    for start in range(0, len(joined), STRIDE):
        code_points = np.frombuffer(
            joined[start : start + STRIDE + LONGEST_NGRAM - 1].encode("utf-32-le"),
            np.uint32,
        )
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(np.clip(offsets, start, start + len(code_points))),
        )
        row_bits = (rows - rows[0]).astype(np.uint32) << BUCKET_BITS
        hashes = np.zeros(STRIDE, np.uint32)
        packed_keys = []
        for shift in range(min(LONGEST_NGRAM, len(code_points))):
            size = min(STRIDE, len(code_points) - shift)
            hashes = (
                (hashes ^ (hashes >> 15))[:size] + code_points[shift : shift + size]
            ) * _NGRAM_MULTIPLIER
            in_same_text = rows[:size] == rows[shift : shift + size]
            packed_keys.append(
                (row_bits[:size] | (hashes >> (32 - BUCKET_BITS)))[in_same_text]
            )
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        yield rows[0] + (packed_keys >> BUCKET_BITS), (
            packed_keys & (BUCKETS - 1)
        ).astype(np.intp), counts


def _has_letter(block: pa.RecordBatch) -> pa.BooleanArray:
    return pa.array([any(map(str.isalpha, text)) for text in block["text"].to_pylist()])


def _count_by_language(block: pa.RecordBatch) -> list:
    """Count a block's n-grams by language and bucket. The extra bucket at index ``BUCKETS`` counts documents."""
    block = block.filter(_has_letter(block))
    languages, buckets, counts = [], [], []
    for language in block["lang"].unique():
        texts = block["text"].filter(pc.equal(block["lang"], language)).to_pylist()
        totals = np.append(np.zeros(BUCKETS, np.int64), len(texts))
        for _, chunk_buckets, chunk_counts in ngram_counts(texts):
            np.add.at(totals, chunk_buckets, chunk_counts)
        nonzero_buckets = np.flatnonzero(totals)
        languages += [language.as_py()] * len(nonzero_buckets)
        buckets += nonzero_buckets.tolist()
        counts += totals[nonzero_buckets].tolist()
    return [languages, buckets, counts]


def _predict_block(shared: Broadcast, block: pa.RecordBatch) -> list:
    model = shared.value
    keys = [block["doc_id"], block["row_key"]]
    if not model.languages:
        return [*keys, [UNDETERMINED] * block.num_rows, np.zeros(block.num_rows)]
    scores = np.zeros((len(model.languages), block.num_rows))
    for rows, buckets, counts in ngram_counts(block["text"].to_pylist()):
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for language_scores, log_probabilities in zip(scores, model.log_probabilities):
            language_scores[rows[row_starts]] += np.add.reduceat(
                log_probabilities[buckets] * counts, row_starts
            )
    scores += model.log_priors[:, None]
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    predictions = pa.array(model.languages).take(scores.argmax(axis=0))
    has_letter = _has_letter(block)
    return [
        *keys,
        pc.if_else(has_letter, predictions, UNDETERMINED),
        pc.if_else(has_letter, posterior, 0.0),
    ]
