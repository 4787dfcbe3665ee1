"""BPE encoding with chunk deduplication, so that text shared between documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend only on nearby bytes, so a passage
produces the same chunks at any offset. Duplicate chunks are encoded once each and joined back to their documents; the
text between them is encoded in place. A boundary may split a token, so ``Codec.stitch`` then re-encodes the text
around each one. Documents without a shared chunk are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.bpe_codec import WORD_END_PATTERN, Codec, codec_for
from tillhouse.llm.corpus import (
    content_hash,
    to_list_array,
    map_blocks,
    stored,
    select_texts,
    to_utf8_bytes,
)
from tillhouse.llm.words import MIX_1, MIX_2, TextBuffer
from tillhouse.operators.lookup import lookup_join

# Rolling hash window size in bytes. A chunk must be a few times longer to justify the cost of a lookup.
HASH_WINDOW = 16
MIN_CHUNK_BYTES = 2 * HASH_WINDOW

# Size limit for the broadcast tokenizer definition. Published tokenizers are far smaller.
MAX_TOKENIZER_CHARACTERS = 64 << 20

RESULT_SCHEMA = "doc_id long, ids array<int>, decoded string, shared_bytes long"


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False, chunk_bytes: int = 1024
) -> DataFrame:
    """Encode each text exactly as the tokenizer at ``tokenizer_path`` would in one pass, without special tokens.

    Returns one row per input row: ``doc_id``, ``ids``, ``decoded`` (the decoded text, or null unless ``decode`` is
    set) and ``shared_bytes``, the number of bytes covered by shared chunks. ``chunk_bytes`` is the average chunk
    size and does not affect the ids.

    A null or empty text has no ids and decodes to an empty string. Texts are never truncated. Document ids may be
    duplicated or null, other columns are ignored, and empty input produces empty output.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer_definition(tokenizer_path)
    )
    texts = select_texts(docs)
    fingerprints = map_blocks(
        texts, partial(_fingerprint_chunks, chunk_bytes), "fingerprint long"
    )
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    encoder = _Encoder(tokenizer, BloomFilter(duplicates), chunk_bytes, decode)

    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    chunked = stored(
        map_blocks(texts, encoder.sharing_rows, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    occurrences = map_blocks(
        chunked, _chunk_texts, "row long, start int, end int, text string"
    )
    chunk_key = content_hash(F.col("text")).alias("chunk")
    chunks = occurrences.select("text").distinct().select("text", chunk_key)
    encoded_chunks = stored(
        map_blocks(chunks, encoder.encode_chunks, "chunk binary, ids array<int>")
    )
    reused_chunks = (
        lookup_join(
            occurrences.select("row", "start", "end", chunk_key),
            encoded_chunks,
            "chunk",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
                "reused"
            )
        )
    )
    stitched = map_blocks(
        chunked.drop("spans").join(reused_chunks, "row"),
        encoder.stitch_rows,
        RESULT_SCHEMA,
    )
    return stitched.union(map_blocks(texts, encoder.encode_other_rows, RESULT_SCHEMA))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null lists count as empty; null ids are skipped."""
    tokenizer = encoded.sparkSession.sparkContext.broadcast(
        _load_tokenizer_definition(tokenizer_path)
    )
    ids = F.array_compact(F.coalesce("ids", F.array())).cast("array<int>").alias("ids")
    docs = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_blocks(
        docs,
        partial(_decode_block, tokenizer),
        "doc_id long, text string",
        sized_by="ids",
    )


def content_defined_chunks(
    texts: TextBuffer, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets in ``texts.data`` of chunks long enough to reuse. Never splits a UTF-8 character."""
    rolling_hashes = texts.octets[:-8] * MIX_1
    rolling_hashes += texts.octets[8:] * MIX_2
    cut_points = np.flatnonzero(rolling_hashes <= np.uint64((2**64 - 1) // chunk_bytes))
    cut_points = cut_points[
        (cut_points < texts.bounds[-1]) & (texts.bytes[cut_points] >> 6 != 0b10)
    ]
    cut_points = cut_points[
        cut_points + HASH_WINDOW < texts.bounds[texts.rows_at(cut_points) + 1]
    ]
    boundaries = np.unique(
        np.concatenate([texts.bounds, texts.bounds[1:] - 1, cut_points])
    )
    meets_min_size = np.diff(boundaries) >= MIN_CHUNK_BYTES
    return boundaries[:-1][meets_min_size], boundaries[1:][meets_min_size]


class _Encoder:
    """Encodes blocks of texts, using a Bloom filter of duplicate fingerprints to find shared chunks."""

    def __init__(
        self, tokenizer: Broadcast, shared: BloomFilter, chunk_bytes: int, decode: bool
    ):
        self.tokenizer = tokenizer
        self.shared = shared
        self.chunk_bytes = chunk_bytes
        self.decode = decode

    @property
    def codec(self) -> Codec:
        return codec_for(self.tokenizer.value)

    def sharing_rows(self, block: pa.RecordBatch) -> list:
        spans = self._shared_spans(block)
        block = block.filter([bool(row_spans) for row_spans in spans])
        return [
            block["doc_id"],
            block["text"],
            [row_spans for row_spans in spans if row_spans],
        ]

    def encode_chunks(self, block: pa.RecordBatch) -> list:
        return [block["chunk"], _to_id_lists(self.codec.encode(to_utf8_bytes(block)))]

    def encode_other_rows(self, block: pa.RecordBatch) -> list:
        block = block.filter([not row_spans for row_spans in self._shared_spans(block)])
        return self._results(block, [[]] * block.num_rows)

    def stitch_rows(self, block: pa.RecordBatch) -> list:
        reused_chunks = [
            [
                (
                    chunk["start"].as_py(),
                    chunk["end"].as_py(),
                    chunk["ids"].values.to_numpy(),
                )
                for chunk in chunks
            ]
            for chunks in block["reused"]
        ]
        return self._results(block, reused_chunks)

    def _shared_spans(self, block: pa.RecordBatch) -> list[list[tuple[int, int]]]:
        """Return each text's shared spans. Skips chunks with no word end, as stitching would fully re-encode them."""
        texts = TextBuffer(to_utf8_bytes(block))
        starts, ends = content_defined_chunks(texts, self.chunk_bytes)
        matches = self.shared.passing(texts.span_hashes(starts, ends))
        spans = [[] for _ in range(block.num_rows)]
        for row, start, end in zip(
            texts.rows_at(starts[matches]), starts[matches], ends[matches]
        ):
            if WORD_END_PATTERN.search(texts.data, start, end):
                spans[row].append((start - texts.bounds[row], end - texts.bounds[row]))
        return spans

    def _results(
        self,
        block: pa.RecordBatch,
        reused_chunks: list[list[tuple[int, int, np.ndarray]]],
    ) -> list:
        codec, texts = self.codec, to_utf8_bytes(block)
        text_parts = [
            _fill_chunk_gaps(chunks, len(text))
            for text, chunks in zip(texts, reused_chunks)
        ]
        gaps = [
            text[start:end]
            for text, parts in zip(texts, text_parts)
            for start, end, ids in parts
            if ids is None
        ]
        gap_ids = iter(codec.encode(gaps))
        sequences = [
            codec.stitch(
                text,
                [end for _, end, _ in parts],
                [next(gap_ids) if i is None else i for _, _, i in parts],
            )
            for text, parts in zip(texts, text_parts)
        ]
        ids = _to_id_lists(sequences)
        shared_bytes = [
            sum(end - start for start, end, _ in chunks) for chunks in reused_chunks
        ]
        return [
            block["doc_id"],
            ids,
            codec.decode(ids) if self.decode else [None] * len(ids),
            shared_bytes,
        ]


def _load_tokenizer_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read(MAX_TOKENIZER_CHARACTERS + 1)
    if len(definition) > MAX_TOKENIZER_CHARACTERS:
        raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
    # Fail fast on the driver if the tokenizer is incompatible, rather than in every task.
    codec_for(definition)
    return definition


def _fingerprint_chunks(chunk_bytes: int, block: pa.RecordBatch) -> list:
    texts = TextBuffer(to_utf8_bytes(block))
    return [
        texts.span_hashes(*content_defined_chunks(texts, chunk_bytes)).view(np.int64)
    ]


def _chunk_texts(block: pa.RecordBatch) -> list:
    texts = to_utf8_bytes(block)
    rows = block["spans"].value_parent_indices()
    starts, ends = block["spans"].flatten().flatten()
    chunks = [
        texts[row][start:end]
        for row, start, end in zip(
            rows.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
    ]
    return [block["row"].take(rows), starts, ends, chunks]


def _fill_chunk_gaps(
    chunks: list[tuple[int, int, np.ndarray]], length: int
) -> list[tuple[int, int, np.ndarray | None]]:
    """Return spans covering the whole text: its reused chunks and the gaps around them, whose ids are ``None``."""
    parts, offset = [], 0
    for start, end, ids in chunks:
        if start > offset:
            parts.append((offset, start, None))
        parts.append((start, end, ids))
        offset = end
    return parts if parts and offset == length else [*parts, (offset, length, None)]


def _to_id_lists(sequences: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate([np.empty(0, np.int32), *sequences]),
        np.array([len(ids) for ids in sequences]),
    )


def _decode_block(tokenizer: Broadcast, block: pa.RecordBatch) -> list:
    return [block["doc_id"], codec_for(tokenizer.value).decode(block["ids"])]
