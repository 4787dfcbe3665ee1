"""Test that chunk reuse and boundary stitching produce the same token IDs as encoding the full text."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import tokenizer, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, text_of
from tests.support import rows
from tillhouse.llm import word_memory
from tillhouse.llm.bpe_codec import Codec
from tillhouse.llm.bpe_encoding import (
    content_defined_chunks,
    decode_documents,
    encode_documents,
)
from tillhouse.llm.words import TextBuffer

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"    \n\t\r\u00a0\u2003\u3000\x1c\u0301Σİ😀日7.!",
    "the",
    "ing",
    "e",
    "'ll",
    "'",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def codecs():
    return {
        name: Codec(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
        for name in TOKENIZERS
    }


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=40, max_size=120),
    cuts=st.sets(st.integers(0, 200), max_size=9),
)
def test_stitching_arbitrary_chunks_matches_full_text_encoding(
    codecs, name, pieces, cuts
):
    text = "".join(pieces)
    boundaries = sorted({0, len(text), *(cut % len(text) for cut in cuts)})
    encoded_chunks = codecs[name].encode(
        [text[start:end].encode() for start, end in pairwise(boundaries)]
    )
    ids = codecs[name].stitch(
        text.encode(),
        [len(text[:end].encode()) for end in boundaries[1:]],
        encoded_chunks,
    )
    assert ids.tolist() == tokenizer(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("slots", [1, 7, 4096])
def test_word_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch, slots):
    monkeypatch.setattr(word_memory, "SLOTS", slots)
    codec = Codec(Path(tokenizer_path()).read_text(encoding="utf-8"))
    texts = [
        stem[:n] + suffix
        for stem in ("the" * 9, "7" * 27)
        for n in range(27)
        for suffix in ("", "\0", "s")
    ]
    expected = [
        tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in codec.encode([text.encode() for text in texts])
    ] == expected
    assert [codec.encode([text.encode()])[0].tolist() for text in texts] == expected
    assert codec.encode([]) == []


def test_content_defined_chunks_are_shift_invariant():
    def chunk_texts(*texts):
        buffer = TextBuffer([text.encode() for text in texts])
        return [
            buffer.data[start:end].decode()
            for start, end in zip(*content_defined_chunks(buffer, 200))
        ]

    passage = text_of(generate_words(1, 2000))
    assert len(chunk_texts(passage)) > 30
    assert set(chunk_texts(passage)[1:-1]) <= set(
        chunk_texts("other", f"shifted {passage} and more", passage[::-1])
    )
    assert chunk_texts("", passage, "x") == chunk_texts(passage)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_reuses_shared_passages_without_changing_token_ids(spark, name):
    passage = text_of(
        generate_words(1, 300), EDGE_CASE_TEXTS[2:-1], generate_words(2, 300)
    )
    texts = [
        f"{text_of(generate_words(seed, seed))}{passage}{text_of(generate_words(-seed - 50, 9))}"
        for seed in range(3, 12)
    ]
    texts += [
        text_of(generate_words(20, 500)),
        *["".join(generate_words(21, 3000))] * 2,
    ]
    encoded = rows(
        encode_documents(
            documents(spark, list(enumerate(texts))),
            tokenizer_path(name),
            chunk_bytes=100,
        )
    )
    assert [ids for _, ids, _, _ in encoded] == [
        tokenizer(name).encode(t, add_special_tokens=False).ids for t in texts
    ]
    shared_byte_counts = [shared_bytes for *_, shared_bytes in encoded]
    assert min(shared_byte_counts[:9]) > 0.7 * len(passage)
    assert shared_byte_counts[9:] == [0, 0, 0]


def test_byte_level_tokenizer_round_trips_text(spark):
    docs = list(enumerate(EDGE_CASE_TEXTS[:-1] * 2))
    path = tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_documents(
        encode_documents(documents(spark, docs), path, chunk_bytes=40), path
    )
    assert rows(decoded_df) == [(n, text or "") for n, text in docs]


def test_rejects_tokenizer_without_word_boundaries():
    model = {"type": "BPE", "vocab": {"s": 0, " ": 1, "s ": 2}, "merges": [["s", " "]]}
    with pytest.raises(ValueError, match="word ends"):
        Codec(json.dumps({"model": model}))


@pytest.mark.parametrize("ids", [[], [320, 49407], [320, 1_000_000, 321]])
def test_decoding_matches_reference_tokenizer_including_unknown_ids(codecs, ids):
    decoded = codecs[TOKENIZERS[0]].decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer().decode(ids, skip_special_tokens=False)]


def test_rejects_tokenizer_with_multiword_token():
    extended_tokenizer = Tokenizer.from_file(tokenizer_path())
    extended_tokenizer.add_tokens(["two words"])
    with pytest.raises(ValueError, match="word ends"):
        Codec(extended_tokenizer.to_str())
