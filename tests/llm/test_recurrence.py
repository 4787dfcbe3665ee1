"""Test duplicate feature detection across blocks and tasks, with one or two shuffles."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import documents
from tests.support import rows, session_settings
from tillhouse import sizing
from tillhouse.llm import recurrence
from tillhouse.llm.corpus import select_texts, to_utf8_bytes
from tillhouse.llm.words import TextBuffer, Words


def each_word(block):
    words = Words(TextBuffer(to_utf8_bytes(block)))
    return words.rows, words.places, words.hashes


@pytest.mark.parametrize("direct_buckets", [4, recurrence.MAX_DIRECT_BUCKETS])
def test_finds_exactly_the_duplicate_words(spark, monkeypatch, direct_buckets):
    limits = {
        "PARCEL_BLOCK_BYTES": 2000,
        "TEXT_BYTES_PER_BUCKET": 300,
        "MAX_DIRECT_BUCKETS": direct_buckets,
    }
    for name, value in limits.items():
        monkeypatch.setattr(recurrence, name, value)
    rng = Random(1)
    texts = [
        [str(rng.randrange(30_000)) if pos % 3 else "hot" for pos in range(n % 90)]
        for n in range(400)
    ]
    counts = Counter(word for words in texts for word in words)
    docs = select_texts(
        documents(spark, list(enumerate(map(" ".join, texts)))), recurrence.owner()
    )
    expected = {
        (n, pos)
        for n, words in enumerate(texts)
        for pos, word in enumerate(words)
        if counts[word] > 1
    }
    assert set(rows(recurrence.find_duplicate_features(docs, each_word))) == expected


def test_partition_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SHUFFLE_TASK_BYTES", 100)
    docs = select_texts(
        documents(spark, [(n, f"{n // 2:010}") for n in range(200)]), recurrence.owner()
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "8", sizing.INITIAL_PARTITIONS: "8"}
    ):
        duplicates_df = recurrence.find_duplicate_features(docs, each_word)
        assert (
            duplicates_df.rdd.getNumPartitions()
            == int(spark.conf.get(sizing.INITIAL_PARTITIONS))
            == 20
        )
        assert set(rows(duplicates_df)) == {(n, 0) for n in range(200)}
