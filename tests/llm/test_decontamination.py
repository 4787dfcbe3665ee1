"""Test that indexing one rare token per window finds every benchmark match."""

from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK,
    documents,
    generate_words,
    text_of,
    write_corpus,
)
from tests.support import assert_same_rows, frame, rows
from tillhouse.llm import bloom, queries
from tillhouse.llm.decontamination import find_contamination


@pytest.mark.parametrize("filter_cells", [1, bloom.MAX_CELLS])
def test_small_vocabulary_matches_brute_force_even_with_saturated_bloom_filter(
    spark, tmp_path, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rng = Random(1)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(length)
        )

    items = [
        (n, make_text(length))
        for n, length in enumerate([0, 7, 9, 12, 13, 14, *[40] * 9])
    ] + [(20, "x"), (21, "y z")]
    docs = [
        (n, make_text(n % 70) + rng.choice(["", "x", "y", "y-z"])) for n in range(300)
    ]
    result_df = queries.decontamination(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert_same_rows(result_df.collect(), brute_force.contamination(docs, items))


def test_flags_exactly_five_percent_overlap_and_ignores_twelve_word_matches(spark):
    item = generate_words(1, 30)
    texts = map(
        text_of,
        [
            generate_words(2, 247) + item[5:18],
            item[:13] + generate_words(3, 248),
            [*item[:12], "x", *item[18:]],
        ],
    )
    result_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        frame(spark, BENCHMARK, [(7, text_of(item))]),
    )
    assert rows(result_df, "doc_id", "hit_words", "item_ids", "contaminated") == [
        (0, list(range(247, 260)), ["7"], True),
        (1, list(range(13)), ["7"], False),
        (2, [], [], False),
    ]
