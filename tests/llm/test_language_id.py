"""Test Naive Bayes over hashed n-grams against a reference implementation using direct counts."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import documents, generate_words, text_of, write_corpus
from tests.support import assert_same_rows, rows
from tillhouse.llm import language_id, queries
from tillhouse.llm.language_id import (
    BUCKETS,
    identify_languages,
    ngram_counts,
    train_language_model,
)

EXAMPLES = [
    (1, "the cat", "en"),
    (2, "The hat!", "en"),
    (3, "le thé", "fr"),
    (4, "unlabelled", None),
    (5, "1 2", "xx"),
]


def train_and_predict(spark, examples, texts):
    model = train_language_model(documents(spark, examples))
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return [row[1:] for row in rows(predictions_df, "doc_id", "lang_pred", "score")]


def test_scores_match_naive_bayes_posteriors(spark):
    def extract_ngrams(*texts):
        return [
            f" {t} "[start : start + n]
            for t in texts
            for n in (1, 2, 3)
            for start in range(len(t) + 3 - n)
        ]

    def predict_reference(text):
        joint = {
            lang: prior
            * math.prod(
                (ngrams.count(gram) + 0.5) / (len(ngrams) + 0.5 * BUCKETS)
                for gram in extract_ngrams(text)
            )
            for lang, prior, ngrams in [
                ("en", 2, extract_ngrams("the cat", "the hat")),
                ("fr", 1, extract_ngrams("le thé")),
            ]
        }
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )

    texts = ["h", "lé", "é", "ж"]
    assert train_and_predict(spark, EXAMPLES, texts) == list(
        map(predict_reference, texts)
    )


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark):
    assert (
        train_and_predict(spark, EXAMPLES, [None, "", "12 + ½ 😀"]) == [("und", 0)] * 3
    )
    assert train_and_predict(spark, EXAMPLES[3:], ["the cat"]) == [("und", 0)]


def test_breaks_language_ties_alphabetically(spark):
    assert train_and_predict(spark, [(1, "same", "b"), (2, "same", "a")], ["same"]) == [
        ("a", 0.5)
    ]


def test_long_text_is_not_truncated(spark):
    assert train_and_predict(
        spark, EXAMPLES, ["the cat " * 10_000 + "le thé " * 100_000]
    ) == [("fr", 1)]


def test_ngram_counts_are_independent_of_stride(monkeypatch):
    def count_by_row_and_bucket():
        return Counter(
            (r, b)
            for batch in ngram_counts(texts)
            for r, b, count in zip(*batch)
            for _ in range(count)
        )

    texts = [text_of(generate_words(seed, seed % 9)) for seed in range(30)]
    expected = count_by_row_and_bucket()
    monkeypatch.setattr(language_id, "STRIDE", 7)
    assert count_by_row_and_bucket() == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    holdout_mask = [zlib.crc32(b"%d" % n) % 3 == 1 for n in range(12)]
    docs = [
        (n, "zzz", "leak") if held_out else (n, "abc", "en")
        for n, held_out in enumerate(holdout_mask)
    ]
    predictions_df = queries.language_id(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(
        predictions_df.collect(),
        [(n, held_out, "en", 1.0) for n, held_out in enumerate(holdout_mask)],
    )
