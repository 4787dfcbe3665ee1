"""Test the pipeline stages individually and end to end. All credentials are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_words,
    read_rows,
    text_of,
    write_corpus,
)
from tests.support import assert_same_rows, rows
from tillhouse.llm.queries import read_table

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def after_stage(spark, corpora):
    def run_stage(name, dataset):
        docs_df = read_table(spark, corpora[dataset], "documents")
        result_df = STAGES[name](spark, docs_df, corpora[dataset])
        assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
        return result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, dataset): pool.submit(run_stage, name, dataset)
            for name in STAGES
            for dataset in ("odd", "empty")
        }
    return lambda name, dataset="odd": futures[name, dataset].result()


@pytest.fixture(scope="module")
def odd_docs(corpora):
    return read_rows(corpora["odd"], "documents", "doc_id", "text")


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input_and_preserves_extra_columns(after_stage, name):
    assert after_stage(name, "empty") == []
    assert name == "bpe_encoding" or {
        row[col] for row in after_stage(name) for col in CONFLICTING_COLUMN_NAMES
    } == {"extra"}


def test_drops_short_and_repetitive_documents(after_stage, odd_docs):
    expected = [
        doc
        for doc, (*_, failed) in zip(odd_docs, brute_force.quality_measures(odd_docs))
        if not failed
    ]
    assert_same_rows([row[:2] for row in after_stage("quality_rules")], expected)


def test_keeps_one_document_per_duplicate_group(after_stage, odd_docs):
    expected = {
        doc
        for doc, (doc_id, _, min_id) in zip(odd_docs, brute_force.components(odd_docs))
        if doc_id == min_id
    }
    assert_same_rows([row[:2] for row in after_stage("jaccard_join")], expected)


def test_drops_contaminated_documents(after_stage, odd_docs, corpora):
    metrics = brute_force.contamination(
        odd_docs, read_rows(corpora["odd"], "benchmark", "item_id", "text")
    )
    expected = [
        doc for doc, (*_, contaminated) in zip(odd_docs, metrics) if not contaminated
    ]
    assert_same_rows([row[:2] for row in after_stage("decontamination")], expected)


def test_redacts_all_secrets_and_preserves_clean_texts(after_stage, odd_docs):
    redacted = [row[:2] for row in after_stage("secret_scan")]
    assert [counts[1:4] for counts in brute_force.secret_counts(redacted)] == [
        (0, 0, 0)
    ] * len(odd_docs)
    clean_docs = [
        doc
        for doc, counts in zip(odd_docs, brute_force.secret_counts(odd_docs))
        if not any(counts[1:4])
    ]
    assert_same_rows(
        [doc for doc in redacted if "[REDACTED]" not in (doc[1] or "")], clean_docs
    )


def test_encodes_every_row(after_stage, odd_docs):
    assert_same_rows(
        [row[:4] for row in after_stage("bpe_encoding")],
        brute_force.token_digests(odd_docs),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = generate_words(1, 30)
    original = generate_words(2, 52)
    clean_text = text_of(generate_words(3, 90))
    docs = [
        (1, text_of(original[:49])),
        (2, text_of(original)),
        (3, text_of(original, ["more"])),
        (4, text_of(generate_words(4, 100), item)),
        (5, f"{clean_text} password=made-up-1 end"),
        (6, text_of(apply_random_edits(generate_words(5, 400), 1, 1), item[:13])),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, text_of(item))])
    )
    expected = [docs[1], (5, f"{clean_text} [REDACTED] end"), docs[5]]
    assert rows(tokens_df.drop("ids")) == brute_force.token_digests(expected)
