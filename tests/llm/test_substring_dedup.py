"""Test that difference-cover anchors detect every duplicate window at every alignment."""

from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words, text_of
from tests.support import final_plan, rows, session_settings
from tillhouse.llm import recurrence
from tillhouse.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def run_substring_dedup(spark, docs, width):
    deduped_rows = rows(
        remove_repeated_passages(documents(spark, docs), width), "doc_id", "kept_text"
    )
    return {
        doc: brute_force.split_words(text)
        for doc, (_, text) in zip(sorted(docs), deduped_rows, strict=True)
    }


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_20_word_duplicates_but_not_19_at_every_alignment(spark):
    docs = []
    for case in range(13 * 13 * 2):
        shared_words = [f"s{case}w{n}" for n in range(19 + case % 2)]
        for offset in divmod(case // 2, 13):
            prefix = [f"before{len(docs)}"] * offset
            suffix = [f"after{len(docs)}"] * (case % 3)
            docs.append((len(docs), text_of(prefix, shared_words, suffix)))
    removed_counts = rows(
        remove_repeated_passages(documents(spark, docs)), "doc_id", "n_removed"
    )
    assert [count for _, count in removed_counts] == [0, 0, 0, 20] * 13 * 13


@pytest.mark.parametrize("width", [1, 10, 20, 50])
def test_matches_brute_force_on_randomly_concatenated_passages(
    spark, monkeypatch, width
):
    monkeypatch.setattr(recurrence, "PARCEL_BLOCK_BYTES", 3000)
    monkeypatch.setattr(recurrence, "TEXT_BYTES_PER_BUCKET", 200)
    rng = Random(width)
    words = generate_words(1, 3000) + ["ha", "ho"] * 60
    passages = [
        words[start : start + rng.randrange(90)]
        for start in rng.choices(range(len(words)), k=300)
    ]
    docs = [
        (rng.randrange(-(2**62), 2**62), text_of(*rng.choices(passages, k=n % 6)))
        for n in range(120)
    ]
    assert run_substring_dedup(
        spark, docs, width
    ) == brute_force.remove_repeated_windows(docs, width)


def test_preserves_formatting_of_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " é\n\ta b  c\nz,\r\ny a b c\n")]), 3
    )
    assert rows(deduped_df.drop("row_key")) == [
        (1, 3, 0, [], "a b c"),
        (2, 9, 6, [(1, 4), (6, 9)], " é\n\tz,\r\ny "),
    ]


def test_keeps_one_copy_of_passage_when_documents_share_an_id(spark):
    shared_words = generate_words(1, 30)
    docs = [
        (1, text_of(shared_words)),
        (1, text_of(generate_words(2, 100), shared_words)),
    ]
    assert rows(remove_repeated_passages(documents(spark, docs)), "n_removed") == [
        (0,),
        (30,),
    ]


def test_shuffles_texts_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(
            remove_repeated_passages(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    assert "ReusedExchange [doc_id" in plan
    assert "partial_min" in plan
