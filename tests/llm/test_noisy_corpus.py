"""Test the exact queries against brute force on random, deliberately corrupted synthetic texts.

Tiny vocabularies make nearly every shingle frequent, and slicing passages at arbitrary offsets puts chunk boundaries
inside words.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_words, text_of
from tests.support import assert_same_rows
from tillhouse.llm import queries

TEXT_FRAGMENTS = [
    *"a B c Σ ΑΣ é e\u0301 \u0301 İ ß 😀 日本 's ' 1 42 # . <|endoftext|> <| token = : AKIA 0123456789abcdef".split(),
    *"\0\x1f\x7f\x85\u00a0\u1100\u1161\u200b\u2028\ufeff",
]
SEPARATORS = [*"      \n\t\v\f", "\r\n", "  ", ""]

# Column names that need quoting, are reserved by Spark, or differ only by case from those the operators use.
EDGE_CASE_COLUMN_NAMES = [
    "a.b",
    "`q`",
    "*",
    "n words",
    "_metadata",
    "_bitmap",
    "_number",
    "x",
    "ROW_KEY",
    "Document",
]


def make_noisy_tables(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and benchmark items as ``(id, text)`` tuples."""

    def make_noise(length: int, vocab_size: int = len(TEXT_FRAGMENTS)) -> str:
        return "".join(
            rng.choice(TEXT_FRAGMENTS[:vocab_size]) + rng.choice(SEPARATORS)
            for _ in range(length)
        )

    lengths = [0, 1, 4, 5, 6, 12, 13, 19, 20, 21, 80, 400]
    vocab_sizes = [2, 3, len(TEXT_FRAGMENTS)]
    texts = [
        make_noise(length, vocab_size)
        for length in lengths
        for vocab_size in vocab_sizes
        for _ in range(10)
    ]
    passage = make_noise(1500)
    texts += [
        make_noise(20)
        + passage[rng.randrange(900) : rng.randrange(2000, 5000)]
        + make_noise(20)
        for _ in range(30)
    ]
    texts += [
        text_of(apply_random_edits(generate_words(size, size), seed, seed % 5))
        for size in (20, 68, 262)
        for seed in range(45)
    ]
    items = [
        make_noise(length, vocab_size)
        for length in lengths[2:-2]
        for vocab_size in vocab_sizes
    ] + [passage[1000:1300]]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts)), list(
        enumerate(items)
    )


DOCS, ITEMS = make_noisy_tables(Random(7))

BRUTE_FORCE = {
    "jaccard_join": brute_force.components,
    "secret_scan": brute_force.secret_counts,
    "host_quality": brute_force.quality_measures,
    "bpe_encoding": brute_force.token_digests,
    "substring_dedup": brute_force.removal_digests,
    "decontamination": partial(brute_force.contamination, items=ITEMS),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("noisy corpus")
    extra_cols = dict.fromkeys(["source", *EDGE_CASE_COLUMN_NAMES], "extra")
    for table, id_col, records in [
        ("documents", "doc_id", DOCS),
        ("benchmark", "item_id", ITEMS),
    ]:
        extended_records = [
            {id_col: record_id, "text": text} | extra_cols
            for record_id, text in records
        ]
        pq.write_table(
            pa.Table.from_pylist(extended_records), corpus_dir / f"{table}.parquet"
        )

    def run_query(name):
        return getattr(queries, name)(spark, str(corpus_dir)).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in BRUTE_FORCE}


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force_on_noisy_corpus(results, name):
    expected = BRUTE_FORCE[name](DOCS)
    assert_same_rows(
        [row[: len(expected[0])] for row in results[name].result()], expected
    )
