"""Test that combination prefixes find every similar pair and near-duplicate clusters avoid all-pairs comparison."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_words, text_of
from tests.support import assert_same_rows, rows
from tillhouse.llm import crowds, jaccard_join
from tillhouse.llm.combination_prefixes import compute_signatures
from tillhouse.llm.jaccard_join import near_duplicate_groups, similar_pairs
from tillhouse.llm.words import mix64
from tillhouse.operators.tiles import tiled_join


def signatures_by_set(sets: list, frequency_fn, percent: int) -> list[dict[int, int]]:
    """For each set of small integers, return a mapping from signature to overlap upper bound."""
    members = [member for token_set in sets for member in token_set]
    tokens = mix64(np.array(members, np.uint64))
    frequencies = np.array(list(map(frequency_fn, members)))
    args = np.array(list(map(len, sets))), tokens, frequencies
    signatures = defaultdict(dict)
    for index, signature, overlap_bound in zip(
        *(array.tolist() for array in compute_signatures(*args, percent))
    ):
        signatures[index][signature] = overlap_bound
    return [signatures[index] for index in range(len(sets))]


@pytest.mark.parametrize("percent", [5, 30, 50, 75, 100])
@pytest.mark.parametrize(
    "frequencies", [[0], [100], [5000], [0, 40, 100, 2000, 5000, 9000]]
)
def test_similar_sets_share_signature_with_valid_overlap_bound(percent, frequencies):
    rng, sets = Random(percent), []
    for size in [*range(1, 24), 60, 64, 70, 85, 256, 300]:
        base = rng.sample(range(1000), size)
        sets += [
            frozenset(rng.sample(base, size - rng.randrange(size // 3 + 1)))
            for _ in range(12)
        ]
    sigs = signatures_by_set(
        sets, lambda member: frequencies[member % len(frequencies)], percent
    )
    expected_pairs = brute_force.find_similar_pairs(sets, percent)
    assert expected_pairs
    for left, right in expected_pairs:
        overlap_bound = max(
            min(sigs[left][sig], sigs[right][sig])
            for sig in sigs[left].keys() & sigs[right]
        )
        assert overlap_bound >= len(sets[left] & sets[right])


def test_frequent_tokens_use_only_combination_signatures_linear_in_set_size():
    sets = [{0, *range(n * 40 + 1, n * 40 + 40)} for n in range(50)]
    for shared_frequency, expect_shared_signature in [(0, True), (100, False)]:
        sigs = signatures_by_set(
            sets, lambda member, shared=shared_frequency: 200 if member else shared, 75
        )
        assert (
            len(set().union(*sigs)) < sum(map(len, sigs))
        ) == expect_shared_signature
    assert len(signatures_by_set([range(50_000)], lambda _: 5000, 75)[0]) < 4 * 50_000


@pytest.fixture(scope="module")
def families():
    """Generate documents by repeatedly editing a few originals, so many pairs are near the similarity threshold."""
    rng = Random(3)
    texts = [
        generate_words(seed, length) for seed, length in enumerate([20, 70, 90, 270])
    ]
    for seed in range(260):
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(parent, seed, 1 + rng.randrange(len(parent) // 25 + 1))
        )
    return [(rng.randrange(2**40), text_of(words)) for words in texts]


def test_similar_pairs_match_brute_force(spark, families):
    min_ids = {
        brute_force.shingle_set(text): doc_id
        for doc_id, text in sorted(families, reverse=True)
    }
    ids = list(min_ids.values())
    expected = [
        (*sorted([ids[a], ids[b]]), score)
        for (a, b), score in brute_force.find_similar_pairs(list(min_ids)).items()
    ]
    assert_same_rows(similar_pairs(documents(spark, families)).collect(), expected)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_groups_match_brute_force(spark, families, width, percent):
    groups_df = near_duplicate_groups(documents(spark, families), width, percent)
    expected = brute_force.components(families, width, percent)
    assert rows(groups_df, "doc_id", "n_shingles", "component_id") == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    words_a = [f"a{n}" for n in range(104)]
    words_b = [f"b{n}" for n in range(104)]
    docs = list(enumerate(map(text_of, [words_a, words_a[:79], words_b, words_b[:78]])))
    assert rows(near_duplicate_groups(documents(spark, docs)), "component_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]


def test_large_cluster_needs_few_comparisons_per_document(spark):
    original = generate_words(1, 150)
    docs = [
        (n, text_of(original[: n % 150], [f"own{n}"], original[n % 150 :]))
        for n in range(2000)
    ]
    join_cls = jaccard_join._SetJoin
    with patch.object(
        join_cls, "verified", autospec=True, side_effect=join_cls.verified
    ) as verified_spy:
        groups_df = near_duplicate_groups(documents(spark, docs))
    assert set(rows(groups_df, "component_id", "group_size")) == {(0, 2000)}
    assert sum(call.args[1].count() for call in verified_spy.call_args_list) < 25 * len(
        docs
    )


def test_variants_just_below_threshold_avoid_pairwise_join_with_cluster(
    spark, monkeypatch
):
    # Synthetic variants of one text. Edits recur, so no rare shingle separates dissimilar variants from similar ones.
    rng, original = Random(5), generate_words(1, 150)
    edits = [rng.sample(range(150), 2 if n % 2 else 6) for n in range(600)]
    docs = [
        (
            n,
            text_of(
                ["x" if i in positions else word for i, word in enumerate(original)]
            ),
        )
        for n, positions in enumerate(edits)
    ]
    join_results = []

    def record_join(*args):
        join_results.append(tiled_join(*args))
        return join_results[-1]

    monkeypatch.setattr(jaccard_join, "tiled_join", record_join)
    monkeypatch.setattr(crowds, "TILE_SETS", 100)
    groups_df = near_duplicate_groups(documents(spark, docs))
    assert rows(groups_df, "doc_id", "n_shingles", "component_id") == sorted(
        brute_force.components(docs, 5, 75)
    )
    assert sum(joined_df.count() for joined_df in join_results) < 25 * len(docs)


@pytest.mark.parametrize("probes", [0, 1, 25, 60])
def test_tile_overlap_counts_are_exact_for_common_and_rare_tokens(probes):
    rng = Random(probes)
    sets = [{int(500 * rng.random() ** 4) for _ in range(1 + n)} for n in range(60)]
    tokens = np.array([token for token_set in sets for token in token_set])
    sizes = np.array(list(map(len, sets)))
    actual = [
        overlaps.tolist() for overlaps in crowds._count_overlaps(tokens, sizes, probes)
    ]
    assert actual == [
        [len(probe & candidate) for candidate in sets[probes:]]
        for probe in sets[:probes]
    ]
