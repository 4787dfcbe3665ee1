"""Test patience alignment against brute force, and license detection in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_words, text_of
from tests.support import rows
from tillhouse.llm.license_scan import scan_licenses, find_text_matches
from tillhouse.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tillhouse.llm.patience import align_words, longest_increasing_subsequence

BEFORE = f"İ😀 the {text_of(generate_words(1, 50))}\n"
AFTER = f"\n{text_of(generate_words(2, 50))} of the"
MIT_TEXT = DEFAULT_TEMPLATES[0].text

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def increases(pairs) -> bool:
    return all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def detect_licenses(text: str) -> list[str]:
    return [
        match.license
        for match in find_text_matches(BEFORE + text + AFTER, DEFAULT_TEMPLATES, 0.75)
    ]


@deterministic_settings
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert increases(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(increases, combinations(pairs, len(subsequence) + 1)))


@deterministic_settings
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)
    assert increases(pairs)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )


def test_aligns_words_unique_only_within_a_gap():
    assert align_words("A-x-B-x-C", "AxBxC") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_detects_every_template_with_correct_license_and_offsets(spark):
    texts = [
        BEFORE + template.text.upper().replace(" ", "\n * ") + AFTER
        for template in DEFAULT_TEMPLATES
    ]
    actual = rows(
        scan_licenses(documents(spark, list(enumerate(texts)))), "doc_id", "matches"
    )
    for (_, (match,)), text, template in zip(
        actual, texts, DEFAULT_TEMPLATES, strict=True
    ):
        assert (match.license, match.start, match.coverage) == (
            template.license,
            len(BEFORE),
            1,
        )
        assert text[match.end :].lstrip(".") == AFTER


def test_edited_license_coverage_counts_remaining_words():
    edited_text = MIT_TEXT.replace(
        "free of charge", "for a small and friendly sum"
    ).replace("merge, ", "")
    (match,) = find_text_matches(BEFORE + edited_text + AFTER, DEFAULT_TEMPLATES, 0.75)
    assert (match.license, match.aligned_words) == (
        "MIT",
        len(DEFAULT_TEMPLATES[0].words) - 4,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Licenced under the MIT Licence. All rights reserved.",
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        (MIT_TEXT * 2, ["MIT"] * 2),
        (" ".join(reversed(MIT_TEXT.split())), []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Er kam mit the license", []),
        ("All seats and their rights are now reserved", []),
    ],
)
def test_detects_multiple_licenses_without_false_positives(text, expected):
    assert detect_licenses(text) == expected


@pytest.mark.parametrize("copies", [1, 3])
def test_template_with_repeated_keyword_matches_in_full(copies):
    template = LicenseTemplate(
        "Acme",
        ("acme",),
        " Acme ".join(text_of(generate_words(seed, 25)) for seed in range(10, 14)),
    )
    matches = find_text_matches(
        BEFORE + " ".join([template.text] * copies) + AFTER, [template], 0.75
    )
    assert [match.coverage for match in matches] == [1] * copies


@pytest.mark.parametrize("required", [(), ("Acme",), ("acme", "absent")])
def test_rejects_template_with_invalid_required_words(required):
    with pytest.raises(ValueError, match="its own words"):
        LicenseTemplate("Acme", required, "Licensed by Acme")


def test_detects_license_at_end_of_long_text_for_all_duplicates(spark):
    text = text_of(
        generate_words(3, 100_000), ["mit"] * 5000, ["Released under the MIT Licence."]
    )
    assert rows(
        scan_licenses(documents(spark, [(1, text), (2, text), (3, None)])), "licenses"
    ) == [
        ([],),
        (["MIT"],),
        (["MIT"],),
    ]
