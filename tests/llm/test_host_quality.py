"""Test document quality thresholds and host blocking under the fitted prior."""

from statistics import mean, pvariance

import pytest

from tests.llm.corpora import documents, generate_words, text_of
from tests.support import rows
from tillhouse.llm.host_quality import drop_low_quality, evaluate_quality

CLEAN = text_of(generate_words(1, 60))
JUNK = "too short"


def make_host_documents(spark, hosts: dict[str | None, tuple[int, int]]):
    """Create a DataFrame with the given numbers of clean and failing documents per host."""
    texts = [
        (host, text)
        for host, (clean, junk) in hosts.items()
        for text in [CLEAN] * clean + [JUNK] * junk
    ]
    return documents(
        spark, [(n, text, None, host) for n, (host, text) in enumerate(texts)]
    )


def test_document_exactly_at_threshold_passes(spark):
    words = [f"w{n}" for n in range(100)]
    boundary_pairs = [
        (words[:50], words[:49]),
        (words[:75] + words[:25], words[:74] + words[:26]),
        (["#" * 25, *words[1:]], ["#" * 26, *words[1:]]),
        ([*words, "\na\na\nb\nb\na"], [*words, "\na\na\nb\nb\na\nb"]),
    ]
    texts = [text_of(text) for pair in boundary_pairs for text in pair]
    quality_df = evaluate_quality(documents(spark, list(enumerate(texts))))
    assert [passed for _, passed in rows(quality_df, "doc_id", "kept")] == [
        True,
        False,
    ] * len(boundary_pairs)


def test_shrinkage_blocks_low_quality_host_but_not_small_sample_host(spark):
    hosts = {f"good {n}": (18 - n % 3, 2 + n % 3) for n in range(12)} | {
        "farm": (5, 195),
        "small": (1, 4),
    }
    docs_df = make_host_documents(spark, hosts | {None: (1, 300), " ": (1, 300)})
    retained_counts = dict(
        drop_low_quality(docs_df).groupBy("source").count().collect()
    )
    assert retained_counts == {
        host: clean for host, (clean, _) in hosts.items() if host != "farm"
    } | {None: 1, " ": 1}

    rates = [junk / (clean + junk) for clean, junk in hosts.values()]
    mean_inv_size = mean(1 / sum(n) for n in hosts.values())
    prior_strength = (1 - mean_inv_size) / (
        pvariance(rates) / (mean(rates) * (1 - mean(rates))) - mean_inv_size
    ) - 1
    smoothed_rates = dict(rows(evaluate_quality(docs_df), "host", "host_rate"))
    assert smoothed_rates["small"] == pytest.approx(
        (4 + prior_strength * mean(rates)) / (5 + prior_strength)
    )
    assert smoothed_rates[None] is None


@pytest.mark.parametrize(
    "hosts",
    [{"a": (10, 90), "b": (11, 89)}, {"only": (1, 99)}, {"a": (1, 0), "b": (0, 1)}],
)
def test_host_is_not_blocked_without_evidence_of_higher_failure_rate(spark, hosts):
    assert drop_low_quality(make_host_documents(spark, hosts)).count() == sum(
        clean for clean, _ in hosts.values()
    )
