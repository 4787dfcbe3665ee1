"""Test rule-based URL filtering and its boosted-tree fallback. All URLs are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from tests.support import final_plan, frame, rows
from tillhouse.llm.boosted_trees import train_boosted_trees
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    filter_urls,
    extract_lexical_features,
    train_url_model,
)

PAGES_SCHEMA = "page_id long, url string, blocked boolean"


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "go?to=http://É.net/es/://b.org/": (
            "É.net",
            "/es/://b.org/",
            "net/es/",
            "block",
        ),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    result_df = filter_urls(frame(spark, PAGES_SCHEMA, enumerate(expected)), URL_RULES)
    assert "Python" not in final_plan(result_df)
    for row, expected_values in zip(rows(result_df), expected.values(), strict=True):
        assert row[1 : 1 + len(expected_values)] == expected_values
        assert row[4] in ("allow", "block")


def test_allows_urls_when_there_is_no_training_data(spark):
    result_df = filter_urls(frame(spark, PAGES_SCHEMA, [(1, "http://a.example/")]), [])
    assert rows(result_df, "rule", "verdict", "block_probability") == [
        (None, "allow", 0.5)
    ]


def test_lexical_features(spark):
    url = "https://a-1.b.example/x/y2.tar.gz?p=1&&q#r&s"
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert extract_lexical_features(
        frame(spark, PAGES_SCHEMA, [(1, url)])
    ).first().asDict() == {
        "host": "a-1.b.example",
        "path": "/x/y2.tar.gz",
        "url_length": len(url),
        "host_length": 13,
        "path_length": 12,
        "host_depth": 3,
        "path_depth": 2,
        "host_hyphens": 1,
        "parameters": 2,
        "digit_ratio": 3 / len(url),
        "host_digit_ratio": 1 / 13,
        "entropy": pytest.approx(entropy),
        "top_domain": "example",
        "domain": "b.example",
        "extension": "gz",
    }


def test_model_trained_on_noisy_labels_classifies_held_out_urls(spark):
    rng = Random(1)

    def make_page(n):
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 12)))
        allowed_urls = [
            f"https://{name}.example/{name}/{n}.html",
            f"https://www.{name}.test/{name}?page={n % 9}",
        ]
        blocked_urls = [
            f"https://{name}.invalid/{name}",
            f"https://{n}7{name}.test/",
            f"https://{name}.example/{name}.exe",
        ]
        blocked_urls.append(f"https://www.{name}.test/{name}?a=1&b=2&c={n}")
        return n, rng.choice(blocked_urls if n % 3 == 0 else allowed_urls), n % 3 == 0

    train_rows = [
        (n, url, blocked != (rng.random() < 0.03))
        for n, url, blocked in map(make_page, range(3000))
    ]
    held_out = list(map(make_page, range(3000, 3600)))
    result_df = filter_urls(
        frame(spark, PAGES_SCHEMA, held_out),
        [],
        train_url_model(frame(spark, PAGES_SCHEMA, train_rows)),
    )
    verdicts = rows(result_df, "page_id", "verdict")
    num_correct = sum(
        (verdict == "block") == blocked
        for (_, verdict), (_, _, blocked) in zip(verdicts, held_out)
    )
    assert num_correct >= 0.98 * len(held_out)


def test_first_tree_uses_best_split_and_newton_step_leaf_values(spark):
    train_df = frame(
        spark,
        "x int, noise int, label boolean",
        [(n // 8 * 10, n % 2, n >= 8) for n in range(16)],
    )
    model = train_boosted_trees(train_df, ["noise", "x"], trees=1, learning_rate=1.0)
    assert (model.base, model.trees[0].splits) == (0, {1: ("x", 5)})
    assert model.trees[0].values == pytest.approx({2: -4 / 3, 3: 4 / 3})
