"""Test secret redaction and that each (blob, rule version) pair is scanned once. All credentials are fake."""

import pytest

from tests.llm.corpora import documents
from tests.support import frame, rows, stopping
from tillhouse.llm.secret_scan import (
    BASE_RULES,
    BlobLedger,
    Rule,
    redact_secrets,
    scan_secrets,
)
from tillhouse.storage.files import HadoopFileSystem

HISTORY_SCHEMA = "file string, revision int, text string"
TEXT_WITH_SECRET = "😀 token = 'made-up-1'"


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path))


def count_scanned_pairs(ledger) -> int:
    return ledger.scans.read().selectExpr("sum(size(rule_versions))").first()[0]


def scan(spark, ledger, history, rules=BASE_RULES):
    findings_df = scan_secrets(
        frame(spark, HISTORY_SCHEMA, history), ledger, ["file", "revision"], rules
    )
    return [
        (file, revision, *map(tuple, secrets))
        for file, revision, secrets in rows(findings_df.drop("blob"))
    ]


def test_scans_only_new_blobs_and_reports_findings_for_all_paths(spark, ledger):
    history = [
        ("a", 1, TEXT_WITH_SECRET),
        ("a", 2, "removed"),
        ("copy of a", 1, TEXT_WITH_SECRET),
    ]
    finding = ("assign", 2, 20)
    assert scan(spark, ledger, history) == [
        ("a", 1, finding),
        ("a", 2),
        ("copy of a", 1, finding),
    ]
    assert count_scanned_pairs(ledger) == 2 * len(BASE_RULES)
    assert scan(spark, ledger, [("a", 3, TEXT_WITH_SECRET), ("b", 1, "new")]) == [
        ("a", 3, finding),
        ("b", 1),
    ]
    assert count_scanned_pairs(ledger) == 3 * len(BASE_RULES)
    scan(spark, ledger, history)
    assert len(ledger.scans.loads()) == 2


def test_reruns_only_changed_rule_and_replaces_its_findings(spark, ledger):
    history = [("a", 1, "pin 1234 and pin 123456")]
    initial_findings = [("a", 1, ("pin", 4, 8), ("pin", 17, 23))]
    assert (
        scan(spark, ledger, history, [*BASE_RULES, Rule("pin", r"\d+")])
        == initial_findings
    )
    assert scan(spark, ledger, history, [*BASE_RULES, Rule("pin", r"\d+", 6)]) == [
        ("a", 1, ("pin", 17, 23))
    ]
    assert count_scanned_pairs(ledger) == len(BASE_RULES) + 2


def test_interrupted_scan_commits_nothing(spark, ledger):
    with stopping(HadoopFileSystem, "move"):
        scan(spark, ledger, [("a", 1, TEXT_WITH_SECRET)])
    assert scan(spark, ledger, [("a", 1, TEXT_WITH_SECRET)]) == [
        ("a", 1, ("assign", 2, 20))
    ]


def test_detects_secret_types_beyond_base_rules(spark, ledger):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
        "repository_token": "ghp_" + "X" * 36,
        "chat_token": "xoxb-" + "0" * 10,
        "web_token": ".".join(["eyJ" + "X" * 16] * 3),
        "url_login": "://user:made-up@",
    }
    findings_df = scan_secrets(
        documents(
            spark, [(n, f"a {text} b") for n, text in enumerate(samples.values())]
        ),
        ledger,
    )
    expected = [
        [(secret_type, 2, 2 + len(text))] for secret_type, text in samples.items()
    ]
    assert rows(findings_df, "doc_id", "secrets") == list(enumerate(expected))


def test_redacts_private_key_body_regardless_of_formatting(spark, ledger):
    lines = [
        "-----BEGIN TEST PRIVATE KEY-----",
        "bWFkZSB1cA",
        "bWFkZSB1cA==",
        "-----END TEST PRIVATE KEY-----",
    ]
    keys = [
        separator.join(lines)
        for separator in ("\r\n", "\\n", "\n    ", " ", '\\n" +\n"', "\n# ")
    ]
    keys += [separator.join(lines[:-1]) for separator in ("\n", "\\n", "\n    ")]
    keys += [
        "\n".join([lines[0], "Proc-Type: 4,ENCRYPTED", "", *lines[1:]]),
        keys[0].replace("KEY", "KEY BLOCK"),
    ]
    docs = documents(spark, [(n, f'key: "{key}", more') for n, key in enumerate(keys)])
    assert rows(redact_secrets(docs, ledger), "text") == [
        ('key: "[REDACTED]", more',)
    ] * len(keys)


def test_redacts_many_unterminated_keys_separately(spark, ledger):
    docs = documents(
        spark,
        [(1, "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA, and-so on " * 50_000)],
    )
    assert rows(redact_secrets(docs, ledger), "text") == [
        ("[REDACTED], and-so on " * 50_000,)
    ]


def test_redacts_overlapping_secrets_as_one_span(spark, ledger):
    docs = [
        (1, f"é secret={'a' * 32}, AKIA{'X' * 12}{'b' * 32}!", None, None, 0),
        (2, None, None, None, 7),
    ]
    assert rows(
        redact_secrets(documents(spark, docs), ledger), "doc_id", "text", "n_chars"
    ) == [
        (1, "é [REDACTED], [REDACTED][REDACTED]!", 35),
        (2, None, 7),
    ]


def test_redacts_all_secrets_in_large_document(spark, ledger):
    redacted_df = redact_secrets(
        documents(spark, [(1, "é token=made-up-1\n" * 100_000)]), ledger
    )
    assert rows(redacted_df, "text") == [("é [REDACTED]\n" * 100_000,)]
