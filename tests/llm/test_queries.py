"""Test every corpus query on sample data, edge-case data with conflicting extra columns, and empty data."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.support import assert_same_rows, executed_plan, run_sql, get_sql_column_types
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.specs import build_spec_sql

DATASETS = ["sample", "odd", "empty"]

EXPECTED_SCHEMAS = {
    "secret_scan": "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint base_sha256:string spans:string",
    "language_id": "doc_id:bigint held_out:boolean lang_pred:string score:double",
    "host_quality": """doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint
        n_repeat_words:bigint base_failed:boolean kept:boolean host_rate:double host_blocked:boolean""",
    "bpe_encoding": "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
    "url_filter": "page_id:bigint host:string path:string rule:string verdict:string block_probability:double",
    "license_scan": "doc_id:bigint n_matches:bigint licenses:string coverage:double spans:string",
    "sharding": "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint grown_shard:int",
    "substring_dedup": "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
    "decontamination": """doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint items_sha256:string
        contaminated:boolean""",
    "jaccard_join": "doc_id:bigint n_shingles:bigint component_id:bigint group_size:bigint",
}

BRUTE_FORCE = {
    "secret_scan": brute_force.secret_counts,
    "host_quality": brute_force.quality_measures,
    "bpe_encoding": brute_force.token_digests,
    "substring_dedup": brute_force.removal_digests,
    "jaccard_join": brute_force.components,
}


@pytest.fixture(scope="module")
def result(spark, corpora):
    """Yield a lookup of result rows by query and dataset. Queries run concurrently, as small inputs leave cores idle."""

    def run_query(name, data):
        result_df = getattr(queries, name)(spark, corpora[data])
        records = result_df.collect()
        assert [":".join(column) for column in result_df.dtypes] == EXPECTED_SCHEMAS[
            name
        ].split()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(result_df)
        )
        return records

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, data): pool.submit(run_query, name, data)
            for name in EXPECTED_SCHEMAS
            for data in DATASETS
        }
        yield lambda name, data: futures[name, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_one_row_per_input_row(result, corpora, name, data):
    ids = read_rows(
        corpora[data],
        *(("pages", "page_id") if name == "url_filter" else ("documents", "doc_id"))
    )
    assert_same_rows([row[:1] for row in result(name, data)], ids)


@pytest.mark.parametrize("data", DATASETS[:2])
@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(result, corpora, name, data):
    expected = BRUTE_FORCE[name](
        read_rows(corpora[data], "documents", "doc_id", "text")
    )
    assert_same_rows([row[: len(expected[0])] for row in result(name, data)], expected)


@pytest.mark.parametrize("data", DATASETS[:2])
def test_decontamination_matches_brute_force(result, corpora, data):
    docs = read_rows(corpora[data], "documents", "doc_id", "text")
    expected = brute_force.contamination(
        docs, read_rows(corpora[data], "benchmark", "item_id", "text")
    )
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(result("decontamination", data), expected)


@pytest.mark.parametrize("name", ["substring_dedup", "decontamination", "jaccard_join"])
def test_query_matches_sql_spec(result, sample_dir, name):
    columns, expected = run_sql(sample_dir, build_spec_sql(name))
    assert (
        list(
            map(
                ":".join,
                zip(columns, get_sql_column_types(sample_dir, build_spec_sql(name))),
            )
        )
        == EXPECTED_SCHEMAS[name].split()
    )
    assert_same_rows(result(name, "sample"), expected)


def test_language_id_is_accurate_on_held_out_documents(result, sample_dir):
    languages = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = [row for row in result("language_id", "sample") if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.99 * len(held_out)


def test_quality_predictions_match_labels(result, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = [
        row
        for row in result("host_quality", "sample")
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in predictions) >= 0.99 * len(
        predictions
    )
    assert not any(
        row.kept and row.base_failed for row in result("host_quality", "sample")
    )


def test_license_scan_detects_sample_licenses_without_false_positives(
    result, sample_dir
):
    licenses = {
        "the MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: ",".join(
            sorted(name for phrase, name in licenses.items() if phrase in text)
        )
        for doc_id, text in docs
    }
    assert {
        row.doc_id: row.licenses for row in result("license_scan", "sample")
    } == expected


@pytest.mark.parametrize("data", DATASETS[:2])
def test_shards_are_balanced_with_correct_sizes_and_checksums(result, corpora, data):
    assignments = result("sharding", data)
    docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpora[data], "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in docs],
    )
    assert Counter((row.shard, row.slot) for row in assignments) == Counter(
        (n % 40, n // 40) for n in range(len(assignments))
    )


def test_cli_writes_complete_result(spark, result, corpora, tmp_path):
    main(
        [
            "license_scan",
            "--data-dir",
            corpora["odd"],
            "--output",
            str(tmp_path / "licenses"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "licenses")).collect(),
        result("license_scan", "odd"),
    )
