"""Test that query schemas and rows match their SQL specifications on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.odd_shop import EdgeCaseShop
from tests.support import (
    assert_same_rows,
    executed_plan,
    run_sql,
    get_sql_column_types,
    write_tables,
)
from tillhouse.specs import PACKAGE_FOLDER, build_spec_sql

PACKAGES = (
    "ingest",
    "layers",
    "learning",
    "maintenance",
    "plans",
    "quality",
    "reports",
    "streaming",
)
MODULES = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in PACKAGE_FOLDER.glob("*/sql/*.sql")}
)


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseShop(seed=1).tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single query on such small inputs leaves most cores idle."""

    def run_query(name, data):
        result_df = QUERIES[name](spark, folders[data])
        records = result_df.collect()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python", executed_plan(result_df)
        )
        return result_df.dtypes, records

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(results, folders, name, data):
    dtypes, actual_rows = results[name, data].result()
    expected_columns, expected_rows = run_sql(folders[data], build_spec_sql(name))
    assert dtypes == list(
        zip(expected_columns, get_sql_column_types(folders[data], build_spec_sql(name)))
    )
    assert expected_rows or data == "empty"
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_query_without_sql_spec_handles_edge_case_and_empty_input(results, name, data):
    _, actual_rows = results[name, data].result()
    assert actual_rows or data == "empty"
