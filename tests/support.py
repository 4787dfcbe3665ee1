"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.inputs import INPUT_TABLES

INGEST_TIME = datetime(2025, 1, 2, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a process crashing mid-operation."""


def arrow_table(schema: StructType, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Missing columns are null."""
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema, timestamp_utc=False))


def frame(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records: Iterable) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return 1, math.inf if math.isnan(value) else float(f"{value:.6e}")
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, records), key=lambda record: tuple(map(sort_key, record)))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with _connect_duckdb(data_dir) as conn:
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def get_sql_column_types(data_dir: str | Path, statement: str) -> list[str]:
    """Return the column types of a DuckDB statement as Spark type names."""
    with _connect_duckdb(data_dir) as conn:
        type_names = [str(dtype).lower() for dtype in conn.sql(statement).types]
    return [
        {"varchar": "string", "integer": "int", "hugeint": "bigint"}.get(name, name)
        for name in type_names
    ]


def _connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(path: str) -> list[Path]:
    """Recursively list the non-hidden files under a lake directory."""
    return sorted(file for file in local_path(path).rglob("[!._]*") if file.is_file())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution (AQE) changes if the query has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return executed_plan(df)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner, method: str, when=lambda *args, **kwargs: True) -> Iterator[None]:
    """Patch ``owner.method`` to raise ``SimulatedCrash`` on calls matching ``when``, and assert the block fails."""
    original = getattr(owner, method)

    def crash_or_delegate(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_or_delegate), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def order(order_id, created_at="2025-01-01T10:00:00", **overrides) -> dict:
    """Build a raw order from valid defaults and optional field overrides."""
    defaults = {
        "order_id": order_id,
        "user_id": 1,
        "product_id": 1,
        "price": "12.5",
        "quantity": 3,
    }
    return defaults | {"created_at": created_at} | overrides


def loaded(
    record: dict, ingest_time: datetime = INGEST_TIME, source_file: str = "raw/a"
) -> dict:
    """Build a bronze row by adding ingestion metadata to a raw record."""
    return record | {
        "ingest_time": ingest_time,
        "source_file": source_file,
        "data_source": "test",
    }


def make_message(
    offset: int,
    payload: dict | str | None,
    broker_time: datetime = datetime(2025, 1, 1, 23),
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "partition_id": 0,
        "broker_time": broker_time,
        "payload": text,
    }
