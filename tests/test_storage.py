"""Test that tables stay readable and recoverable after interrupted writes, and that scratch data uses shared storage."""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    final_plan,
    frame,
    local_path,
    rows,
    session_settings,
    stopping,
)
from tillhouse import sizing
from tillhouse.schemas import DATE, LONG, columns
from tillhouse.storage import bucketed, tables
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lake import RETENTION_SETTING, Lake
from tillhouse.storage.scratch import materialize, create_scratch_folder, scratch_scope

SCHEMA = columns(n=LONG, day=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FRIDAY = date(2025, 1, 10)
EXISTING_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def plain(spark, lake):
    table = lake.table("plain", SCHEMA)
    table.overwrite(frame(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.fixture
def dated(spark, lake):
    table = lake.dated_table("dated", SCHEMA, "day")
    table.overwrite(frame(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize("base", ["", " ", "/data/*"])
def test_lake_rejects_blank_or_glob_base_path(spark, base):
    with pytest.raises(ValueError, match="base path"):
        Lake(spark, base)


def test_tables_are_stored_as_snappy_parquet(spark, dated):
    assert rows(spark.read.parquet(dated.path)) == EXISTING_ROWS
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(dated.path)
    } == {"SNAPPY"}


def test_date_filter_prunes_partitions(dated):
    assert "PartitionFilters: [isnotnull(day" in final_plan(
        dated.read().filter(F.col("day") == MONDAY)
    )
    assert len(dated.read_dates(["2025-01-06", "2030-01-01"]).inputFiles()) == 1


def test_append_once_is_idempotent_and_skips_empty_loads(spark, lake):
    table = lake.table("appended", SCHEMA)
    assert table.append_once(frame(spark, SCHEMA, []), "0") == 0
    assert not table.exists()
    assert [
        table.append_once(frame(spark, SCHEMA, EXISTING_ROWS), load_id)
        for load_id in "112"
    ] == [3, 0, 3]
    assert spark.read.parquet(table.path).count() == 6


@pytest.mark.parametrize("kind", ["plain", "dated"])
def test_failed_overwrite_preserves_existing_data(spark, request, kind):
    table = request.getfixturevalue(kind)
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('bad row')) AS n", "curdate() AS day"
            )
        )
    assert rows(table.read()) == rows(spark.read.parquet(table.path)) == EXISTING_ROWS


def test_overwrite_interrupted_between_renames_leaves_table_readable(plain):
    with stopping(
        HadoopFileSystem, "move", when=lambda _, source, target: target == plain.path
    ):
        plain.overwrite(plain.read().filter("n = 1"))
    assert rows(plain.read()) == EXISTING_ROWS
    plain.recover()
    plain.overwrite(plain.read().filter("n = 2"))
    assert rows(plain.read()) == [(2, TUESDAY)]


def test_replace_dates_clears_target_partitions_without_new_rows_and_preserves_others(
    dated,
):
    untouched_files = list_data_files(f"{dated.path}/day=2025-01-07")
    updated_df = dated.read().filter("n <> 2").withColumn("day", F.lit(FRIDAY))
    dated.replace_dates(updated_df, ["2025-01-06", tables.NULL_DATE_PARTITION])
    assert rows(dated.read()) == [(1, FRIDAY), (2, TUESDAY), (3, FRIDAY)]
    assert list_data_files(f"{dated.path}/day=2025-01-07") == untouched_files
    assert list_data_files(dated.workspace) == list_data_files(
        f"{dated.workspace}/replaced"
    )


def test_replace_dates_writes_data_once(dated):
    with patch.object(tables, "_save", wraps=tables._save) as save_spy:
        dated.replace_dates(dated.read().withColumn("n", -F.col("n")), [])
    assert save_spy.call_count == 1


@pytest.mark.parametrize("renames", range(6))
def test_replace_dates_interrupted_at_any_rename_is_atomic_and_recoverable(
    spark, dated, renames
):
    expected = [(1, FRIDAY), (3, None), (4, TUESDAY)]
    call_counter = count()
    with stopping(
        HadoopFileSystem, "move", when=lambda *_: next(call_counter) == renames
    ):
        dated.replace_dates(
            frame(spark, SCHEMA, [(1, FRIDAY), (4, TUESDAY)]), ["2025-01-06"]
        )
    assert rows(dated.read()) == rows(dated.read_dates(dated.dates())) == expected
    dated.recover()
    assert rows(spark.read.parquet(dated.path)) == expected


def test_replaced_versions_expire_after_retention_period(spark, lake, plain):
    plain.overwrite(plain.read().filter("n = 1"))
    in_two_days = datetime.now(UTC) + timedelta(days=2)
    assert lake.expired_versions(in_two_days) == []
    with session_settings(spark, {RETENTION_SETTING: "1"}):
        (expired_path,) = lake.expired_versions(in_two_days)
    assert rows(spark.read.parquet(expired_path)) == EXISTING_ROWS


def test_bucketed_table_appends_new_rows_and_rewrites_only_files_with_deletes(
    spark, lake
):
    table = lake.bucketed_table("bucketed", SCHEMA, "day", "n")
    table.append(frame(spark, SCHEMA, [(n, MONDAY) for n in range(100)]))
    original_files = set(list_data_files(table.path))
    table.revise(
        frame(spark, SCHEMA, [(1, MONDAY)]),
        frame(spark, SCHEMA, [(1, MONDAY), (100, MONDAY), (101, None)]),
    )
    assert original_files < set(list_data_files(table.path))
    for _ in range(2):
        table.revise(
            table.rows_at(frame(spark, SCHEMA, [(1, MONDAY), (101, None)])),
            frame(spark, SCHEMA, []),
        )
    assert len(original_files - set(list_data_files(table.path))) == 1
    assert rows(table.read(), "n") == [(n,) for n in range(101) if n != 1]


def test_bucketed_table_compacts_small_files_and_preserves_bucket_count(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_SMALL_FILES", 2)
    for n in range(5):
        table = Lake(spark, lake.base, buckets=n + 1).bucketed_table(
            "bucketed", SCHEMA, "day", "n"
        )
        table.append(frame(spark, SCHEMA, [(0, MONDAY), (n, MONDAY)]))
        assert len(list_data_files(table.path)) <= 2
    assert rows(table.rows_of(spark.range(9).toDF("n")), "n") == [
        (n,) for n in range(5)
    ]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    table = lake.dated_table("busy", SCHEMA, "day")
    orders_df = spark.range(50_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", "date_from_unix_date(int(id > 9)) AS day"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.overwrite(orders_df)
    assert (
        len(list_data_files(f"{table.path}/day=1970-01-01"))
        == 1
        < len(list_data_files(f"{table.path}/day=1970-01-02"))
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert local_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert local_path(file).exists()
    assert not local_path(file).exists()


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "rows")
