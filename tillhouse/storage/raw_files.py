"""Write files to the raw zone.

Bronze ingests each path once, so a raw file must be complete when it appears and immutable afterwards. Spark writes to
a staging directory, partitioned by a ``folder`` column, and the files are then renamed into the layout bronze reads.
"""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions
from tillhouse.sizing import repartition_for_write
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)

# JSON array files are not splittable, so keep them small. Line-delimited files can be split on read.
RECORDS_PER_ARRAY = 20_000
LINES_PER_FILE = 1_000_000

# Object stores implement a rename as a copy, so run renames concurrently.
CONCURRENT_RENAMES = 16


def safe_path_segment(name: Column) -> Column:
    """Return ``name`` if it is a safe path segment, otherwise its hash, to prevent path traversal."""
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]{0,63}\z"), name).otherwise(
        F.concat(F.lit("~"), F.md5(name))
    )


def line_writer(lines_df: DataFrame) -> DataFrameWriter:
    """Return a writer that produces a few size-limited files per ``folder``, splitting large folders across tasks."""
    return (
        repartition_for_write(lines_df, "folder")
        .write.partitionBy("folder")
        .option("maxRecordsPerFile", LINES_PER_FILE)
    )


def json_array_writer(
    records_df: DataFrame, per_file: int = RECORDS_PER_ARRAY
) -> DataFrameWriter:
    """Return a writer that produces one JSON array per file, each with up to roughly ``per_file`` records.

    ``records_df`` must have the columns ``folder``, ``folder_size`` (the folder's record count), ``record_id``
    (unique) and ``json`` (the serialized record).
    """
    file_no = F.pmod(
        F.xxhash64("record_id"),
        F.greatest(F.ceil(F.col("folder_size") / per_file), F.lit(1)),
    )
    json_array = F.concat(
        F.lit("[\n"), F.array_join(F.collect_list("json"), ",\n"), F.lit("\n]")
    )
    numbered_df = records_df.select("folder", file_no.alias("file_no"), "json")
    # Partial aggregation does not reduce the data size for collect_list, so shuffle before aggregating.
    repartitioned_df = numbered_df.repartition(
        get_shuffle_partitions(records_df.sparkSession), "folder", "file_no"
    )
    arrays_df = repartitioned_df.groupBy("folder", "file_no").agg(
        json_array.alias("value")
    )
    return (
        arrays_df.select("folder", "value")
        .write.format("text")
        .partitionBy("folder")
        .option("maxRecordsPerFile", 1)
    )


def publish_folders(
    lake: Lake, writer: DataFrameWriter, target_dir: str, prefix: str, extension: str
) -> None:
    """Publish each output folder as a unit under ``target_dir``, skipping any that exist (e.g. after a retry)."""

    def publish_folder(staged_path: str, final_path: str) -> None:
        if lake.files.exists(final_path):
            log.info("%s is already stored and stays as it is", final_path)
            return
        for source_path, renamed_path in _iter_file_moves(
            lake, staged_path, staged_path, prefix, extension
        ):
            lake.files.move(source_path, renamed_path)
        lake.files.move(staged_path, final_path)

    with lake.files.staging(lake.workspace(target_dir)) as staging_dir:
        writer.save(f"{staging_dir}/files")
        _move_concurrently(
            publish_folder, _iter_folder_moves(lake, f"{staging_dir}/files", target_dir)
        )


def publish_files_once(
    lake: Lake,
    write_fn: Callable[[str], None],
    staging_dir: str,
    target_dir: str,
    prefix: str,
    extension: str,
) -> None:
    """Stage files with ``write_fn`` and publish them idempotently to the shared folders under ``target_dir``.

    ``staging_dir`` identifies the run and is retained with a completion marker. A retry that finds the marker skips
    the write and only moves the remaining staged files.
    """
    if not lake.files.exists(f"{staging_dir}/_WRITTEN"):
        write_fn(staging_dir)
        lake.files.touch(f"{staging_dir}/_WRITTEN")
    for staged_path, final_path in _iter_folder_moves(lake, staging_dir, target_dir):
        _move_concurrently(
            lake.files.move,
            _iter_file_moves(lake, staged_path, final_path, prefix, extension),
        )


def _iter_folder_moves(
    lake: Lake, staging_dir: str, target_dir: str
) -> Iterator[tuple[str, str]]:
    for name in lake.files.names(staging_dir):
        yield f"{staging_dir}/{name}", lake.path(
            f"{target_dir}/{unquote(name.removeprefix('folder='))}"
        )


def _iter_file_moves(
    lake: Lake, source_dir: str, target_dir: str, prefix: str, extension: str
) -> Iterator[tuple[str, str]]:
    for name in lake.files.names(source_dir):
        yield f"{source_dir}/{name}", f"{target_dir}/{prefix}-{name.rpartition('.')[0]}.{extension}"


def _move_concurrently(
    move_fn: Callable[[str, str], None], path_pairs: Iterator[tuple[str, str]]
) -> None:
    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        for future in [pool.submit(move_fn, *pair) for pair in path_pairs]:
            future.result()
