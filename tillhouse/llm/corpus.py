"""Shared helpers for corpus operators: document columns, Arrow batch processing and checkpointing.

An operator first selects the few columns that it needs, so other input columns never affect it, whatever their names.
Its result has one row per input row, with a ``row_key`` for joining it back to the input.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import configure_session, set_default_conf
from tillhouse.sizing import estimate_bytes, repartition_for_parsing
from tillhouse.storage.scratch import materialize_with_count

# Approximate bytes of text per block, which bounds Python worker memory. A longer text gets its own block.
BLOCK_BYTES = 1 << 20

# Arrow buffers double as they grow, so keep the batch size slightly below a power of two.
ARROW_BATCH_SIZE = "3800k"

LIBRARY_FOLDER = str(Path(__file__).resolve().parents[2])
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the document text, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a non-null key of document id and text hash. The hash distinguishes rows with duplicate or null ids."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "row_key"
    )


def content_hash(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return F.unhex(F.sha2(content, 256))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, repartitioned across the available cores."""
    # Estimate the size before projecting: text is nearly all of the data, but Spark's estimate shrinks with every
    # dropped column.
    return repartition_for_parsing(
        docs.select(doc_id(), sanitized_text(), *extra_cols), estimate_bytes(docs)
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to blocks of rows holding about ``block_bytes`` in the ``sized_by`` column (text or hash arrays).

    ``func`` must return the columns of ``schema`` in order, each as a list, NumPy array or Arrow array. It may return
    any number of rows.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, batch[sized_by], block_bytes):
                yield pa.record_batch(list(func(block)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def to_utf8_bytes(block: pa.RecordBatch) -> list[bytes]:
    """Return the block's ``text`` values as UTF-8 bytes."""
    return block["text"].cast(pa.large_binary()).to_pylist()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to the shared checkpoint directory and return the checkpointed DataFrame and its row count.

    The upstream shuffle files are never read again, so Spark is asked to clean them up immediately.
    """
    conf = configure_session(df.sparkSession).conf
    if conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize_with_count(df)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_with_count(df)
    finally:
        conf.unset(SHUFFLE_CLEANUP_KEY)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``checkpoint_and_count`` and return only the DataFrame."""
    return checkpoint_and_count(df)[0]


def prepare_workers(spark: SparkSession) -> None:
    """Limit Python worker memory use and make the library importable from an uninstalled checkout."""
    set_default_conf(
        configure_session(spark),
        "spark.sql.execution.arrow.maxBytesPerBatch",
        ARROW_BATCH_SIZE,
    )
    worker_env = spark.sparkContext.environment
    # Sharing one allocator lets NumPy and Arrow reuse each other's freed memory.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if LIBRARY_FOLDER not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, LIBRARY_FOLDER])


def _split_batch(
    batch: pa.RecordBatch, sizing_col: pa.Array, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = (
        pc.multiply(sizing_col.value_lengths(), 8)
        if pa.types.is_list(sizing_col.type)
        else pc.binary_length(sizing_col)
    )
    offsets = np.append(0, np.cumsum(sizes.to_numpy()))
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end
