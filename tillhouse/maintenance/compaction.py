"""Compact a bronze table by removing duplicate loads of raw files and merging small files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.bronze import BronzeLoader
from tillhouse.operators.lookup import lookup_join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """Counts of the rows kept and removed by compaction."""

    kept: int
    removed: int


def keep_earliest_loads(bronze_df: DataFrame) -> DataFrame:
    """Return all rows from each raw file's earliest load, including duplicates within that load."""
    earliest_loads = bronze_df.groupBy("source_file").agg(
        F.min("ingest_time").alias("ingest_time")
    )
    return lookup_join(
        bronze_df, earliest_loads, ["source_file", "ingest_time"], "left_semi"
    ).select(bronze_df.columns)


def compact_bronze(
    loader: BronzeLoader, bronze_df: DataFrame | None = None
) -> CompactionResult:
    """Rewrite the earliest loads into a few evenly sized files, committing them only once the write completes.

    Reads the loader's own table unless ``bronze_df`` supplies the rows of a table stored elsewhere.
    """
    if loader.open_claim():
        raise RuntimeError(
            f"a load of {loader.source.name} is unfinished; run it again before compacting"
        )
    loader.table.recover()
    df = loader.table.read() if bronze_df is None else bronze_df
    input_count = df.count()
    output_count = loader.table.overwrite(
        keep_earliest_loads(df).hint("rebalance", "ingest_time"), load="compacted"
    )
    result = CompactionResult(output_count, input_count - output_count)
    log.info("compacted %s: %s", loader.table.path, result)
    return result
