"""Hash-bucketed tables for streaming updates that affect a few keys at a time."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import materialize_with_metric
from tillhouse.storage.tables import DatePartitionedTable, partition_name

# A partition is compacted when it has this many more files than its size requires.
MAX_SMALL_FILES = 16
TARGET_FILE_BYTES = 32 * 1024 * 1024


class BucketedTable(DatePartitionedTable):
    """A table with set semantics, partitioned by date and bucketed by a hash of ``keys``.

    A batch reads only the partitions for its keys and dates. New rows are appended as new files, and a partition is
    rewritten only to delete rows or compact small files. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: HadoopFileSystem,
        path: str,
        workspace: str,
        schema: StructType,
        date_column: str,
        keys: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, files, path, workspace, schema, date_column)
        self._partition_columns = [date_column, "bucket"]
        self.keys = list(keys)
        markers = files.matching(self._current_path(), "_BUCKETS-*")
        self.buckets = int(markers[0].removeprefix("_BUCKETS-")) if markers else buckets

    def rows_at(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the key and date columns."""
        return self._matching(
            keys_df, [*self.keys, self.date_column], self._partitions_of(keys_df)
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on the key columns, across all dates."""
        suffixes = tuple(
            f"/bucket={bucket}"
            for (bucket,) in keys.select(self._bucket()).distinct().collect()
        )
        return self._matching(
            keys,
            self.keys,
            [name for name in self.partitions() if name.endswith(suffixes)],
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. ``rows_at`` and ``rows_of`` deduplicate on read."""
        self.recover()
        self._add(df, self._partitions_of(df))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the difference. This is idempotent."""
        columns = self.schema.names
        union_df = old_df.select(*columns, F.lit(False).alias("is_new")).union(
            new_df.select(*columns, F.lit(True))
        )
        df = union_df.groupBy(columns).agg(
            F.bool_or("is_new").alias("is_new"), F.bool_and("is_new").alias("only_new")
        )
        is_new = F.col("is_new")
        metric = F.struct(
            F.collect_set(self._partition()),
            F.collect_set(F.when(~is_new, self._partition())),
        )
        diff_df, (partitions, with_deletes) = materialize_with_metric(
            df.filter(is_new == F.col("only_new")), metric
        )
        self._add(
            diff_df.filter(is_new), partitions, diff_df.filter(~is_new), with_deletes
        )

    def _add(
        self,
        df: DataFrame,
        partitions: Collection[str],
        removed: DataFrame | None = None,
        with_deletes: Collection[str] = (),
    ) -> None:
        if not partitions and self.exists():
            return
        df = df.select(self.schema.names)
        if partitions_to_rewrite := {
            *with_deletes,
            *filter(self._is_fragmented, partitions),
        }:
            df = df.union(self.read_partitions(partitions_to_rewrite))
            df = (
                df.subtract(removed.select(self.schema.names))
                if with_deletes
                else df.distinct()
            )
        self._change(df, lambda _: partitions_to_rewrite)

    def _is_fragmented(self, partition: str) -> bool:
        folder = f"{self.path}/{partition}"
        excess_files = len(self.files.names(folder)) - MAX_SMALL_FILES
        return (
            excess_files >= 0
            and excess_files >= self.files.size(folder) // TARGET_FILE_BYTES
        )

    def _matching(
        self, keys_df: DataFrame, columns: list[str], partitions: Collection[str]
    ) -> DataFrame:
        # Wrap the join key in a struct for null-safe equality.
        key = F.struct(
            *[
                F.col(name).cast(self.schema[name].dataType).alias(name)
                for name in columns
            ]
        ).alias("_key")
        matched_df = lookup_join(
            self.read_partitions(partitions).select("*", key),
            keys_df.select(key).distinct(),
            "_key",
            "semi",
        )
        return matched_df.select(self.schema.names).distinct()

    def _bucket(self) -> Column:
        keys = [F.col(key).cast(self.schema[key].dataType) for key in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets))

    def _partition(self) -> Column:
        date = partition_name(F.col(self.date_column))
        return F.concat(
            F.lit(f"{self.date_column}="),
            date,
            F.lit("/bucket="),
            self._bucket().cast("string"),
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self._partition()).distinct().collect()]

    def _partitions_on(self, dates: Collection[str]) -> list[str]:
        return [
            f"{name}/bucket={bucket}"
            for name in super()._partitions_on(dates)
            for bucket in range(self.buckets)
        ]

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._bucket().alias("bucket"))

    def _write(self, df: DataFrame, path: str) -> int:
        count = super()._write(df, path)
        self.files.touch(f"{path}/_BUCKETS-{self.buckets}")
        return count
