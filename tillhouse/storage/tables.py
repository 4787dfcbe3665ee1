"""Tables with explicit schemas, stored as plain Parquet directories. Each table supports one writer at a time."""

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.sizing import repartition_for_write
from tillhouse.storage.files import HadoopFileSystem

# Spark's partition directory name for null values.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ROWS_PER_FILE = 5_000_000

# Replaced data is archived in this subdirectory of the table's workspace, by replacement timestamp.
REPLACED = "replaced"
VERSION_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def partition_name(date: Column) -> Column:
    """Return a date's partition value: its ISO string, or ``NULL_DATE_PARTITION`` for null."""
    return F.coalesce(date.cast("string"), F.lit(NULL_DATE_PARTITION))


class Table:
    """An unpartitioned table at ``path``. Staged and replaced data is stored separately in ``workspace``."""

    def __init__(
        self,
        spark: SparkSession,
        files: HadoopFileSystem,
        path: str,
        workspace: str,
        schema: StructType,
    ):
        self.spark = spark
        self.files = files
        self.path = path
        self.workspace = workspace
        self.schema = schema
        self._outgoing = f"{workspace}/outgoing"

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.files.exists(self._current_path())

    def read(self) -> DataFrame:
        """Read the table. Raise ``FileNotFoundError`` if it does not exist."""
        self.require()
        return self._scan(self._current_path())

    def require(self) -> None:
        """Raise if the table does not exist, so an incomplete first write is not mistaken for an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"the table {self.path} does not exist")

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def overwrite(self, rows: DataFrame, load: str | None = None) -> int:
        """Write ``rows`` to a staging directory, swap it in once complete, and return the row count.

        ``rows`` may be derived from the table itself. The previous version is archived in the workspace. For a table
        built from appended loads, ``load`` names the single load it contains after the overwrite.
        """
        self.recover()
        with self.files.staging(self.workspace) as staging_dir:
            row_count = self._write(
                rows,
                f"{staging_dir}/rows/load={load}" if load else f"{staging_dir}/rows",
            )
            try:
                if self.files.exists(self.path):
                    self.files.move(self.path, self._outgoing)
                self.files.move(f"{staging_dir}/rows", self.path)
            finally:
                self.recover()
        return row_count

    def append_once(self, rows: DataFrame, load: str) -> int:
        """Atomically append ``rows`` as the named load and return the number of rows added.

        The table is left unchanged if the load already exists or ``rows`` is empty.
        """
        self.recover()
        if self.files.exists(self.load_path(load)):
            return 0
        with self.files.staging(self.workspace) as staging_dir:
            row_count = self._write(rows, f"{staging_dir}/rows")
            if row_count:
                self.files.move(f"{staging_dir}/rows", self.load_path(load))
        return row_count

    def loads(self) -> list[str]:
        """Return the sorted names of the appended loads."""
        return [
            name.removeprefix("load=")
            for name in self.files.matching(self.path, "load=*")
        ]

    def load_path(self, load: str) -> str:
        """Return the directory of an appended load."""
        return f"{self.path}/load={load}"

    def read_load(self, load: str) -> DataFrame:
        """Read an appended load, or return an empty DataFrame if it added no rows."""
        path = self.load_path(load)
        return (
            self._scan(path)
            if self.files.exists(path)
            else create_empty_df(self.spark, self.schema)
        )

    def recover(self) -> None:
        """Complete or roll back an interrupted overwrite. Call this before a read-modify-write."""
        if not self.files.exists(self._outgoing):
            return
        if self.files.exists(self.path):
            self.files.move(self._outgoing, self._new_replaced_path())
        else:
            self.files.move(self._outgoing, self.path)

    def _new_replaced_path(self) -> str:
        return f"{self.workspace}/{REPLACED}/{datetime.now(UTC):{VERSION_TIMESTAMP_FORMAT}}"

    def _current_path(self) -> str:
        """Return the table path, or the previous version's path between the two renames of a swap."""
        swap_in_progress = not self.files.exists(self.path) and self.files.exists(
            self._outgoing
        )
        return self._outgoing if swap_in_progress else self.path

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame, path: str) -> int:
        return _save(rows.select(self.schema.names), path)


class DatePartitionedTable(Table):
    """A table partitioned by ``date_column``.

    Dates are ISO strings or ``NULL_DATE_PARTITION``. Date lists scale with the date range, not with data volume.

    A partition update is written once to a staging directory, committed by a single pending marker, and then renamed
    into place. Readers see the full update as soon as the marker exists, even if the writer fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: HadoopFileSystem,
        path: str,
        workspace: str,
        schema: StructType,
        date_column: str,
    ):
        super().__init__(spark, files, path, workspace, schema)
        self.date_column = date_column
        self._partition_columns = [date_column]

    def read(self) -> DataFrame:
        """Read the table. Raise ``FileNotFoundError`` if it does not exist."""
        return (
            self.read_partitions(self.partitions())
            if self._pending_stages()
            else super().read()
        )

    def partitions(self) -> list[str]:
        """Return the partition directories, relative to the table path."""
        return sorted(
            {
                name
                for root, dropped in self._roots()
                for name in self._partitions_in(root) - dropped
            }
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        scans = []
        for root, dropped in self._roots():
            paths = [f"{root}/{name}" for name in sorted(set(partitions) - dropped)]
            if paths := list(filter(self.files.exists, paths)):
                scans.append(self._scan(*paths, root=root))
        return union_all(scans) if scans else create_empty_df(self.spark, self.schema)

    def dates(self) -> list[str]:
        """Return the table's partition dates, sorted."""
        return sorted(
            {
                name.split("/")[0].removeprefix(f"{self.date_column}=")
                for name in self.partitions()
            }
        )

    def dates_from(self, first: str, last: str) -> list[str]:
        """Return the partition dates from ``first`` to ``last``, inclusive."""
        return [
            date
            for date in self.dates()
            if date != NULL_DATE_PARTITION and first <= date <= last
        ]

    def dates_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``rows``."""
        dates_df = (
            rows.select(self.date_column)
            .distinct()
            .select(partition_name(F.col(self.date_column)))
        )
        return sorted(date for (date,) in dates_df.collect())

    def read_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the partitions for the given dates."""
        return self.read_partitions(self._partitions_on(dates))

    def replace_dates(self, rows: DataFrame, dates: Collection[str]) -> None:
        """Overwrite the date partitions present in ``rows`` and drop any of ``dates`` that receive no rows.

        ``rows`` may be derived from the table itself.
        """
        self._change(
            rows,
            lambda written_partitions: {
                *written_partitions,
                *self._partitions_on(dates),
            },
        )

    def recover(self) -> None:
        """Recover from an interrupted overwrite and apply pending commits. Call this before a read-modify-write."""
        super().recover()
        for staging_dir in self._pending_stages():
            self._apply(staging_dir)

    def _change(
        self,
        rows: DataFrame,
        get_partitions_to_replace: Callable[[set[str]], Collection[str]],
    ) -> None:
        """Add ``rows`` and drop the existing data in ``get_partitions_to_replace(written_partitions)``."""
        if not self.exists():
            self.overwrite(rows)
            return
        self.recover()
        with self.files.staging(self.workspace) as staging_dir:
            self._write(rows, f"{staging_dir}/rows")
            for partition in get_partitions_to_replace(
                self._partitions_in(f"{staging_dir}/rows")
            ):
                if self.files.exists(f"{self.path}/{partition}"):
                    self.files.touch(f"{staging_dir}/dropping/{partition}")
            self.files.touch(self._marker(staging_dir))
            self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> None:
        if partitions_to_drop := self._partitions_in(f"{staging_dir}/dropping"):
            archive_dir = self._new_replaced_path()
            for partition in sorted(partitions_to_drop):
                if self.files.exists(f"{self.path}/{partition}"):
                    self.files.move(
                        f"{self.path}/{partition}", f"{archive_dir}/{partition}"
                    )
            self.files.move(f"{staging_dir}/dropping", f"{staging_dir}/dropped")
        for partition in sorted(self._partitions_in(f"{staging_dir}/rows")):
            staged_path, final_path = (
                f"{staging_dir}/rows/{partition}",
                f"{self.path}/{partition}",
            )
            for suffix in (
                [f"/{file}" for file in self.files.names(staged_path)]
                if self.files.exists(final_path)
                else [""]
            ):
                self.files.move(staged_path + suffix, final_path + suffix)
        self.files.move(self._marker(staging_dir), f"{staging_dir}/_APPLIED")

    def _marker(self, staging_dir: str) -> str:
        return f"{self.workspace}/pending/{staging_dir.rpartition('/')[2]}"

    def _pending_stages(self) -> list[str]:
        return [
            f"{self.workspace}/{name}"
            for name in self.files.names(f"{self.workspace}/pending")
        ]

    def _roots(self) -> list[tuple[str, set[str]]]:
        """Return the root directories that make up the table, each with the dropped partitions to exclude."""
        staging_dirs = self._pending_stages()
        dropped = {
            name
            for staging_dir in staging_dirs
            for name in self._partitions_in(f"{staging_dir}/dropping")
        }
        return [
            *((f"{staging_dir}/rows", set()) for staging_dir in staging_dirs),
            (self._current_path(), dropped),
        ]

    def _partitions_in(self, root: str) -> set[str]:
        return set(
            self.files.matching(
                root, "/".join(f"{column}=*" for column in self._partition_columns)
            )
        )

    def _partitions_on(self, dates: Collection[str]) -> list[str]:
        return [f"{self.date_column}={date}" for date in dates]

    def _scan(self, *paths: str, root: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", root or self._current_path()
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names)

    def _write(self, rows: DataFrame, path: str) -> int:
        repartitioned_df = repartition_for_write(
            self._stored_form(rows), *self._partition_columns
        )
        return _save(repartitioned_df, path, *self._partition_columns)


def _save(rows: DataFrame, path: str, *partition_by: str) -> int:
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.options(compression="snappy", maxRecordsPerFile=ROWS_PER_FILE)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get["rows"]
