"""JDBC access to the shop's relational database."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import get_conf_by_prefix

SETTING_PREFIX = "spark.tillhouse.shop"
JDBC_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class ShopDatabase:
    """A JDBC database whose driver jar is on the classpath. ``connections`` limits concurrent connections.

    ``properties`` are passed to the driver unchanged, e.g. ``user``, ``password`` and the ``driver`` class name.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def configured(cls, spark: SparkSession) -> "ShopDatabase | None":
        """Build from the session config, or return None if ``url`` is unset. Other settings become JDBC properties."""
        properties = get_conf_by_prefix(spark, SETTING_PREFIX)
        url = properties.pop("url", None)
        return cls(spark, url, properties) if url else None

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to ``schema``. The read is range-partitioned on the first column, an integer key."""
        key = schema.names[0]
        min_key, max_key = self._load(
            query=f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        ).first()
        df = self._load(
            dbtable=table,
            partitionColumn=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
            fetchsize=JDBC_FETCH_SIZE,
            preferTimestampNTZ="true",
        )
        return df.select(
            [F.col(column.name).cast(column.dataType) for column in schema]
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` into a table atomically.

        Spark commits each task separately and may retry tasks, so rows are written to a staging table and then
        deduplicated and inserted in a single statement. ``df`` must therefore include the table's key.
        """
        staging_table = f"{table}_load_{uuid4().hex[:12]}"
        column_list = ", ".join(df.columns)
        self._execute(
            f"CREATE TABLE {staging_table} AS SELECT {column_list} FROM {table} WHERE 1 = 0"
        )
        try:
            self._append(df, staging_table)
            self._execute(
                f"INSERT INTO {table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def advance_serial(self, table: str, key: str) -> None:
        """Advance a PostgreSQL sequence past explicitly inserted keys, so the shop's next insert gets a unique key."""
        if self.url.startswith("jdbc:postgresql:"):
            self._execute(
                f"SELECT setval(pg_get_serial_sequence('{table}', '{key}'), MAX({key})) FROM {table}"
            )

    def _load(self, **options: str | int) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.url, **self.properties, **options
        )

    def _append(self, df: DataFrame, table: str) -> None:
        # The shop's timestamps have no time zone. Writing timestamp_ntz keeps executor time zones from shifting them.
        ntz_casts = {
            name: F.col(name).cast("timestamp_ntz")
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        options = {
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": JDBC_FETCH_SIZE,
        }
        df.withColumns(ntz_casts).write.save(
            format="jdbc", mode="append", url=self.url, **self.properties, **options
        )

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connect = java.sql.DriverManager.getConnection
        if class_name := self.properties.get("driver"):
            # DriverManager cannot find drivers in jars passed to spark-submit.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            connect = loader.loadClass(class_name).newInstance().connect
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().execute(statement)
