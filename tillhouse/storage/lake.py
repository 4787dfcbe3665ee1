"""The layout of a lake under its base path."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.times import to_utc
from tillhouse.session import configure_session
from tillhouse.storage.bucketed import BucketedTable
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import (
    REPLACED,
    VERSION_TIMESTAMP_FORMAT,
    DatePartitionedTable,
    Table,
)

GLOB_CHARACTERS = set("*?[]{}\\")

RETENTION_SETTING = "spark.tillhouse.retention.days"
DEFAULT_RETENTION_DAYS = 7

BUCKETS_SETTING = "spark.tillhouse.live.buckets"
DEFAULT_BUCKETS = 16


class Lake:
    """The shared tables of the lake at ``base``. Open job-specific tables with ``table`` and ``dated_table``.

    ``facts_by_date`` partitions the gold fact table by date, as required for date-range backfills. Once written that
    way, the table stays partitioned. ``buckets`` overrides the session's bucket count for new live tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        facts_by_date: bool = False,
        buckets: int | None = None,
    ):
        if not base.strip() or GLOB_CHARACTERS & set(base):
            raise ValueError(f"the lake's base path must name one folder, not {base!r}")
        self.spark = configure_session(spark)
        self.files = HadoopFileSystem(spark, base)
        self.base = self.files.qualified(base).rstrip("/")
        self._buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

        self.order_events = self.table("bronze/order_events", schemas.BRONZE_ORDERS)
        self.user_snapshots = self.table("bronze/users", schemas.BRONZE_USERS)
        self.product_crawls = self.table("bronze/products", schemas.BRONZE_PRODUCTS)
        self.price_history = self.table("bronze/price_history", schemas.BRONZE_PRICES)
        self.shop_users = self._shop_copy("shop_users", schemas.SHOP_USERS)
        self.shop_products = self._shop_copy("shop_products", schemas.SHOP_PRODUCTS)
        self.shop_carts = self._shop_copy("shop_carts", schemas.SHOP_CARTS)

        self.silver_orders = self.dated_table(
            "silver/orders", schemas.SILVER_ORDERS, "order_date"
        )
        self.silver_users = self.table("silver/users", schemas.SILVER_USERS)
        self.silver_products = self.table("silver/products", schemas.SILVER_PRODUCTS)
        self.silver_prices = self.table("silver/prices", schemas.SILVER_PRICES)

        self.dim_date = self.table("gold/dim_date", schemas.DIM_DATE)
        self.dim_products = self.table("gold/dim_products", schemas.DIM_PRODUCTS)
        self.dim_users = self.table("gold/dim_users", schemas.DIM_USERS)
        self.dim_users_history = self.table(
            "gold/dim_users_history", schemas.DIM_USERS_HISTORY
        )
        self.dim_products_history = self.table(
            "gold/dim_products_history", schemas.DIM_PRODUCTS_HISTORY
        )
        self.daily_revenue = self.table("gold/daily_revenue", schemas.DAILY_REVENUE)
        self.buyer_sketches = self.table("gold/buyer_sketches", schemas.BUYER_SKETCHES)
        self.fact_orders: Table = self.dated_table(
            "gold/fact_orders", schemas.FACT_ORDERS, "date_key"
        )
        if not facts_by_date and not self.fact_orders.dates():
            self.fact_orders = self.table("gold/fact_orders", schemas.FACT_ORDERS)

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        facts_by_date: bool = False,
        buckets: int | None = None,
    ) -> "Lake":
        """Create an empty lake in the shared checkpoint folder. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"), facts_by_date, buckets)

    def path(self, folder: str) -> str:
        """Return the full path of a folder in the lake."""
        return f"{self.base}/{folder}"

    def workspace(self, folder: str) -> str:
        """Return the path that holds staged and replaced data for ``folder``, hidden from its readers."""
        return self.path(f"_workspace/{folder}")

    def table(self, folder: str, schema: StructType) -> Table:
        """Return the unpartitioned table in ``folder``."""
        return Table(
            self.spark, self.files, self.path(folder), self.workspace(folder), schema
        )

    def dated_table(
        self, folder: str, schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        """Return the table in ``folder``, partitioned by ``date_column``."""
        return DatePartitionedTable(
            self.spark,
            self.files,
            self.path(folder),
            self.workspace(folder),
            schema,
            date_column,
        )

    def bucketed_table(
        self, folder: str, schema: StructType, date_column: str, *keys: str
    ) -> BucketedTable:
        """Return the table in ``folder``, partitioned by ``date_column`` and bucketed by a hash of ``keys``."""
        storage_args = self.files, self.path(folder), self.workspace(folder)
        return BucketedTable(
            self.spark, *storage_args, schema, date_column, keys, self._buckets
        )

    def expired_versions(self, now: datetime) -> list[str]:
        """List the folders of replaced versions that are past the retention period. Their owner may delete them."""
        retention = timedelta(
            days=float(
                self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_DAYS))
            )
        )
        cutoff = f"{to_utc(now) - retention:{VERSION_TIMESTAMP_FORMAT}}"
        patterns = [f"_workspace/{'*/' * depth}{REPLACED}/*" for depth in (1, 2, 3)]
        versions = [
            folder
            for pattern in patterns
            for folder in self.files.matching(self.base, pattern)
        ]
        return [
            self.path(folder)
            for folder in versions
            if folder.rpartition("/")[2] < cutoff
        ]

    def require(self, folder: str = "") -> None:
        """Fail fast if the lake or one of its folders does not exist, e.g. because of a mistyped base path."""
        if not self.files.exists(self.path(folder)):
            raise FileNotFoundError(
                f"{self.path(folder)} does not exist; check the lake's base path"
            )

    def _shop_copy(self, name: str, schema: StructType) -> Table:
        return self.table(f"bronze/{name}", schemas.columns(schema, schemas.COPY_AUDIT))
