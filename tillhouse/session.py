"""SparkSession creation and configuration for the lakehouse jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Defaults for sessions that the library starts itself. spark-submit and the caller override them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.compression.codec": "snappy",
    # Unlike legacy INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run executes many small plans. These three settings keep generated code cached and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A cluster may still be starting its executors, so the current core count is only a lower bound on its parallelism.
MIN_CLUSTER_TASKS = 200


def get_spark(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Storage credentials and the master come from ``settings`` or spark-submit."""
    overrides = list((settings or {}).items())
    # SparkConf picks up spark-submit settings only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return configure_session(SparkSession.builder.config(conf=conf).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for skew join handling and parallelism."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_default_conf(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is small.
    set_default_conf(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
    )
    cores = spark.sparkContext.defaultParallelism
    parallelism = str(cores if is_local(spark) else max(2 * cores, MIN_CLUSTER_TASKS))
    set_default_conf(spark, "spark.sql.shuffle.partitions", parallelism)
    # Spark would otherwise start one task per date partition just to list a table's files.
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    return spark


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the config entries whose keys start with ``prefix`` and a dot, with both stripped from the keys."""
    keys = (key for key in spark.conf.getAll if key.startswith(f"{prefix}."))
    return {key.removeprefix(f"{prefix}."): spark.conf.get(key) for key in keys}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
