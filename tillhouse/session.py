"""Spark session setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Cluster size, memory and spark.checkpoint.dir are left to spark-submit or spark-defaults.conf.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk with RocksDB, since it grows with the number of orders.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-query overhead, since a load scheduled every minute runs many small queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "tillhouse", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with ``DEFAULT_SPARK_CONFIG``, overridden by ``config``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONFIG, **(config or {})})
        .getOrCreate()
    )
