"""SparkSession setup for the CLI, and session config accessors for operators."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Needed to restore archives in which pandas stored dates as nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Without this, writing a cached DataFrame produces one file per shuffle partition, even for small data.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A run consists of many short jobs, so reduce per-job overhead: cache more generated code, list up to
    # a few hundred date partitions on the driver, and skip capturing Python call sites for columns.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rows can arrive arbitrarily late, so streaming state is never evicted and is stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with `settings`.

    `DEFAULTS` apply only to keys not set by `settings`, spark-submit or spark-defaults.conf.
    """
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    app_settings = {
        "spark.app.name": "marquee",
        "spark.ui.enabled": "false",
        **(settings or {}),
    }
    effective_conf = SparkContext.getOrCreate(
        SparkConf().setAll(list(app_settings.items()))
    ).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULTS.items()
        if not effective_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
