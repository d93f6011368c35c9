"""SparkSession builders with default configuration for the library's jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Neither group of settings affects results. This group cannot be changed after the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shelfcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and the resources come from ``spark-submit`` or from ``settings``."""
    settings = {**STARTUP_CONFIG, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if key not in settings and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, with file splits and shuffle partitions sized for ``cores``."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    }
    return build_session(settings={**local_config, **(settings or {})})


def register_pickle_by_value() -> None:
    """Pickle the library's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
