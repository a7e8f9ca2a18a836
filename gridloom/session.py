"""A Spark session tuned for the jobs, and scoped config overrides. Any other session works too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with history, so store it on disk and checkpoint it incrementally.
    STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Speed up building and compiling wide plans: disable per-expression call site capture, verbose
    # plan descriptions and per-session class loaders, and enlarge the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master comes from ``spark-submit`` or ``overrides``."""
    builder = SparkSession.builder.appName("gridloom")
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
