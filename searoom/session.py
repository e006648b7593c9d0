"""SparkSession setup for the CLI. These settings do not affect the library's results."""

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no usable statistics for the default INT96, which prevents predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2000 partitions Spark reports each task's average shuffle block size, which hides join skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep streaming state off-heap and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A search generates more classes than the default cache size of 100, which would force recompilation at every step.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Set the master, memory and partition counts via `config` or spark-submit."""
    return (
        SparkSession.builder.appName("searoom")
        .config(map=RECOMMENDED_CONFIG | (config or {}))
        .getOrCreate()
    )
