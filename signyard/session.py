"""SparkSession setup and tuning for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every key seen. With RocksDB it need not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, which the widest projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query gets its own class loader and recompiles everything.
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated for listeners after every AQE update, so keep it cheap.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count. The core count is unreliable while executors scale up."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_or_create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to the deployment."""
    builder = SparkSession.builder.appName("signyard")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session that retries failed tasks, as a cluster would."""
    return get_or_create_session(
        {
            "spark.master": f"local[{cores},2]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": str(cores),
            # Parsing is CPU-intensive, so even small inputs benefit from using all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
    )
