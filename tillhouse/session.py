"""SparkSession setup and the configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    # Split skewed join keys across tasks even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines compress to a few bytes each, so even a table of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Arrow batches of whole documents or files would otherwise use hundreds of megabytes in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # A duplicate key within one JSON value should not cause the whole file to be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streams accept arbitrarily late data, so keep state on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark sizes tasks by compressed bytes, and the shop's narrow rows expand 20x when they are sorted or hashed.
# The defaults of 128 MB per scan task and 64 MB per shuffle task would therefore need gigabytes of memory per task.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Rows take about four times as many bytes in a shuffle as in Parquet.
_STORED_BYTES_PER_PARTITION = 2 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    # Iterative jobs and streams rerun the same stages, so enlarge the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression would double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to the session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_partitions_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session for the Parquet scan ``df`` so that larger tables get more tasks rather than larger ones.

    Adaptive query execution coalesces small partitions but cannot split those of an aggregation, so shuffles must
    start with enough partitions for the largest table. The initial partition count is only ever increased.
    """
    spark = apply_job_settings(df.sparkSession, TASK_SIZE_SETTINGS)
    stored_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    required_partitions = -(-stored_bytes // _STORED_BYTES_PER_PARTITION)
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)
    return df


def get_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a session. The master, memory and shared directory are configured through ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_job_settings(SparkSession.getActiveSession() or builder.getOrCreate())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as in local development and tests."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which scales with the largest table read."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    )
