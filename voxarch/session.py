"""Spark session setup for the command-line jobs. Library functions accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Compression and explode make size estimates far too low, so broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small partitions: a few megabytes of shuffled slabs or meshes take seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Writing the success and failure partitions concurrently avoids sorting all decoded voxels.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per operator makes the long geometry expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_BATCH_BYTES = 2 << 20


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about :data:`SMALL_BATCH_BYTES` for actions run inside the block.

    Larger rows are sent individually. Without this limit, voxel or point rows fill Spark's default 64 MiB
    batches, and each worker uses several times that much memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)
