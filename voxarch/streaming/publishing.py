"""Keep a stored table in sync with a streaming aggregation."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voxarch.sources.keyed_table import KeyedTable

# State is never evicted without a watermark, so use RocksDB to keep it on disk instead of on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """A streaming query and the table it maintains, which can be read at any time."""

    query: StreamingQuery
    table: KeyedTable

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def build_checkpointed_writer(
    stream: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``trigger_interval``, or uses ``availableNow`` if it is unset."""
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint_dir))
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def publish_changes(
    aggregation: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Upsert the rows changed by each micro-batch into ``{output_dir}/table``.

    After a restart, Spark replays the unfinished batch from ``{output_dir}/checkpoint``. This is safe
    because the replay produces the same rows and the upsert is idempotent.
    """
    spark = aggregation.sparkSession
    table = KeyedTable(spark, f"{output_dir}/table", aggregation.schema, keys)
    writer = build_checkpointed_writer(
        aggregation, f"{output_dir}/checkpoint", trigger_interval
    ).outputMode("update")
    with _use_rocksdb_state_store(spark):
        return LiveTable(
            writer.foreachBatch(lambda changes, _: table.upsert(changes)).start(), table
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults, without overriding explicit session settings.

    A query copies the configuration when it starts, so the defaults can be unset afterwards.
    """
    missing_keys = [
        key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
