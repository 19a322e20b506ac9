"""Distributed prefix sums that avoid a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.sources.scratch import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame, sort_key: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``value`` over all preceding rows. ``sort_key`` must be unique.

    Rows are range-partitioned by ``sort_key`` and each partition is summed independently. Only one subtotal
    per shuffle partition is collected to the driver.
    """
    partitioned = checkpoint(
        df.repartitionByRange(sort_key).withColumn("_range", F.spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = [0]
    for partition_id in range(max(subtotals, default=0)):
        offsets.append(offsets[-1] + subtotals.get(partition_id, 0))
    partition_offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_range")]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        output_col, partition_offset + F.sum(value).over(running_window) - value
    ).drop("_range")
