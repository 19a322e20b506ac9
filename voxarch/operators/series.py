"""Consistency checks for DICOM slices, grouped by series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dicom_series_check(headers: DataFrame) -> DataFrame:
    """Check that each series has contiguous, unique instance numbers and exactly one patient ID."""
    series = (
        headers.filter(F.col("series_uid").isNotNull())
        .groupBy("series_uid")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_distinct("instance_number").alias("n_instances"),
            F.min("instance_number").alias("first_instance"),
            F.max("instance_number").alias("last_instance"),
        )
    )
    n_expected = F.col("last_instance").cast("long") - F.col("first_instance") + 1
    n_missing = F.coalesce(n_expected - F.col("n_instances"), F.lit(0))
    is_consistent = (
        (n_missing == 0)
        & (F.col("n_instances") == F.col("n_files"))
        & (F.col("n_patients") == 1)
    )
    return series.withColumns({"n_missing": n_missing, "consistent": is_consistent})
