"""Checks and reports over an object store inventory, which may contain multiple rows per object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions.paths import (
    folder_depths,
    leading_segments,
    parent_prefix,
    prefix_at_depth,
    uri_bucket,
    uri_key,
)
from voxarch.operators.joins import broadcast_or_salted_join, salted_join

OBJECT_KEY = ["bucket_name", "object_key"]

OK, WARN, ERROR = "OK", "WARN", "ERROR"


def split_object_uri(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Parse a URI column into ``bucket_name`` and ``object_key`` columns. Either may be empty."""
    return df.withColumns(
        {
            "bucket_name": uri_bucket(F.col(uri_col)),
            "object_key": uri_key(F.col(uri_col)),
        }
    )


def audit_paths(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Check each ``(check_id, uri, is_file)`` row against the inventory, adding bucket, key, ``level`` and ``passed``.

    A missing file or a URI without a bucket is an ``ERROR``. A prefix with no matching keys is only
    a ``WARN`` and passes, since an output folder is expected to be empty before the first run.
    """
    checks = split_object_uri(manifest).fillna({"is_file": True})
    objects = inventory.select(*OBJECT_KEY)
    prefixes = _existing_prefixes(checks.filter(~F.col("is_file")), objects).withColumn(
        "is_file", F.lit(False)
    )
    existing_paths = (
        objects.withColumn("is_file", F.lit(True)).unionByName(prefixes).distinct()
    )
    existing_paths = existing_paths.withColumn("found", F.lit(True))

    level = (
        F.when(F.coalesce("bucket_name", F.lit("")) == "", ERROR)
        .when(F.col("found"), OK)
        .when(F.col("is_file"), ERROR)
        .otherwise(WARN)
    )
    joined = salted_join(
        checks, existing_paths, [*OBJECT_KEY, "is_file"], ["check_id"], "left"
    )
    return joined.select(
        *checks.columns, level.alias("level"), (level != ERROR).alias("passed")
    )


def _existing_prefixes(prefixes: DataFrame, objects: DataFrame) -> DataFrame:
    """Return prefixes of existing keys, including every requested prefix that matches at least one key.

    A prefix is a folder plus an optional partial entry name. Truncating that folder's entries to the
    prefix lengths requested for it turns ``startswith`` into an equi-join.
    """
    key, depth = F.col("object_key"), F.col("depth")
    prefix_lengths = prefixes.select(
        "bucket_name",
        parent_prefix(key).alias("folder"),
        F.length(key).alias("n_chars"),
    )
    entries = objects.withColumn("depth", F.explode(folder_depths(key))).select(
        "bucket_name",
        prefix_at_depth(key, depth).alias("folder"),
        leading_segments(key, depth + 1).alias("entry"),
    )
    candidates = broadcast_or_salted_join(
        entries.distinct(),
        prefix_lengths.distinct(),
        ["bucket_name", "folder"],
        spread_by=["entry"],
    )
    return candidates.select(
        "bucket_name", F.left("entry", "n_chars").alias("object_key")
    )


def audit_summary(audit_results: DataFrame) -> DataFrame:
    """Count the checks by level for each ``check_group`` and report whether all of them passed."""
    counts = [
        F.count_if(F.col("level") == level).alias(f"n_{level.lower()}")
        for level in (OK, WARN, ERROR)
    ]
    return audit_results.groupBy("check_group").agg(
        *counts, F.bool_and("passed").alias("passed")
    )


def folder_usage(inventory: DataFrame) -> DataFrame:
    """Return the object count, total bytes and last modified time of each folder, including subfolders.

    Objects are pre-aggregated by parent folder, so only those subtotals are rolled up to the ancestors.
    """
    latest_objects = inventory.groupBy(*OBJECT_KEY).agg(
        F.max(F.struct("modified_at", "size_bytes")).alias("last")
    )
    folder_totals = latest_objects.groupBy(
        "bucket_name", parent_prefix(F.col("object_key")).alias("folder")
    ).agg(
        F.count("*").alias("n_objects"),
        F.sum(F.coalesce("last.size_bytes", F.lit(0))).alias("total_bytes"),
        F.max("last.modified_at").alias("last_modified"),
    )
    return (
        folder_totals.withColumn("depth", F.explode(folder_depths(F.col("folder"))))
        .groupBy(
            "bucket_name",
            prefix_at_depth(F.col("folder"), F.col("depth")).alias("prefix"),
        )
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )
