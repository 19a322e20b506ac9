"""A Parquet table that supports upserts, for clusters without a transactional table format."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.sources import filesystem


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored under ``version=N/kind=changes|since_M|full``.

    An upsert writes only the changed rows, so its cost scales with the batch, and reads return the latest
    version of each key. A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted
    write is invisible to readers and is overwritten by the next one. Only one job may write at a time.

    Once ``compact_after`` versions are live, the most recent ones are compacted into a single version that
    supersedes everything since version M. An older version is included only if it is no larger than the
    newer ones combined, so small changes never rewrite a large table and write amplification is logarithmic.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        versions = self._live_versions()
        return (
            self._newest(self._stored(versions))
            if len(versions) > 1
            else self._stored(versions).drop("version")
        )

    def lookup(self, df: DataFrame, can_broadcast: bool | None = None) -> DataFrame:
        """Return the current rows whose keys appear in ``df``.

        For a small batch, the table is scanned but not shuffled. Callers that have already materialized and
        sized the distinct keys can set ``can_broadcast``; see ``fits`` in :func:`broadcast_or_salted_join`.
        """
        versions = self._live_versions()
        if not versions:
            return self._stored(versions).drop("version")
        keys_df = df.select(*self.keys)
        if can_broadcast is None:
            keys_df = keys_df.distinct()
        return self._newest(
            broadcast_or_salted_join(
                self._stored(versions),
                keys_df,
                self.keys,
                how="left_semi",
                fits=can_broadcast,
            )
        )

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows. ``changes`` must contain at most one row per key."""
        versions = self._live_versions()
        next_version = max(versions, default=0) + 1
        df = changes.select(*self.schema.names)
        kind = "changes"
        if len(versions) >= self.compact_after:
            to_compact = self._worth_merging(versions)
            combined = df.withColumn("version", F.lit(next_version)).unionByName(
                self._stored(to_compact)
            )
            retained_versions = versions.keys() - to_compact.keys()
            df = self._newest(combined)
            kind = (
                f"since_{max(retained_versions) + 1}" if retained_versions else "full"
            )
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.folder}/version={next_version}/kind={kind}")

    def _worth_merging(self, versions: dict[int, str]) -> dict[int, str]:
        """Select the versions to compact.

        The selection starts at the oldest version that is no larger than all newer ones combined, and
        always includes the latest version.
        """
        start_version, newer_bytes = max(versions), 0
        for version in sorted(versions, reverse=True):
            size = filesystem.get_total_bytes(
                self.spark, f"{self.folder}/version={version}/kind={versions[version]}"
            )
            start_version = version if size <= newer_bytes else start_version
            newer_bytes += size
        return {
            version: kind
            for version, kind in versions.items()
            if version >= start_version
        }

    def _live_versions(self) -> dict[int, str]:
        """Return ``{version: kind}`` for the committed versions that have not been superseded by a compaction."""
        markers = filesystem.expand_glob(
            self.spark, f"{filesystem.escape_glob(self.folder)}/version=*/*/_SUCCESS"
        )
        matches = (
            re.search(r"version=(\d+)/kind=(\w+)/_SUCCESS$", marker)
            for marker in markers
        )
        kind_by_version = {int(match[1]): match[2] for match in matches}
        live_versions, min_covered_version = {}, math.inf
        for version, kind in sorted(kind_by_version.items(), reverse=True):
            if version < min_covered_version:
                live_versions[version] = kind
                min_covered_version = int(
                    {"changes": version, "full": 0}.get(
                        kind, kind.removeprefix("since_")
                    )
                )
        return live_versions

    def _stored(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return (
                self.spark.range(1).select(*columns, F.lit(0).alias("version")).limit(0)
            )
        root = filesystem.escape_glob(self.folder)
        paths = [
            f"{root}/version={version}/kind={kind}"
            for version, kind in versions.items()
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*paths).drop("kind")

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("age", version_rank)
            .filter(F.col("age") == 1)
            .select(*self.schema.names)
        )
