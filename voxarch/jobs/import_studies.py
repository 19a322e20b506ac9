"""Import a directory of patient studies into the volume and mesh tables used by all reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.jobs.study_failures import print_failures
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.studies import (
    decode_study_meshes,
    decode_study_volumes,
    study_failures,
    classify_study_files,
)
from voxarch.records import FAILED, SUCCESS
from voxarch.sources.filesystem import escape_glob, validate_output_dir
from voxarch.sources.folders import scan_with_empty_files
from voxarch.sources.scratch import checkpoint
from voxarch.sources.tables import table_path, write_table


def import_studies(files: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite ``volume_slabs`` and ``jaw_meshes`` in ``data_dir`` with the readable assets in ``files``.

    Missing and unreadable assets are written to the ``study_failures`` table. Returns one row per asset found,
    with its status and either the number of voxels or points stored or the failure reason.
    """
    slabs = write_table(
        decode_study_volumes(files), table_path(data_dir, "volume_slabs")
    )
    meshes = write_table(decode_study_meshes(files), table_path(data_dir, "jaw_meshes"))

    shape = F.col("shape").cast("array<bigint>")
    volumes = slabs.select(
        "patient_id", F.lit("cbct"), shape[0] * shape[1] * shape[2]
    ).distinct()
    counts = volumes.union(meshes.select("patient_id", "jaw", F.size("points"))).toDF(
        "patient_id", "asset", "n_stored"
    )
    status = (
        F.when(F.col("n_stored").isNull(), FAILED).otherwise(SUCCESS).alias("status")
    )
    join_keys = ["patient_id", "asset"]
    assets = classify_study_files(files).filter(F.col("asset").isNotNull())
    assets = checkpoint(
        assets.join(counts, join_keys, "left").select(
            *join_keys, "path", status, "n_stored"
        )
    )

    # To get the failure reasons, re-decode only the few files that produced no rows.
    failed_files = broadcast_or_salted_join(
        files,
        assets.filter(F.col("status") == FAILED).select("path"),
        ["path"],
        how="left_semi",
    )
    failures = write_table(
        study_failures(files, failed_files), table_path(data_dir, "study_failures")
    )
    return assets.drop("path").join(failures.drop("file_path"), join_keys, "left")


def main(argv: Sequence[str] | None = None) -> None:
    studies_dir, data_dir = parse_arguments(
        "import_studies", argv, "studies_dir", "data_dir"
    )
    with command_session("import_studies") as spark:
        for name in ("volume_slabs", "jaw_meshes", "study_failures"):
            validate_output_dir(spark, table_path(data_dir, name), studies_dir)
        results = import_studies(scan_with_empty_files(spark, studies_dir), data_dir)
        results.groupBy("asset", "status").count().orderBy("asset", "status").show()
        print_failures(
            spark.read.parquet(escape_glob(table_path(data_dir, "study_failures")))
        )


if __name__ == "__main__":
    main()
