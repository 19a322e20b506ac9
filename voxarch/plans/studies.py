"""Ingestion and export jobs and reports for patient study and CT series files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.functions.affine import alias_vector
from voxarch.functions.text import format_template
from voxarch.jobs import ingest
from voxarch.jobs.assemble_series import assemble_series
from voxarch.jobs.deidentify import audit_copies, deidentify
from voxarch.jobs.import_studies import import_studies
from voxarch.operators.assets import ASSET_PATHS, VOLUME_SUFFIX
from voxarch.operators.poses import latest_pose
from voxarch.operators.scoring import get_latest_model
from voxarch.operators.stages import filter_failed, filter_successful
from voxarch.operators.studies import load_studies, study_failures
from voxarch.operators.volumes import dimensions, slice_checksums
from voxarch.plans.volumes import VOXELS_CTE
from voxarch.records import SUCCESS
from voxarch.session import small_batches
from voxarch.sources.named_files import read_named_files
from voxarch.sources.nifti import (
    scan_nifti_headers,
    scan_nifti_volumes,
    sink_nifti_volumes,
)
from voxarch.sources.scratch import checkpoint, resolve_output_dir
from voxarch.sources.tables import read_slabs, read_table, write_table

# This secret is public, so pseudonyms derived from it provide no privacy protection.
DEMO_SECRET = b"trial run"


def _affine_columns() -> list[Column]:
    return [
        F.col("affine")[4 * row + column].alias(f"a{row}{column}")
        for row in range(3)
        for column in range(4)
    ]


def study_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's status, plus the volume grid, intensity range and posed jaw centres of ready studies."""
    poses = latest_pose(read_table(spark, data_dir, "pose_edits"))
    return load_studies(read_table(spark, data_dir, "study_files"), poses)


def study_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import studies from the intake directory into a separate archive and report each asset's outcome."""
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "imported-studies")
    return import_studies(read_table(spark, data_dir, "study_files"), target_dir)


def volume_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all CT files as slabs and return per-slice checksums, plus one row per unreadable file."""
    files = read_table(spark, data_dir, "study_files")
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "volumes")
    ingested_df = ingest.ingest_volumes(files, target_dir)
    checksums = slice_checksums(filter_successful(ingested_df))
    dim_cols = alias_vector(dimensions(), "nx", "ny", "nz")
    slices = checksums.select(
        "file_path",
        "k",
        "status",
        *dim_cols,
        "n_finite",
        "value_sum",
        "i_moment",
        "j_moment",
    )
    failures = filter_failed(ingested_df).select(
        "file_path", F.lit(-1).alias("k"), "status", "error_message"
    )
    return slices.unionByName(failures, allowMissingColumns=True)


def mesh_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all jaw scans as triangle meshes and return each point with its triangle corner count.

    A file that is unreadable or has no triangles produces one row with ``point_id`` -1.
    """
    files = read_table(spark, data_dir, "study_files")
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "meshes")
    ingested_df = ingest.ingest_meshes(files, target_dir)
    n_faces = F.nullif(F.array_size("faces"), F.lit(0)).cast("long").alias("n_faces")
    corners = ingested_df.select(
        "*", n_faces, F.explode_outer(F.flatten("faces")).alias("corner")
    )
    point_id = F.coalesce("corner", F.lit(-1)).cast("long").alias("point_id")
    point = F.get("points", "corner")
    return (
        corners.groupBy("file_path", point_id, "status", "n_faces", "error_message")
        .agg(
            *[F.first(point[axis]).alias(axis) for axis in "xyz"],
            F.nullif(F.count("corner"), F.lit(0)).alias("n_corners"),
        )
        .select(
            "file_path",
            "point_id",
            "status",
            "x",
            "y",
            "z",
            "n_corners",
            "n_faces",
            "error_message",
        )
    )


def nifti_affine_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage format and voxel-to-patient affine matrix of each readable CT file."""
    files = ingest.filter_by_suffix(
        read_table(spark, data_dir, "study_files"), VOLUME_SUFFIX
    )
    dim_cols = alias_vector(dimensions(), "nx", "ny", "nz")
    headers = filter_successful(scan_nifti_headers(files))
    return headers.select(
        "file_path",
        "big_endian",
        "datatype",
        *dim_cols,
        "affine_source",
        *_affine_columns(),
    )


def volume_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each CT file with the latest voxel model, writing an intermediate feature table."""
    model = get_latest_model(read_table(spark, data_dir, "model_weights"), "voxels")
    files = read_table(spark, data_dir, "study_files")
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "volume-scores")
    return ingest.infer_volumes(
        files, model, f"{target_dir}/features", f"{target_dir}/results"
    )


def study_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return study load failures: each missing or unreadable volume or scan, with its cause."""
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "study-failures")
    return write_table(
        study_failures(read_table(spark, data_dir, "study_files")), target_dir
    )


def dicom_deidentification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: bytes = DEMO_SECRET,
) -> DataFrame:
    """Run a trial de-identification: write a pseudonymised copy of each series file and audit its contents.

    Copies shared outside the clinic need the clinic's own ``secret``, which ``voxarch.jobs.deidentify`` requires.
    """
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "deidentified")
    links = deidentify(
        read_table(spark, data_dir, "series_files"),
        f"{target_dir}/copies",
        f"{target_dir}/links",
        secret,
    )
    return audit_copies(links, f"{target_dir}/copies")


def dicom_volume_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each consistent DICOM series as a volume and return slice checksums, plus one row per rejected series."""
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "assembled-series")
    slabs, _, rejected_df = assemble_series(
        read_table(spark, data_dir, "series_files"), target_dir
    )
    slices = slice_checksums(slabs).select(
        "series_uid",
        "k",
        F.lit(SUCCESS).alias("status"),
        F.col("owner_id").alias("patient_id"),
        *alias_vector(dimensions(), "nx", "ny", "nz"),
        "value_sum",
        "i_moment",
        "j_moment",
        *_affine_columns(),
    )
    return slices.unionByName(
        rejected_df.withColumn("k", F.lit(-1)), allowMissingColumns=True
    )


def volume_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each complete volume as NIfTI in the study directory layout, then read it back and report checksums."""
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "exported-volumes")
    export_path = format_template(ASSET_PATHS["cbct"], id=F.col("patient_id"))
    with small_batches(spark):
        written_files = sink_nifti_volumes(
            read_slabs(spark, data_dir).withColumn("file_name", export_path), target_dir
        )

        slices = slice_checksums(
            scan_nifti_volumes(
                read_named_files(written_files, target_dir).toDF("path", "content")
            )
        )
        file_totals = slices.groupBy("file_path", "shape", "affine").agg(
            *[
                F.sum(column).alias(column)
                for column in ("n_finite", "value_sum", "i_moment", "j_moment")
            ],
            F.sum(F.col("k") * F.col("value_sum")).alias("k_moment"),
        )
        # Checkpoint the totals so the files are read inside this block, while the small batch size applies.
        file_totals = checkpoint(file_totals)
    patients = (
        read_table(spark, data_dir, "volume_slabs").select("patient_id").distinct()
    )
    status = (
        F.when(F.col("file_path").isNull(), "INCOMPLETE")
        .otherwise(SUCCESS)
        .alias("status")
    )
    dim_cols = alias_vector(dimensions(), "nx", "ny", "nz")
    joined_df = patients.join(file_totals, export_path == F.col("file_path"), "left")
    return joined_df.select(
        "patient_id",
        status,
        "file_path",
        *dim_cols,
        *_affine_columns(),
        *file_totals.columns[3:],
    )


_STORED_AFFINE_COLUMNS = ", ".join(
    f"a[{n + 1}]::FLOAT::DOUBLE AS a{n // 4}{n % 4}" for n in range(12)
)

VOLUME_EXPORT_SQL = f"""
WITH {VOXELS_CTE},
files AS (
    SELECT patient_id, printf('%s/%s_cbct/%s_cbct.nii.gz', patient_id, patient_id, patient_id) AS file_path,
           nx, ny, nz, {_STORED_AFFINE_COLUMNS}, count(*) FILTER (isfinite(intensity)) AS n_finite,
           sum(value) AS value_sum, sum(i * value) AS i_moment, sum(j * value) AS j_moment, sum(k * value) AS k_moment
    FROM (SELECT *, if(isfinite(intensity), intensity, 0) AS value FROM voxels) JOIN headers USING (patient_id)
    GROUP BY patient_id, nx, ny, nz, a HAVING count(*) = nx * ny * nz
)
SELECT patient_id, if(file_path IS NULL, 'INCOMPLETE', 'SUCCESS') AS status, files.* EXCLUDE (patient_id)
FROM headers LEFT JOIN files USING (patient_id)
"""
