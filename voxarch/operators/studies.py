"""Load patient studies from an intake folder, with the data a viewer needs to open them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import apply_affine, vector
from voxarch.functions.rigid import AXES
from voxarch.functions.text import format_template
from voxarch.operators.assets import ASSET_PATHS, asset_type_for_path
from voxarch.operators.meshes import with_pose
from voxarch.operators.poses import JAW_KEY, JAWS
from voxarch.operators.stages import filter_failed, filter_successful
from voxarch.operators.volumes import grid_geometry, volume_intensity_range
from voxarch.records import FAILED
from voxarch.sources.nifti import scan_nifti_headers, scan_nifti_volumes
from voxarch.sources.stl import scan_stl_meshes

READY, MISSING = "READY", "MISSING"


def classify_study_files(files: DataFrame) -> DataFrame:
    """Filter ``(path, content)`` rows to study folders, adding ``patient_id`` and the ``asset`` type, if any."""
    path = F.col("path")
    patient_id = F.substring_index("path", "/", 1)
    asset = asset_type_for_path(patient_id, path).alias("asset")
    return files.filter(path.contains("/")).select(
        patient_id.alias("patient_id"), asset, path, "content"
    )


def decode_study_volumes(files: DataFrame) -> DataFrame:
    """Decode study volumes into slabs, skipping unreadable files."""
    slabs = scan_nifti_volumes(
        classify_study_files(files).filter(F.col("asset") == "cbct")
    )
    return filter_successful(slabs).select(
        "patient_id", "k_start", "shape", "affine", "voxels"
    )


def decode_study_meshes(files: DataFrame) -> DataFrame:
    """Decode study jaw scans into meshes, skipping unreadable files."""
    meshes = scan_stl_meshes(
        classify_study_files(files).filter(F.col("asset").isin(*JAWS))
    )
    return filter_successful(meshes).select(
        "patient_id", F.col("asset").alias("jaw"), "points", "faces"
    )


def study_failures(
    files: DataFrame, files_to_validate: DataFrame | None = None
) -> DataFrame:
    """Return ``(patient_id, asset, file_path, reason, error_message)`` for each missing or unreadable asset.

    Each top-level folder in the ``(path, content)`` input is a study. If only a known subset of files
    may be unreadable, pass it as ``files_to_validate`` to skip decoding the rest.
    """
    study_files = classify_study_files(files).drop("content")
    patient_id = F.col("patient_id")
    expected_paths = F.array(
        *[
            F.struct(F.lit(asset), format_template(template, id=patient_id))
            for asset, template in ASSET_PATHS.items()
        ]
    )
    missing = (
        study_files.groupBy("patient_id")
        .agg(F.collect_set("asset").alias("present"))
        .select("*", F.inline(expected_paths).alias("asset", "file_path"))
        .filter(~F.array_contains("present", F.col("asset")))
        .withColumns(
            {
                "reason": F.lit(MISSING),
                "error_message": F.lit("there is no file at this path"),
            }
        )
        .drop("present")
    )
    assets = classify_study_files(
        files if files_to_validate is None else files_to_validate
    )
    asset = F.col("asset")
    volumes = scan_nifti_headers(assets.filter(asset == "cbct"))
    scans = scan_stl_meshes(assets.filter(asset.isin(*JAWS)))
    unreadable = filter_failed(volumes.unionByName(scans, allowMissingColumns=True))
    return missing.union(unreadable.select(missing.columns))


def load_studies(files: DataFrame, poses: DataFrame) -> DataFrame:
    """Return the volume grid, intensity range and posed jaw centroids per top-level folder of ``(path, content)`` rows.

    A study is ``MISSING`` if any of its three assets is absent and ``FAILED`` if any is unreadable.
    Metrics are null unless it is ``READY``. Files are aggregated map-side, so their content is never shuffled.
    """
    asset_counts = (
        classify_study_files(files)
        .groupBy("patient_id")
        .agg(F.count("asset").alias("n_assets"))
    )
    volumes = volume_intensity_range(decode_study_volumes(files), "shape", "affine")
    volumes = volumes.select("patient_id", *grid_geometry(), "min_value", "max_value")
    metrics = volumes.join(
        _posed_centres(decode_study_meshes(files), poses), "patient_id"
    )

    status = (
        F.when(F.col("n_assets") < len(ASSET_PATHS), MISSING)
        .when(F.col("nx").isNull(), FAILED)
        .otherwise(READY)
    )
    studies = asset_counts.join(metrics, "patient_id", "left")
    return studies.select("patient_id", status.alias("status"), *metrics.columns[1:])


def _posed_centres(meshes: DataFrame, poses: DataFrame) -> DataFrame:
    """Return the posed jaw centroids, one row per patient with both scans.

    A rigid transform commutes with the mean, so the pose is applied after averaging the points.
    """
    points = meshes.select(*JAW_KEY, F.inline_outer("points"))
    centroids = with_pose(
        points.groupBy(*JAW_KEY).agg(*[F.avg(axis).alias(axis) for axis in AXES]), poses
    )
    pivot_cols = [
        F.max(F.when(F.col("jaw") == jaw, coordinate)).alias(f"{jaw}_{axis}")
        for jaw in JAWS
        for axis, coordinate in zip(AXES, apply_affine(F.col("pose"), vector(*AXES)))
    ]
    patients = centroids.groupBy("patient_id").agg(
        F.count("*").alias("n_jaws"), *pivot_cols
    )
    return patients.filter(F.col("n_jaws") == len(JAWS)).drop("n_jaws")
