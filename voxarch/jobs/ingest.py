"""Ingest volumes and scans from an intake directory into Parquet tables, so they are decoded only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.operators.assets import SCAN_SUFFIX, VOLUME_SUFFIX
from voxarch.operators.scoring import LinearModel, intensity_features, score_features
from voxarch.sources.nifti import scan_nifti_volumes
from voxarch.sources.stl import scan_stl_meshes
from voxarch.sources.tables import write_table


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return ``(path, content)`` for files whose path ends with ``suffix`` (case-sensitive)."""
    return files.filter(F.col("path").endswith(suffix)).select("path", "content")


def ingest_volumes(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the slabs of every ``.nii.gz`` file and return the written table.

    Slabs are written to the ``status=SUCCESS`` partition. Unreadable files are quarantined with their errors in
    ``status=FAILED`` in the same pass.
    """
    return write_table(
        scan_nifti_volumes(filter_by_suffix(files, VOLUME_SUFFIX)), output_dir, "status"
    )


def ingest_meshes(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the points and triangles of every ``.stl`` file, with the same layout as :func:`ingest_volumes`."""
    return write_table(
        scan_stl_meshes(filter_by_suffix(files, SCAN_SUFFIX)), output_dir, "status"
    )


def infer_volumes(
    files: DataFrame, model: LinearModel, features_dir: str, results_dir: str
) -> DataFrame:
    """Run both stages on CT files: write each file's intensity features, then score them and write the results."""
    slabs = scan_nifti_volumes(filter_by_suffix(files, VOLUME_SUFFIX))
    features = write_table(intensity_features(slabs), features_dir)
    return write_table(score_features(features, model), results_dir)
