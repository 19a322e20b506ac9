"""Assemble valid DICOM series into the volume table used by all volume reports.

Series are validated and sorted using only their headers. One metadata row per series is then joined back to the
files, and each file is converted to a slab. Pixel data is not shuffled as long as that metadata can be broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.functions import affine as A
from voxarch.functions.numeric import sum_columns
from voxarch.jobs.command import parse_arguments, command_session
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.stages import filter_failed, filter_successful
from voxarch.records import SUCCESS
from voxarch.sources.dicom import scan_slice_headers, scan_slice_pixels
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.folders import scan_with_empty_files
from voxarch.sources.scratch import materialize_to_parquet
from voxarch.sources.tables import table_path, write_table

# A series is uneven if its slice step is below the minimum, or a slice deviates by more than this fraction of a step.
MIN_STEP_MM = 0.001
MAX_POSITION_DEVIATION = 0.1

# DICOM uses LPS coordinates, so x and y are negated to convert to RAS patient space.
_LPS_TO_RAS = (-1, -1, 1)

_OUTPUT_TABLES = ("volume_slabs", "rejected_files", "rejected_series")


class AssemblyResult(NamedTuple):
    """The output tables. ``slabs`` also includes each volume's ``series_uid`` and ``owner_id`` (DICOM patient ID)."""

    slabs: DataFrame
    rejected_files: DataFrame
    rejected_series: DataFrame


def _extract_vector(column: str, offset: int = 0) -> A.Vector:
    return [F.col(column)[offset + axis] for axis in range(3)]


def _dot(a: A.Vector, b: A.Vector) -> Column:
    return sum_columns(x * y for x, y in zip(a, b))


def _project_onto_normal(vector: A.Vector) -> Column:
    return _dot(
        vector,
        A.cross(_extract_vector("orientation"), _extract_vector("orientation", 3)),
    )


def assign_slice_indices(headers: DataFrame) -> DataFrame:
    """Return each unique slice with its index ``k`` and its series' ``status``, ``shape`` and ``affine``.

    Slices are deduplicated by series and instance UID, keeping the lowest path. A series is ``MIXED`` if its slices
    differ in patient, size, orientation or spacing, ``SINGLE`` if it has one slice, and ``UNEVEN`` if unevenly spaced.
    """
    key = ["series_uid", "instance_uid"]
    first_by_path = F.min(
        F.struct(*headers.drop(*key, "status", "error_message").columns)
    )
    slices = (
        headers.groupBy(*key)
        .agg(first_by_path.alias("slice"))
        .select("series_uid", "slice.*")
    )

    position_window = Window.partitionBy("series_uid").orderBy(
        _project_onto_normal(_extract_vector("position")), "file_path"
    )
    series_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_attributes = F.struct(
        "patient_id", "n_rows", "n_columns", "orientation", "spacing"
    )
    slices = slices.withColumns(
        {
            "k": F.row_number().over(position_window) - 1,
            "nz": F.count("*").over(series_window).cast("int"),
            "bottom": F.first("position").over(series_window),
            "top": F.last("position").over(series_window),
            "mixed": F.min(series_attributes).over(series_window)
            != F.max(series_attributes).over(series_window),
        }
    )

    nz = F.col("nz")
    origin = _extract_vector("bottom")
    step = [
        F.try_divide(delta, nz - 1)
        for delta in A.subtract(_extract_vector("top"), origin)
    ]
    deviation = A.norm(
        A.subtract(
            _extract_vector("position"),
            [start + F.col("k") * s for start, s in zip(origin, step)],
        )
    )
    is_uneven = (_project_onto_normal(step) < MIN_STEP_MM) | (
        F.max(deviation).over(series_window) > MAX_POSITION_DEVIATION * A.norm(step)
    )
    status = (
        F.when(F.col("mixed"), "MIXED")
        .when(nz == 1, "SINGLE")
        .when(is_uneven, "UNEVEN")
        .otherwise(SUCCESS)
    )

    spacing = F.col("spacing")
    directions = zip(
        _LPS_TO_RAS, _extract_vector("orientation"), _extract_vector("orientation", 3)
    )
    affine_entries = [
        sign * entry + 0.0
        for (sign, u, v), s, start in zip(directions, step, origin)
        for entry in (u * spacing[1], v * spacing[0], s, start)
    ]
    return slices.select(
        "file_path",
        "series_uid",
        F.col("patient_id").alias("owner_id"),
        "k",
        status.alias("status"),
        F.array("n_columns", "n_rows", nz).alias("shape"),
        F.concat(F.array(*affine_entries), F.lit([0.0, 0.0, 0.0, 1.0])).alias("affine"),
    )


def _assign_volume_ids(indexed_slices: DataFrame) -> DataFrame:
    """Set ``patient_id`` to the original ID for each patient's largest series and ``{id}@{series_uid}`` for others."""
    shape = F.col("shape").cast("array<bigint>")
    owner_id = F.col("owner_id")
    volumes = indexed_slices.filter(F.col("k") == 0).select(
        "series_uid", "owner_id", "shape", "affine"
    )
    largest = F.min_by(
        "series_uid", F.struct(-shape[0] * shape[1] * shape[2], "series_uid")
    )
    primary_series = (
        volumes.groupBy("owner_id")
        .agg(largest.alias("series_uid"))
        .select("series_uid", owner_id.alias("patient_id"))
    )
    volume_id = F.coalesce("patient_id", F.concat_ws("@", owner_id, "series_uid"))
    return volumes.join(primary_series, "series_uid", "left").withColumn(
        "patient_id", volume_id
    )


def _slice_index() -> Column:
    """Return a slice's rounded offset in steps from the volume origin. Equals ``k`` in an evenly spaced series."""
    step = [row[2] for row in A.linear_rows(F.col("affine"))]
    ras_position = [
        sign * coordinate
        for sign, coordinate in zip(_LPS_TO_RAS, _extract_vector("position"))
    ]
    return F.rint(
        _dot(A.subtract(ras_position, A.origin(F.col("affine"))), step)
        / _dot(step, step)
    ).cast("int")


def assemble_series(files: DataFrame, data_dir: str) -> AssemblyResult:
    """Overwrite ``volume_slabs`` in ``data_dir`` with the valid series from the ``(path, content)`` rows.

    Files that are not valid slices are written to ``rejected_files`` and invalid series to ``rejected_series``,
    each with a rejection reason.
    """
    headers = materialize_to_parquet(scan_slice_headers(files), "slice-headers")
    indexed_slices = materialize_to_parquet(
        assign_slice_indices(filter_successful(headers)), "slice-places"
    )

    excluded_paths = headers.join(indexed_slices, "file_path", "left_anti").select(
        F.col("file_path").alias("path")
    )
    pixels = scan_slice_pixels(
        broadcast_or_salted_join(
            files.select("path", "content"), excluded_paths, ["path"], how="left_anti"
        )
    )
    slabs = broadcast_or_salted_join(
        pixels, _assign_volume_ids(filter_successful(indexed_slices)), ["series_uid"]
    )
    slabs = slabs.withColumn("k_start", _slice_index())
    tables = (
        slabs.select(
            "patient_id",
            "k_start",
            "shape",
            "affine",
            "voxels",
            "series_uid",
            "owner_id",
        ),
        filter_failed(headers).select("file_path", "error_message"),
        indexed_slices.filter((F.col("status") != SUCCESS) & (F.col("k") == 0)).select(
            "series_uid", "status"
        ),
    )
    return AssemblyResult(
        *(
            write_table(df, table_path(data_dir, name))
            for name, df in zip(_OUTPUT_TABLES, tables)
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    series_dir, data_dir = parse_arguments(
        "assemble_series", argv, "series_dir", "data_dir"
    )
    with command_session("assemble_series") as spark:
        for name in _OUTPUT_TABLES:
            validate_output_dir(spark, table_path(data_dir, name), series_dir)
        slabs, rejected_files, rejected_series = assemble_series(
            scan_with_empty_files(spark, series_dir), data_dir
        )
        n_volumes = slabs.filter(F.col("k_start") == 0).count()
        print(
            f"{n_volumes} volumes; {rejected_series.count()} series and {rejected_files.count()} files rejected"
        )


if __name__ == "__main__":
    main()
