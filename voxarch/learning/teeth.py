"""Segment and number the teeth in each volume, and transfer the numbers to the posed jaw scans.

The tissue model selects tooth voxels in one pass over the slabs, followed by two aggregations. The first
groups voxels into coarse cells to fit each patient's arches. The second groups them by station along an arch
to find tooth boundaries. These small results are joined back to the voxels and scans, which are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions import affine as A
from voxarch.functions.rigid import AXES
from voxarch.learning.arches import (
    fit_bite_plane,
    fit_arch,
    is_upper,
    to_arch_coordinates,
)
from voxarch.learning.findings import BRIGHT_THRESHOLD
from voxarch.learning.numbering import STATION_MM, number_teeth
from voxarch.learning.tissues import IntensityBands
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.meshes import with_pose
from voxarch.operators.poses import JAW_KEY, JAWS
from voxarch.operators.volumes import INDEX, dimensions, volume_headers
from voxarch.session import small_batches
from voxarch.sources.scratch import checkpoint, materialize_to_parquet

# Voxels and scan points farther than this from an arch are not assigned to a tooth.
MAX_DISTANCE_MM = 8.0

# Cell size (3 x 3 x 1 mm) and maximum cell offset from the volume centre. These bound the task size per patient.
_CELL_MM, _CELL_REACH = (3, 3, 1), (40, 40, 80)

_TISSUE_SCHEMA = "patient_id string, affine array<double>, indices array<int>, intensities array<double>"
_PLACEMENT_SCHEMA = (
    "jaw string, station int, tooth_number int, x double, y double, z double"
)


class Dentition(NamedTuple):
    """Tooth segmentation results. ``jaw`` is always the anatomical jaw, even if a patient's scan labels are swapped."""

    numbering: DataFrame
    """``(patient_id, jaw, tooth_number, guessed_border)``, with FDI numbers."""
    voxels: DataFrame
    """All tooth tissue voxels, with a nullable ``tooth_number``."""
    points: DataFrame
    """All scan points for patients with tooth tissue, with a nullable ``tooth_number``."""


def segment_teeth(
    slabs: DataFrame, meshes: DataFrame, poses: DataFrame, bands: IntensityBands
) -> Dentition:
    """Segment each volume's tooth tissue into numbered teeth. Scans without a pose are left untransformed.

    ``voxels`` and ``points`` are labelled lazily. Evaluate them within ``small_batches`` to minimize memory use.
    """
    headers = volume_headers(slabs)
    with small_batches(slabs.sparkSession):
        tissue = materialize_to_parquet(
            _extract_tooth_voxels(slabs, bands), "tooth-tissue"
        )
        arches = checkpoint(_fit_arches(tissue, headers))
        teeth = checkpoint(_find_tooth_spans(_label_voxels(tissue, arches), headers))
    spans = teeth.groupBy("patient_id").agg(
        F.collect_list(F.struct("jaw", "start", "stop", "number")).alias("spans")
    )
    layout = arches.join(spans, "patient_id", "left")
    return Dentition(
        teeth.select(
            *JAW_KEY,
            F.col("number").alias("tooth_number"),
            F.col("guessed").alias("guessed_border"),
        ),
        _label_voxels(tissue, layout).drop("station"),
        _label_points(
            with_pose(meshes.filter(F.size("points") > 0), poses), layout
        ).drop("station"),
    )


def tooth_report(
    dentition: Dentition, slabs: DataFrame, meshes: DataFrame
) -> DataFrame:
    """Return one row per tooth with its size, centroid and metal fraction, plus ``status`` rows for other cases.

    Unassigned tissue, such as bright noise, produces one ``UNNUMBERED`` row per jaw. A jaw with no tissue
    gets a ``NO_TOOTH_TISSUE`` or ``SINGULAR_AFFINE`` row, or ``NO_VOLUME`` if the patient has only scans.
    ``scan_offset`` is the distance between a tooth's centroids in the volume and in the scan.
    """
    tooth_key = [*JAW_KEY, "tooth_number"]
    intensity = F.col("intensity")
    voxel_stats = dentition.voxels.groupBy(*tooth_key).agg(
        F.count("*").alias("n_voxels"),
        F.avg(intensity).alias("mean_value"),
        F.avg((intensity > BRIGHT_THRESHOLD).cast("double")).alias("metal_share"),
        *[F.avg(axis).alias(f"c{axis}") for axis in AXES],
    )
    scan_centroid = A.alias_vector(map(F.avg, AXES), *AXES)
    scan_stats = dentition.points.groupBy(*tooth_key).agg(
        F.count("*").alias("n_scan_points"), *scan_centroid
    )
    patients = volume_headers(slabs).join(
        meshes.select("patient_id").distinct(), "patient_id", "full"
    )
    report = patients.withColumn("jaw", F.explode(F.lit(list(JAWS)))).join(
        voxel_stats, JAW_KEY, "left"
    )
    report = report.join(dentition.numbering, tooth_key, "left").join(
        scan_stats, tooth_key, "left"
    )

    affine = F.col("affine")
    centroid = A.vector("cx", "cy", "cz")
    status = (
        F.when(F.col("tooth_number").isNotNull(), "FOUND")
        .when(F.col("n_voxels") > 0, "UNNUMBERED")
        .when(affine.isNull(), "NO_VOLUME")
        .when(A.is_invertible(affine), "NO_TOOTH_TISSUE")
        .otherwise("SINGULAR_AFFINE")
    )
    return report.fillna(0, ["n_voxels", "n_scan_points"]).select(
        *tooth_key,
        status.alias("status"),
        "guessed_border",
        "n_voxels",
        (F.col("n_voxels") * F.abs(A.determinant(affine))).alias("tooth_mm3"),
        "mean_value",
        "metal_share",
        *centroid,
        "n_scan_points",
        A.norm(A.subtract(centroid, A.vector(*AXES))).alias("scan_offset"),
    )


def _extract_tooth_voxels(slabs: DataFrame, bands: IntensityBands) -> DataFrame:
    """Extract each slab's tooth voxels as flattened ``(i, j, k)`` index triples and their intensities."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["voxels"].flatten().to_numpy()
            sizes = batch["voxels"].value_lengths().to_numpy()
            tooth_offsets = np.flatnonzero(bands.holds("tooth", values))
            slab_idx = np.searchsorted(sizes.cumsum(), tooth_offsets, "right")
            nx, ny, _ = batch["shape"].flatten().to_numpy().reshape(-1, 3)[slab_idx].T
            row_idx, i = np.divmod(
                tooth_offsets - (sizes.cumsum() - sizes)[slab_idx], nx
            )
            indices = np.column_stack(
                [i, row_idx % ny, row_idx // ny + batch["k_start"].to_numpy()[slab_idx]]
            ).astype(np.int32)
            counts = np.bincount(slab_idx, minlength=len(batch))
            result = batch.select(["patient_id", "affine"])
            result = result.append_column(
                "indices", arrays.to_list_array(indices.ravel(), 3 * counts)
            )
            yield result.append_column(
                "intensities", arrays.to_list_array(values[tooth_offsets], counts)
            ).filter(counts > 0)

    return slabs.filter(
        (F.size("voxels") > 0) & A.is_invertible(F.col("affine"))
    ).mapInArrow(extract, _TISSUE_SCHEMA)


def _max_voxel_spacing_mm(*axes: int) -> Column:
    """Return the largest spacing between adjacent voxels, projected onto the given world axes."""
    return F.greatest(
        *[
            A.norm([step[axis] for axis in axes])
            for step in zip(*A.linear_rows(F.col("affine")))
        ]
    )


def _fit_arches(tissue: DataFrame, headers: DataFrame) -> DataFrame:
    """Fit each patient's bite ``plane`` and ``lower`` and ``upper`` arches."""
    affine, n = F.col("affine"), F.col("n")
    centre = F.array(*A.apply_affine(affine, [(size - 1) / 2 for size in dimensions()]))
    geometry = headers.select(
        "patient_id", centre.alias("centre"), _max_voxel_spacing_mm(2).alias("voxel_mm")
    )
    world_coords = A.apply_affine(
        affine, [F.col("indices")[3 * n + axis] for axis in range(3)]
    )
    voxels = broadcast_or_salted_join(
        tissue, geometry, ["patient_id"], spread_by=["indices"]
    )
    voxels = voxels.withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.size("intensities") - 1))
    )
    cell_idx = [
        F.least(
            F.greatest(
                F.floor((F.col(axis) - F.col("centre")[dim]) / _CELL_MM[dim]),
                F.lit(-limit),
            ),
            F.lit(limit),
        )
        for dim, (axis, limit) in enumerate(zip(AXES, _CELL_REACH))
    ]
    cells = (
        voxels.withColumns(dict(zip(AXES, world_coords)))
        .groupBy(
            "patient_id",
            "voxel_mm",
            F.col("centre")[2].alias("centre_z"),
            *A.alias_vector(cell_idx, *INDEX),
        )
        .agg(F.count("*").alias("mass"), *A.alias_vector(map(F.avg, AXES), *AXES))
    )

    def fit_patient_arches(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in INDEX])
        xyz = np.column_stack([group[axis].to_numpy() for axis in AXES])
        weights = group["mass"].to_numpy()
        plane = fit_bite_plane(
            xyz, weights, group["voxel_mm"][0].as_py(), group["centre_z"][0].as_py()
        )
        combined_arch = fit_arch(xyz, weights)
        upper_mask = is_upper(plane, xyz)
        arches = {
            jaw: [fit_arch(xyz[mask], weights[mask], combined_arch)]
            for jaw, mask in (("lower", ~upper_mask), ("upper", upper_mask))
        }
        return pa.table(
            {"patient_id": group["patient_id"][:1], "plane": [plane], **arches}
        )

    schema = "patient_id string, plane array<double>, lower array<double>, upper array<double>"
    return _repartition_and_group(cells, "patient_id").applyInArrow(
        fit_patient_arches, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count to prevent AQE from coalescing partitions.

    The data is small, but each group requires an expensive fit. The input must not already be shuffled
    on the same keys, or Spark removes this repartition and coalesces the upstream shuffle's partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _find_tooth_spans(voxels: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each tooth's station range along its arch as ``(patient_id, jaw, start, stop, number, guessed)``."""
    voxel_mm3 = F.abs(A.determinant(F.col("affine"))).alias("voxel_mm3")
    profile = (
        voxels.filter(F.col("station").isNotNull()).groupBy(*JAW_KEY, "station").count()
    )
    profile = profile.join(
        headers.select(
            "patient_id", voxel_mm3, _max_voxel_spacing_mm(0, 1).alias("voxel_mm")
        ),
        "patient_id",
    )
    fields = [
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("number", pa.int32()),
        ("guessed", pa.bool_()),
    ]
    row_type = pa.struct([("patient_id", pa.string()), ("jaw", pa.string()), *fields])

    def number_jaw_teeth(group: pa.Table) -> pa.Table:
        first_row = group.slice(0, 1).to_pylist()[0]
        tissue_mm3 = group["count"].to_numpy() * first_row["voxel_mm3"]
        teeth = number_teeth(
            first_row["jaw"],
            group["station"].to_numpy(),
            tissue_mm3,
            first_row["voxel_mm"],
        )
        return pa.Table.from_struct_array(
            pa.array(
                [(first_row["patient_id"], first_row["jaw"], *t) for t in teeth],
                row_type,
            )
        )

    schema = "patient_id string, jaw string, start int, stop int, number int, guessed boolean"
    return _repartition_and_group(profile, *JAW_KEY).applyInArrow(
        number_jaw_teeth, schema
    )


def _locate_points(
    layout: dict, xyz: np.ndarray, upper_mask: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the ``_PLACEMENT_SCHEMA`` columns. ``tooth_number`` is null if the layout has no ``spans``."""
    stations, tooth_numbers = np.zeros((2, len(xyz)), np.int32)
    near_arch = np.zeros(len(xyz), bool)
    for jaw, jaw_mask in (("lower", ~upper_mask), ("upper", upper_mask)):
        arc_length, distance = to_arch_coordinates(np.array(layout[jaw]), xyz[jaw_mask])
        # No jaw exceeds 120 mm per side, and the limit bounds the number of stations.
        near_arch[jaw_mask] = (distance <= MAX_DISTANCE_MM) & (
            np.abs(arc_length) <= 120
        )
        stations[jaw_mask] = np.floor(
            np.where(near_arch[jaw_mask], arc_length, 0) / STATION_MM
        )
    for span in layout.get("spans") or []:
        in_span = (
            near_arch
            & (upper_mask == (span["jaw"] == "upper"))
            & (stations >= span["start"])
            & (stations < span["stop"])
        )
        tooth_numbers[in_span] = span["number"]
    return {
        "jaw": pa.array(["lower", "upper"]).take(upper_mask.view(np.int8)),
        "station": pa.array(stations, mask=~near_arch),
        "tooth_number": pa.array(tooth_numbers, mask=tooth_numbers == 0),
        **dict(zip(AXES, xyz.T)),
    }


def _join_layout(df: DataFrame, layout: DataFrame, *columns: str) -> DataFrame:
    layout_structs = layout.select(
        "patient_id", F.struct(*layout.drop("patient_id").columns).alias("layout")
    )
    return broadcast_or_salted_join(
        df, layout_structs, ["patient_id"], spread_by=columns[:1]
    ).select("patient_id", "layout", *columns)


def _label_voxels(tissue: DataFrame, layout: DataFrame) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            patient_id,
            patient_layout,
            indices,
            intensities,
            affine,
        ) in arrays.iter_rows(batches):
            patient_layout = patient_layout.as_py()
            ijk = indices.values.to_numpy().reshape(-1, 3)
            xyz = arrays.transform(arrays.to_matrix(affine), ijk)
            key_columns = {
                "patient_id": pa.repeat(patient_id, len(xyz)),
                **dict(zip(INDEX, ijk.T)),
            }
            placement_columns = _locate_points(
                patient_layout, xyz, is_upper(np.array(patient_layout["plane"]), xyz)
            )
            yield pa.record_batch(
                {**key_columns, "intensity": intensities.values, **placement_columns}
            )

    joined = _join_layout(tissue, layout, "indices", "intensities", "affine")
    return joined.mapInArrow(
        label_batches,
        f"patient_id string, i int, j int, k int, intensity double, {_PLACEMENT_SCHEMA}",
    )


def _label_points(posed_meshes: DataFrame, layout: DataFrame) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for patient_id, patient_layout, recorded_jaw, points, pose in arrays.iter_rows(
            batches
        ):
            patient_layout = patient_layout.as_py()
            xyz = arrays.transform(arrays.to_matrix(pose), arrays.to_xyz(points.values))
            upper_mask = np.full(
                len(xyz), is_upper(np.array(patient_layout["plane"]), xyz).mean() > 0.5
            )
            key_columns = {
                "patient_id": pa.repeat(patient_id, len(xyz)),
                "filed_as": pa.repeat(recorded_jaw, len(xyz)),
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "point_id": np.arange(len(xyz)),
                    **_locate_points(patient_layout, xyz, upper_mask),
                }
            )

    joined = _join_layout(posed_meshes, layout, "jaw", "points", "pose")
    return joined.mapInArrow(
        label_batches,
        f"patient_id string, filed_as string, point_id bigint, {_PLACEMENT_SCHEMA}",
    )
