"""Reports on the alignment of posed jaw scans with each patient's CT volume."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.operators import contours, gaps, overlay, registration
from voxarch.plans.jaws import POSED_POINTS_CTE, latest_pose
from voxarch.plans.volumes import VOXELS_CTE
from voxarch.sources.tables import read_meshes, read_slabs, read_table


def _load_alignment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_meshes(spark, data_dir),
        latest_pose(spark, data_dir),
        read_slabs(spark, data_dir),
    )


def mesh_intensity_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the CT intensity at each posed jaw point."""
    return overlay.mesh_intensity_probe(*_load_alignment_inputs(spark, data_dir))


_PROBES_CTE = f"""{VOXELS_CTE}, {POSED_POINTS_CTE},
positions AS (
    SELECT *, true AS is_posed FROM posed UNION ALL SELECT *, false FROM stored_points
), solved AS (
    SELECT *, [x - a[4], y - a[8], z - a[12]]::DOUBLE[3] AS p, [a[1], a[5], a[9]]::DOUBLE[3] AS ci,
           [a[2], a[6], a[10]]::DOUBLE[3] AS cj, [a[3], a[7], a[11]]::DOUBLE[3] AS ck,
           array_dot_product(p, array_cross_product(cj, ck)) / det AS ei, floor(ei + 0.5 + 1e-9) AS fi,
           array_dot_product(p, array_cross_product(ck, ci)) / det AS ej, floor(ej + 0.5 + 1e-9) AS fj,
           array_dot_product(p, array_cross_product(ci, cj)) / det AS ek, floor(ek + 0.5 + 1e-9) AS fk,
           least(fi, fj, fk) >= 0 AND fi < nx AND fj < ny AND fk < nz AS inside
    FROM positions JOIN headers USING (patient_id) WHERE det <> 0
), probes AS (
    SELECT patient_id, jaw, point_id, is_posed,
           if(inside, fi, NULL)::INT AS i, if(inside, fj, NULL)::INT AS j, if(inside, fk, NULL)::INT AS k
    FROM solved
)"""

MESH_INTENSITY_PROBE_SQL = f"""
WITH {_PROBES_CTE}
SELECT patient_id, jaw, point_id, i, j, k, intensity
FROM probes LEFT JOIN voxels USING (patient_id, i, j, k) WHERE is_posed
"""


def jaw_alignment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each manual alignment by the scan's overlap with hard tissue, before and after applying the pose."""
    return overlay.jaw_alignment_score(*_load_alignment_inputs(spark, data_dir))


JAW_ALIGNMENT_SCORE_SQL = f"""
WITH {_PROBES_CTE}
SELECT patient_id, jaw, count(*) FILTER (is_posed) AS n_points,
       count(*) FILTER (hard AND NOT is_posed) AS hits_before,
       count(*) FILTER (hard AND is_posed) AS hits_after, hits_after / n_points AS score
FROM probes LEFT JOIN finite USING (patient_id, i, j, k) GROUP BY patient_id, jaw
"""


def jaw_surface_deviation(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Measure the distance in millimetres from each posed scan to the hard tissue surface."""
    return gaps.jaw_surface_deviation(
        *_load_alignment_inputs(spark, data_dir), tolerance
    )


def jaw_slice_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posed scan's contour on every CT slice, as line segments to overlay on the image."""
    slabs = read_table(spark, data_dir, "volume_slabs")
    return contours.jaw_slice_contours(
        read_meshes(spark, data_dir), latest_pose(spark, data_dir), slabs
    )


JAW_SLICE_CONTOURS_SQL = f"""
WITH {_PROBES_CTE},
corners AS (
    SELECT patient_id, jaw, face_id, nz, ei, ej, ek,
           row_number() OVER (PARTITION BY patient_id, jaw, face_id ORDER BY ek, ei, ej) AS place
    FROM (SELECT *, unnest(face) AS point_id FROM triangles) JOIN solved USING (patient_id, jaw, point_id)
    WHERE is_posed
), cuts AS (
    SELECT patient_id, jaw, face_id, k, b.place - a.place = 2 AS is_start,
           a.ei + (b.ei - a.ei) * (k - a.ek) / (b.ek - a.ek) AS i,
           a.ej + (b.ej - a.ej) * (k - a.ek) / (b.ek - a.ek) AS j
    FROM (SELECT *, unnest(range(nz)) AS k FROM corners) a JOIN corners b USING (patient_id, jaw, face_id)
    WHERE a.ek <= k AND k < b.ek
)
SELECT patient_id, jaw, k::INT AS k, face_id, max(i) FILTER (is_start) AS start_i,
       max(j) FILTER (is_start) AS start_j, max(i) FILTER (NOT is_start) AS end_i, max(j) FILTER (NOT is_start) AS end_j
FROM cuts GROUP BY ALL
"""


def jaw_region_crop(
    spark: SparkSession, data_dir: str, margin: float = 2.0
) -> DataFrame:
    """Crop the patient's volume to each aligned jaw's bounding box, padded by ``margin``."""
    return overlay.jaw_region_crop(*_load_alignment_inputs(spark, data_dir), margin)


JAW_REGION_CROP_SQL = f"""
WITH {VOXELS_CTE}, {POSED_POINTS_CTE},
boxes AS (
    SELECT patient_id, jaw, min(x) AS x0, min(y) AS y0, min(z) AS z0, max(x) AS x1, max(y) AS y1, max(z) AS z1
    FROM posed GROUP BY ALL
)
SELECT patient_id, jaw, i, j, k, intensity FROM boxes JOIN voxels USING (patient_id)
WHERE greatest(x0 - wx, wx - x1, y0 - wy, wy - y1, z0 - wz, wz - z1) <= 2 + 1e-9
"""


def jaw_auto_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each manual alignment by rigidly registering the scan to the volume's hard tissue."""
    return registration.jaw_auto_registration(*_load_alignment_inputs(spark, data_dir))
