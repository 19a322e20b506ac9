"""Reports and transforms for jaw scans and their pose edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.functions.text import format_template
from voxarch.jobs import merges
from voxarch.operators import components, decimation, gaps, meshes, poses
from voxarch.sources.named_files import read_named_files
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.stl import scan_stl_meshes, sink_stl_meshes
from voxarch.sources.tables import read_meshes, read_table

POSES_CTE = """
edits AS (
    SELECT DISTINCT * FROM pose_edits
    WHERE patient_id IS NOT NULL AND jaw IN ('lower', 'upper')
      AND param IN ('tx', 'ty', 'tz', 'rx', 'ry', 'rz') AND isfinite(new_value)
), settings AS (
    SELECT patient_id, jaw, param, new_value, ts, edit_id FROM edits
    QUALIFY row_number() OVER (PARTITION BY patient_id, jaw, param ORDER BY ts DESC, edit_id DESC) = 1
), poses AS (
    SELECT patient_id, jaw,
           sum(if(param = 'tx', new_value, 0)) AS tx, sum(if(param = 'ty', new_value, 0)) AS ty,
           sum(if(param = 'tz', new_value, 0)) AS tz, sum(if(param = 'rx', new_value, 0)) AS rx,
           sum(if(param = 'ry', new_value, 0)) AS ry, sum(if(param = 'rz', new_value, 0)) AS rz,
           max(ts) AS updated_at
    FROM settings GROUP BY patient_id, jaw
)"""

POINTS_CTE = """
meshes AS (
    SELECT DISTINCT ON (patient_id, jaw) * FROM jaw_meshes WHERE points IS NOT NULL
), stored_points AS (
    SELECT patient_id, jaw, unnest(range(len(points))) AS point_id, unnest(points, recursive := true)
    FROM meshes
), triangles AS (
    SELECT patient_id, jaw, unnest(range(len(faces))) AS face_id, unnest(faces) AS face FROM meshes
)"""

POSED_POINTS_CTE = f"""{POSES_CTE}, {POINTS_CTE},
turned AS (
    SELECT patient_id, jaw, point_id,
           x + coalesce(tx, 0) AS x0, y + coalesce(ty, 0) AS y0, z + coalesce(tz, 0) AS z0,
           radians(coalesce(rx, 0)) AS ax, radians(coalesce(ry, 0)) AS ay, radians(coalesce(rz, 0)) AS az,
           y0 * cos(ax) - z0 * sin(ax) AS y1, y0 * sin(ax) + z0 * cos(ax) AS z1,
           x0 * cos(ay) + z1 * sin(ay) AS x2, z1 * cos(ay) - x0 * sin(ay) AS z2
    FROM stored_points LEFT JOIN poses USING (patient_id, jaw)
), posed AS (
    SELECT patient_id, jaw, point_id, x2 * cos(az) - y1 * sin(az) AS x, x2 * sin(az) + y1 * cos(az) AS y, z2 AS z
    FROM turned
)"""


def latest_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jaw's six pose parameters, using the latest edit for each parameter."""
    return poses.latest_pose(read_table(spark, data_dir, "pose_edits")).drop(
        "updated_at"
    )


LATEST_POSE_SQL = f"WITH {POSES_CTE} SELECT * EXCLUDE (updated_at) FROM poses"


def pose_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jaw's full pose after every edit, with its validity interval, for audit and undo."""
    return poses.pose_history(read_table(spark, data_dir, "pose_edits"))


POSE_HISTORY_SQL = f"""
WITH {POSES_CTE}
SELECT edit_id, patient_id, jaw, ts AS valid_from, lead(ts) OVER replay AS valid_to,
       coalesce(last_value(if(param = 'tx', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS tx,
       coalesce(last_value(if(param = 'ty', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS ty,
       coalesce(last_value(if(param = 'tz', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS tz,
       coalesce(last_value(if(param = 'rx', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS rx,
       coalesce(last_value(if(param = 'ry', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS ry,
       coalesce(last_value(if(param = 'rz', new_value, NULL) IGNORE NULLS) OVER replay, 0) AS rz
FROM edits WINDOW replay AS (PARTITION BY patient_id, jaw ORDER BY ts, edit_id)
"""


def pose_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Validate pose edits, upsert them into the settings table in arrival order, and return the current settings."""
    edits = read_table(spark, data_dir, "pose_edits")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "pose-settings")
    return merges.merge_in_arrival_order(
        edits, merges.merge_pose_edits, output_path, n_batches
    )


POSE_SETTINGS_SQL = f"WITH {POSES_CTE} SELECT * FROM settings"


def translate_points(
    spark: SparkSession, data_dir: str, offset: Sequence[float] = (10, 20, 30)
) -> DataFrame:
    """Translate all scan points by an offset in millimetres."""
    return meshes.translate_points(
        meshes.mesh_points(read_meshes(spark, data_dir)), *offset
    )


TRANSLATE_POINTS_SQL = f"""
WITH {POINTS_CTE} SELECT patient_id, jaw, point_id, x + 10 AS x, y + 20 AS y, z + 30 AS z FROM stored_points
"""


def rotate_points(
    spark: SparkSession,
    data_dir: str,
    lower_axis: str = "x",
    other_axis: str = "y",
    degrees: float = 90,
) -> DataFrame:
    """Rotate each scan about a world axis: ``lower_axis`` for lower jaws and ``other_axis`` for all others."""
    points = meshes.mesh_points(read_meshes(spark, data_dir))
    is_lower = F.col("jaw") == "lower"
    points = meshes.rotate_points(points, lower_axis, degrees, where=is_lower)
    return meshes.rotate_points(points, other_axis, degrees, where=~is_lower)


ROTATE_POINTS_SQL = f"""
WITH {POINTS_CTE}
SELECT patient_id, jaw, point_id, if(jaw = 'lower', p.x, p.z) AS x, if(jaw = 'lower', -p.z, p.y) AS y,
       if(jaw = 'lower', p.y, -p.x) AS z
FROM stored_points p
"""


def apply_jaw_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each scan's current pose to its original points."""
    return meshes.apply_jaw_poses(
        read_meshes(spark, data_dir), latest_pose(spark, data_dir)
    )


APPLY_JAW_POSES_SQL = f"WITH {POSED_POINTS_CTE} SELECT * FROM posed"


def posed_mesh_head(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` points of each posed jaw as a quick check of its transform."""
    return meshes.apply_jaw_poses(
        meshes.mesh_head(read_meshes(spark, data_dir), n), latest_pose(spark, data_dir)
    )


POSED_MESH_HEAD_SQL = f"WITH {POSED_POINTS_CTE} SELECT * FROM posed WHERE point_id < 3"


def posed_mesh_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each posed jaw as ``{patient_id}_{jaw}.stl``, then read the files back and summarise them."""
    output_path = resolve_output_dir(spark, data_dir, output_dir, "posed-jaws")
    jaws = read_meshes(spark, data_dir).filter(
        (F.size("points") > 0) & (F.size("faces") > 0)
    )
    file_name = format_template(
        "{patient_id}_{jaw}.stl", patient_id=F.col("patient_id"), jaw=F.col("jaw")
    )
    posed_jaws = meshes.with_pose(jaws, latest_pose(spark, data_dir)).withColumn(
        "file_name", file_name
    )
    files = read_named_files(
        sink_stl_meshes(posed_jaws, output_path), output_path
    ).toDF("path", "content")
    return scan_stl_meshes(
        files.withColumn("n_bytes", F.octet_length("content").cast("long"))
    ).select(
        F.col("file_path").alias("file_name"),
        F.size("faces").cast("long").alias("n_faces"),
        "n_bytes",
        *[F.array_min(f"points.{axis}").alias(f"min_{axis}") for axis in "xyz"],
        *[F.array_max(f"points.{axis}").alias(f"max_{axis}") for axis in "xyz"],
    )


POSED_MESH_EXPORT_SQL = f"""
WITH {POSED_POINTS_CTE},
corners AS (SELECT patient_id, jaw, unnest(face) AS point_id FROM triangles)
SELECT patient_id || '_' || jaw || '.stl' AS file_name, count(*) // 3 AS n_faces, 84 + 50 * n_faces AS n_bytes,
       min(x)::FLOAT::DOUBLE AS min_x, min(y)::FLOAT::DOUBLE AS min_y, min(z)::FLOAT::DOUBLE AS min_z,
       max(x)::FLOAT::DOUBLE AS max_x, max(y)::FLOAT::DOUBLE AS max_y, max(z)::FLOAT::DOUBLE AS max_z
FROM corners JOIN posed USING (patient_id, jaw, point_id) GROUP BY patient_id, jaw
"""


def mesh_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mesh's size and defects: boundary and non-manifold edges, degenerate faces and unused points."""
    return meshes.mesh_quality_report(read_meshes(spark, data_dir))


_FACE_VECTORS_CTE = f"""{POINTS_CTE},
face_vectors AS (
    SELECT t.*, array_cross_product([b.x - a.x, b.y - a.y, b.z - a.z]::DOUBLE[3],
                                    [c.x - a.x, c.y - a.y, c.z - a.z]::DOUBLE[3]) AS v
    FROM triangles t
    JOIN stored_points a ON a.patient_id = t.patient_id AND a.jaw = t.jaw AND a.point_id = face[1]
    JOIN stored_points b ON b.patient_id = t.patient_id AND b.jaw = t.jaw AND b.point_id = face[2]
    JOIN stored_points c ON c.patient_id = t.patient_id AND c.jaw = t.jaw AND c.point_id = face[3]
    WHERE list_unique(face) = 3
)"""

MESH_QUALITY_REPORT_SQL = f"""
WITH {_FACE_VECTORS_CTE},
surfaces AS (
    SELECT patient_id, jaw, count(*) AS n_sound, sum(sqrt(array_dot_product(v, v))) / 2 AS area
    FROM face_vectors GROUP BY ALL
), edges AS (
    SELECT patient_id, jaw, list_sort(edge), count(*) AS n
    FROM (SELECT *, unnest([face[1:2], face[2:3], [face[3], face[1]]]) AS edge FROM face_vectors) GROUP BY ALL
)
SELECT patient_id, jaw, len(points) AS n_points, coalesce(len(faces), 0) AS n_faces,
       n_points - coalesce(list_unique(flatten(faces)), 0)::BIGINT AS n_unused_points,
       n_faces - coalesce(n_sound, 0) AS n_degenerate, coalesce(area, 0) AS area,
       coalesce(n_open, 0) AS n_open_edges, coalesce(n_over, 0) AS n_overshared_edges
FROM meshes LEFT JOIN surfaces USING (patient_id, jaw) LEFT JOIN (
    SELECT patient_id, jaw, count(*) FILTER (n = 1) AS n_open, count(*) FILTER (n > 2) AS n_over
    FROM edges GROUP BY ALL
) USING (patient_id, jaw)
"""


def mesh_point_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surface normal at each mesh point, for shading and alignment."""
    return meshes.mesh_point_normals(read_meshes(spark, data_dir))


MESH_POINT_NORMALS_SQL = f"""
WITH {_FACE_VECTORS_CTE},
sums AS (
    SELECT patient_id, jaw, point_id, sum(v[1]) AS vx, sum(v[2]) AS vy, sum(v[3]) AS vz,
           sqrt(vx * vx + vy * vy + vz * vz) AS size
    FROM (SELECT *, unnest(face) AS point_id FROM face_vectors)
    GROUP BY patient_id, jaw, point_id HAVING size >= 1e-9
)
SELECT patient_id, jaw, point_id, vx / size AS normal_x, vy / size AS normal_y, vz / size AS normal_z
FROM stored_points LEFT JOIN sums USING (patient_id, jaw, point_id)
"""


def mesh_decimation(
    spark: SparkSession, data_dir: str, cell_mm: float = 5.0
) -> DataFrame:
    """Decimate each mesh to a low triangle count for previews and interactive positioning."""
    return decimation.decimate_meshes(read_meshes(spark, data_dir), cell_mm)


MESH_DECIMATION_SQL = f"""
WITH {POINTS_CTE},
merged AS (
    SELECT patient_id, jaw, point_id, min(point_id) OVER cell AS cell_id,
           avg(x) OVER cell AS x, avg(y) OVER cell AS y, avg(z) OVER cell AS z
    FROM stored_points p WINDOW cell AS (PARTITION BY patient_id, jaw, floor(p.x / 5), floor(p.y / 5), floor(p.z / 5))
), moved AS (
    SELECT patient_id, jaw, face_id, list_sort(list(cell_id)) AS cells, flatten(list([x, y, z] ORDER BY corner)) AS v
    FROM (SELECT *, unnest(face) AS point_id, unnest([1, 2, 3]) AS corner FROM triangles)
    JOIN merged USING (patient_id, jaw, point_id)
    GROUP BY patient_id, jaw, face_id HAVING count(DISTINCT cell_id) = 3
)
SELECT patient_id, jaw, face_id, v[1] AS ax, v[2] AS ay, v[3] AS az, v[4] AS bx, v[5] AS "by", v[6] AS bz,
       v[7] AS cx, v[8] AS cy, v[9] AS cz
FROM moved QUALIFY face_id = min(face_id) OVER (PARTITION BY patient_id, jaw, cells)
"""


def mesh_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mesh's connected components: the main surface and any disconnected fragments."""
    return components.mesh_components(read_meshes(spark, data_dir))


def jaw_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each patient's bite clearance from every posed lower jaw point to the nearest posed upper jaw point."""
    return gaps.jaw_clearance(
        read_meshes(spark, data_dir), latest_pose(spark, data_dir)
    )


JAW_CLEARANCE_SQL = f"""
WITH {POSED_POINTS_CTE},
gaps AS (
    SELECT l.patient_id, l.point_id, u.point_id AS upper_id, list_distance([l.x, l.y, l.z], [u.x, u.y, u.z]) AS gap
    FROM posed l JOIN posed u ON l.patient_id = u.patient_id AND l.jaw = 'lower' AND u.jaw = 'upper'
    QUALIFY gap <= min(gap) OVER (PARTITION BY l.patient_id, l.point_id) + 1e-9
)
SELECT patient_id, point_id, min(upper_id) AS upper_point_id, min(gap) AS clearance FROM gaps GROUP BY ALL
"""
