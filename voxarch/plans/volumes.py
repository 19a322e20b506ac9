"""Reports and transforms over the stored CT volumes."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.operators import (
    components,
    denoise,
    preview,
    reorient,
    resample,
    surface,
    volumes,
)
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import read_slabs, read_table, write_table

VOXELS_CTE = """
headers AS (
    SELECT DISTINCT patient_id, shape[1] AS nx, shape[2] AS ny, shape[3] AS nz, affine AS a,
           a[1] * (a[6] * a[11] - a[7] * a[10]) - a[2] * (a[5] * a[11] - a[7] * a[9])
               + a[3] * (a[5] * a[10] - a[6] * a[9]) AS det
    FROM volume_slabs
), numbered AS (
    SELECT patient_id, k_start, unnest(voxels) AS intensity, unnest(range(len(voxels))) AS n
    FROM (SELECT DISTINCT ON (patient_id, k_start) * FROM volume_slabs)
), voxels AS (
    SELECT patient_id, (n % nx)::INT AS i, (n // nx % ny)::INT AS j, (k_start + n // (nx * ny))::INT AS k,
           (i::BIGINT * ny + j) * nz + k AS flat_index, intensity,
           a[1] * i + a[2] * j + a[3] * k + a[4] AS wx,
           a[5] * i + a[6] * j + a[7] * k + a[8] AS wy,
           a[9] * i + a[10] * j + a[11] * k + a[12] AS wz
    FROM numbered JOIN headers USING (patient_id)
), ranges AS (
    SELECT patient_id, min(intensity) AS lo, max(intensity) AS hi, (lo + hi) / 2 AS threshold
    FROM numbered WHERE isfinite(intensity) GROUP BY patient_id
), finite AS (
    SELECT *, intensity > threshold AS hard, if(lo = hi, 0.5, (intensity - lo) / (hi - lo)) AS u,
           1 / (1 + exp(10 - 20 * u)) AS opacity
    FROM voxels JOIN ranges USING (patient_id) WHERE isfinite(intensity)
)"""


def volume_intensity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum voxel intensity of each volume."""
    return volumes.volume_intensity_range(read_table(spark, data_dir, "volume_slabs"))


VOLUME_INTENSITY_RANGE_SQL = f"""
WITH {VOXELS_CTE}
SELECT patient_id, count(intensity) AS n_voxels,
       if(bool_or(isnan(intensity)), 'NaN'::DOUBLE, min(intensity)) AS min_value, max(intensity) AS max_value
FROM headers LEFT JOIN numbered USING (patient_id) GROUP BY patient_id
"""


def volume_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's dimensions, spacing and origin. ``axis_aligned`` flags whether they are reliable."""
    return volumes.volume_geometry(read_table(spark, data_dir, "volume_slabs"))


VOLUME_GEOMETRY_SQL = f"""
WITH {VOXELS_CTE}
SELECT patient_id, nx, ny, nz, abs(a[1]) AS sx, abs(a[6]) AS sy, abs(a[11]) AS sz,
       a[4] AS ox, a[8] AS oy, a[12] AS oz,
       least(a[1], a[6], a[11]) > 0 AND [a[2], a[3], a[5], a[7], a[9], a[10]] = [0, 0, 0, 0, 0, 0] AS axis_aligned
FROM headers
"""


def volume_world_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's bounding box in patient space and the maximum position error of its regular grid."""
    return volumes.volume_world_bounds(read_table(spark, data_dir, "volume_slabs"))


VOLUME_WORLD_BOUNDS_SQL = f"""
WITH {VOXELS_CTE},
positions AS (
    SELECT *, a[1] * i + a[2] * j + a[3] * k AS x, a[5] * i + a[6] * j + a[7] * k AS y,
           a[9] * i + a[10] * j + a[11] * k AS z
    FROM (SELECT *, n % nx AS i, n // nx % ny AS j, n // (nx * ny) AS k
          FROM (SELECT *, unnest(range(nx * ny * nz)) AS n FROM headers))
)
SELECT patient_id, min(x + a[4]) AS min_x, min(y + a[8]) AS min_y, min(z + a[12]) AS min_z,
       max(x + a[4]) AS max_x, max(y + a[8]) AS max_y, max(z + a[12]) AS max_z, max(abs(det)) AS voxel_mm3,
       max(list_distance([x, y, z], [abs(a[1]) * i, abs(a[6]) * j, abs(a[11]) * k])) AS max_shift
FROM positions GROUP BY patient_id
"""


def voxel_to_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voxel with its world coordinates in patient space."""
    return volumes.voxel_to_world(read_slabs(spark, data_dir))


VOXEL_TO_WORLD_SQL = (
    f"WITH {VOXELS_CTE} SELECT patient_id, i, j, k, wx, wy, wz, intensity FROM voxels"
)


def volume_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each volume to its regular grid, with one row per grid point."""
    return volumes.volume_to_grid(read_slabs(spark, data_dir))


VOLUME_TO_GRID_SQL = f"""
WITH {VOXELS_CTE}
SELECT patient_id, i, j, k, flat_index,
       a[4] + i * abs(a[1]) AS x, a[8] + j * abs(a[6]) AS y, a[12] + k * abs(a[11]) AS z, intensity
FROM voxels JOIN headers USING (patient_id)
"""


def voxel_opacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each voxel's opacity with the sigmoid transfer function that separates soft from hard tissue."""
    return volumes.voxel_opacity(read_slabs(spark, data_dir))


VOXEL_OPACITY_SQL = f"""
WITH {VOXELS_CTE}
SELECT patient_id, i, j, k, intensity, opacity FROM finite
UNION ALL SELECT patient_id, i, j, k, intensity, NULL FROM voxels WHERE NOT isfinite(intensity)
"""


def volume_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each volume for missing slices, blank slices and non-finite voxels."""
    return volumes.volume_quality_report(read_slabs(spark, data_dir))


VOLUME_QUALITY_REPORT_SQL = f"""
WITH {VOXELS_CTE},
slices AS (
    SELECT patient_id, k, bool_and(isfinite(intensity)) AND count(DISTINCT intensity) = 1 AS blank
    FROM voxels GROUP BY patient_id, k
)
SELECT patient_id, nz - count(DISTINCT k) AS n_lost_slices, count(DISTINCT k) FILTER (blank) AS n_blank_slices,
       count(*) FILTER (isfinite(intensity)) AS n_finite,
       count(*) FILTER (NOT isfinite(intensity)) AS n_nonfinite,
       avg(intensity) FILTER (isfinite(intensity)) AS mean_value,
       stddev_pop(intensity) FILTER (isfinite(intensity)) AS std_value,
       n_lost_slices + n_blank_slices + n_nonfinite = 0 AS passed
FROM headers LEFT JOIN (voxels JOIN slices USING (patient_id, k)) USING (patient_id)
GROUP BY patient_id, nz
"""


def hard_tissue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean intensity and centroid of the hard tissue (bone and teeth) in each volume."""
    return volumes.hard_tissue_summary(read_slabs(spark, data_dir))


HARD_TISSUE_SUMMARY_SQL = f"""
WITH {VOXELS_CTE}
SELECT patient_id, max(threshold) AS threshold, count(*) FILTER (hard) AS n_hard,
       n_hard * abs(max(det)) AS hard_mm3, avg(intensity) FILTER (hard) AS mean_value,
       avg(wx) FILTER (hard) AS cx, avg(wy) FILTER (hard) AS cy, avg(wz) FILTER (hard) AS cz
FROM headers LEFT JOIN finite USING (patient_id) GROUP BY patient_id
"""


def volume_preview_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each volume's maximum intensity projection and alpha-composited view."""
    return preview.volume_preview_render(read_slabs(spark, data_dir))


VOLUME_PREVIEW_RENDER_SQL = f"""
WITH {VOXELS_CTE},
lit AS (
    SELECT *, product(1 - opacity) OVER (
        PARTITION BY patient_id, i, j ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed
    FROM finite
)
SELECT patient_id, i, j, max(intensity) AS max_value, first(k ORDER BY intensity DESC, k) AS max_k,
       sum(u * opacity * coalesce(passed, 1)) AS brightness
FROM lit GROUP BY patient_id, i, j
"""


def volume_reorient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each volume in canonical axis order and return each voxel's old and new index."""
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "reoriented")
    return reorient.voxel_index_mapping(
        write_table(reorient.reoriented_boxes(read_slabs(spark, data_dir)), target_dir)
    )


VOLUME_REORIENT_SQL = f"""
WITH {VOXELS_CTE},
axes AS (
    SELECT patient_id, axis, world, a[4 * world + axis] AS entry, [nx, ny, nz][axis] AS size
    FROM headers, range(1, 4) indices(axis), range(3) worlds(world)
    QUALIFY row_number() OVER (PARTITION BY patient_id, axis ORDER BY abs(entry) DESC, world) = 1
), turns AS (
    SELECT patient_id, count(DISTINCT world) = 3 AND bool_and(entry <> 0) AS mapped,
           list(axes ORDER BY world) AS sources
    FROM axes GROUP BY patient_id
), moved AS (
    SELECT *, if(mapped, list_transform(sources, lambda s:
        if(s.entry < 0, s.size - 1 - [i, j, k][s.axis], [i, j, k][s.axis])), [i, j, k]) AS new_index
    FROM voxels JOIN turns USING (patient_id)
)
SELECT patient_id, i, j, k, new_index[1] AS new_i, new_index[2] AS new_j, new_index[3] AS new_k, intensity, mapped
FROM moved
"""


def volume_resample(spark: SparkSession, data_dir: str, step: float = 4.0) -> DataFrame:
    """Resample each volume onto a common regular grid in patient space with ``step`` millimetre spacing."""
    return resample.volume_resample(read_slabs(spark, data_dir), step)


def volume_denoise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a median filter, replacing each voxel with the median of its neighbourhood."""
    return denoise.volume_denoise(read_slabs(spark, data_dir))


VOLUME_DENOISE_SQL = f"""
WITH {VOXELS_CTE},
medians AS (
    SELECT patient_id, i + di AS i, j + dj AS j, k + dk AS k, count(*) AS n, median(intensity) AS middle
    FROM finite, range(-1, 2) x(di), range(-1, 2) y(dj), range(-1, 2) z(dk) GROUP BY ALL
)
SELECT patient_id, v.i, v.j, v.k, coalesce(n, 0)::INT AS n_used, middle AS intensity
FROM voxels v LEFT JOIN medians USING (patient_id, i, j, k)
"""


def hard_tissue_surface(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each volume's hard tissue surface as a triangle mesh and return its size and centroid."""
    patches = surface.surface_patches(read_slabs(spark, data_dir))
    target_dir = resolve_output_dir(spark, data_dir, output_dir, "surfaces")
    return surface.surface_summary(write_table(patches, target_dir))


def hard_tissue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each volume's hard tissue into connected components, such as jaws, restorations and small fragments."""
    return components.hard_tissue_components(read_slabs(spark, data_dir))
