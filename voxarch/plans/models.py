"""Model training, inference and evaluation on the archive."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.learning import anomalies, findings, jaw_sides, teeth, tissues
from voxarch.operators import heatmaps
from voxarch.operators.evaluation import evaluate_by_site
from voxarch.operators.scoring import list_models, get_latest_model
from voxarch.plans.jaws import latest_pose
from voxarch.plans.volumes import VOXELS_CTE
from voxarch.session import small_batches
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import (
    read_finest_slabs,
    read_meshes,
    read_slabs,
    read_table,
    write_table,
)


def finding_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a metal restoration classifier, and score each volume with its own label held out."""
    slabs = read_slabs(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "finding-model")
    return findings.finding_classifier(slabs, patients, output_path)


def voxel_tissue_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a tissue classifier, and segment each volume with its own voxel labels held out."""
    slabs = read_slabs(spark, data_dir)
    labels = read_table(spark, data_dir, "voxel_labels")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "tissue-model")
    return tissues.voxel_tissue_classifier(slabs, labels, output_path)


def jaw_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify scans as upper or lower jaws by shape, and flag those that appear mislabelled."""
    return jaw_sides.jaw_side_classifier(read_meshes(spark, data_dir))


def volume_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank volumes by anomaly score within each site, for manual review."""
    return anomalies.volume_anomaly_scores(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "patients")
    )


def tooth_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment and number the teeth in each patient's highest-resolution volume and posed scans.

    The report gives a reason for any jaw with no numbered teeth. The tooth number of each tooth voxel and
    scan point is written to ``voxel_labels`` and ``point_labels``.
    """
    out_path = resolve_output_dir(spark, data_dir, output_dir, "teeth")
    bands = tissues.fit_tissue_bands(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "voxel_labels")
    )
    slabs = read_finest_slabs(spark, data_dir)
    meshes = read_meshes(spark, data_dir)
    numbering, voxels, points = teeth.segment_teeth(
        slabs, meshes, latest_pose(spark, data_dir), bands
    )
    with small_batches(spark):
        voxels, points = write_table(voxels, f"{out_path}/voxel_labels"), write_table(
            points, f"{out_path}/point_labels"
        )
    return teeth.tooth_report(teeth.Dentition(numbering, voxels, points), slabs, meshes)


def finding_heatmaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: heatmaps.TileModel | None = None,
    size: int = 8,
    stride: int = 4,
) -> DataFrame:
    """Write a heatmap of predicted findings for each volume, and return per-voxel scores.

    The latest released voxel model provides the cutoff, and is also used for scoring unless ``model`` is given.
    """
    latest = get_latest_model(read_table(spark, data_dir, "model_weights"), "voxels")
    maps = heatmaps.score_maps(
        read_slabs(spark, data_dir),
        model or heatmaps.histogram_model(latest),
        size,
        stride,
    )
    saved_maps = write_table(
        maps, resolve_output_dir(spark, data_dir, output_dir, "heatmaps")
    )
    return heatmaps.voxel_scores(saved_maps, size, stride, latest.cutoff)


_VOXEL_WEIGHT_EXPR = (
    "weights[1 + least(greatest(floor((intensity + 1024) / 256), 0), 15)::INT]"
)

FINDING_HEATMAPS_SQL = f"""
WITH {VOXELS_CTE},
members AS (
    SELECT patient_id, i, j, k, cutoff,
           bias + avg({_VOXEL_WEIGHT_EXPR}) OVER (PARTITION BY patient_id, i // 4 - di, j // 4 - dj, k // 4 - dk) AS z
    FROM voxels, range(2) di(di), range(2) dj(dj), range(2) dk(dk),
         (FROM model_weights WHERE input_kind = 'voxels' ORDER BY model_id DESC LIMIT 1)
    WHERE isfinite(intensity) AND i // 4 >= di AND j // 4 >= dj AND k // 4 >= dk
)
SELECT patient_id, i, j, k, count(*)::INT AS n_tiles, avg(1 / (1 + exp(-z))) AS score, score >= cutoff AS detected
FROM members GROUP BY patient_id, i, j, k, cutoff
"""


def model_site_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each released voxel model against the ground-truth findings, per site."""
    models = list_models(read_table(spark, data_dir, "model_weights"), "voxels")
    return evaluate_by_site(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "patients"), models
    )


MODEL_SITE_EVALUATION_SQL = f"""
WITH {VOXELS_CTE},
scored AS (
    SELECT model_id, site, finding, bias + avg({_VOXEL_WEIGHT_EXPR}) AS z, 1 / (1 + exp(-z)) >= cutoff AS detected
    FROM voxels JOIN patients USING (patient_id), model_weights
    WHERE isfinite(intensity) AND finding IS NOT NULL AND input_kind = 'voxels'
    GROUP BY model_id, bias, cutoff, patient_id, site, finding
)
SELECT model_id, site,
       count(*) FILTER (detected AND finding) AS n_true_positive,
       count(*) FILTER (detected AND NOT finding) AS n_false_positive,
       count(*) FILTER (NOT detected AND finding) AS n_false_negative,
       count(*) FILTER (NOT detected AND NOT finding) AS n_true_negative,
       (SELECT avg((sign(round(t.z, 9) - round(f.z, 9)) + 1) / 2) FROM scored t, scored f
        WHERE t.finding AND NOT f.finding AND t.model_id = s.model_id AND f.model_id = s.model_id
          AND t.site IS NOT DISTINCT FROM s.site AND f.site IS NOT DISTINCT FROM s.site) AS auc
FROM scored s GROUP BY model_id, site
"""
