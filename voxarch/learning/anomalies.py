"""Score CT volumes for anomalies against their clinic's baseline and rank them within each clinic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import determinant, norm
from voxarch.functions.numeric import is_finite
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.ranking import rank_descending
from voxarch.operators.volumes import (
    dimensions,
    explode_slices,
    is_blank,
    volume_headers,
)
from voxarch.sources.scratch import checkpoint

# Intensity range of soft tissue. Air is below it; bone and teeth are above it.
SOFT_TISSUE_RANGE = (-500.0, 400.0)

# Feature name -> minimum scale. The floor is needed because many features are constant in normal scans.
ANOMALY_FEATURES = {
    "lost_share": 0.01,
    "blank_share": 0.01,
    "nonfinite_share": 0.0001,
    "air_share": 0.02,
    "dense_share": 0.01,
    "soft_level": 10.0,
    "soft_noise": 5.0,
    "dense_level": 30.0,
    "log_voxel_mm3": 0.2,
    "log_field_mm3": 0.1,
}

# Volume count at which a clinic's statistics get the same weight as the global statistics.
PRIOR_VOLUMES = 5

# With ten independent, normally distributed features, a score exceeds this with probability below 1e-4.
ANOMALY_THRESHOLD = 6.0

_IQR_PER_SIGMA = 1.349


def compute_anomaly_features(slabs: DataFrame) -> DataFrame:
    """Compute :data:`ANOMALY_FEATURES` per volume. A feature is null if the volume has no applicable voxels."""
    value = F.col("value")
    is_first_voxel = F.col("offset") == 0
    is_soft = value.between(*SOFT_TISSUE_RANGE)
    is_dense = is_finite(value) & (value > SOFT_TISSUE_RANGE[1])

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    voxel_stats = (
        explode_slices(slabs)
        .withColumn("blank", is_blank())
        .select("patient_id", "blank", F.posexplode("voxels").alias("offset", "value"))
        .groupBy("patient_id")
        .agg(
            F.count_if(is_first_voxel).alias("n_slices"),
            fraction_where(F.col("blank")).alias("blank_share"),
            fraction_where(~is_finite(value)).alias("nonfinite_share"),
            fraction_where(value < SOFT_TISSUE_RANGE[0]).alias("air_share"),
            fraction_where(is_dense).alias("dense_share"),
            F.avg(F.when(is_soft, value)).alias("soft_level"),
            F.stddev_pop(F.when(is_soft, value)).alias("soft_noise"),
            F.avg(F.when(is_dense, value)).alias("dense_level"),
        )
    )
    nx, ny, nz = dimensions()
    voxel_mm3 = F.abs(determinant(F.col("affine")))
    geometry_features = {
        "lost_share": 1 - F.coalesce("n_slices", F.lit(0)) / nz,
        "log_voxel_mm3": F.log(voxel_mm3 + 1e-6),
        "log_field_mm3": F.log1p(voxel_mm3 * nx * ny * nz),
    }
    volumes = volume_headers(slabs).join(voxel_stats, "patient_id", "left")
    return volumes.withColumns(geometry_features).select(
        "patient_id", *ANOMALY_FEATURES
    )


def volume_anomaly_scores(slabs: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each volume's ``anomaly_score``, rank within its clinic, and most anomalous feature.

    Features are standardized by median and interquartile range, which are robust to outliers.
    Statistics for small clinics are shrunk toward the global statistics. The score is the
    Euclidean norm of the resulting z-scores.
    """
    volumes = compute_anomaly_features(slabs).join(patients, "patient_id", "left")
    volumes = checkpoint(
        volumes.select(
            "patient_id", F.struct("site").alias("clinic"), *ANOMALY_FEATURES
        )
    )
    quartiles = [
        F.percentile_approx(feature, [0.25, 0.5, 0.75]).alias(f"usual_{feature}")
        for feature in ANOMALY_FEATURES
    ]
    global_stats = volumes.agg(*quartiles).first()
    clinic_stats = volumes.groupBy("clinic").agg(
        F.count("*").alias("n_volumes"), *quartiles
    )
    clinic_weight = F.col("n_volumes") ** 2 / (
        F.col("n_volumes") ** 2 + PRIOR_VOLUMES**2
    )

    def robust_z_score(feature: str) -> Column:
        clinic_quartiles = F.col(f"usual_{feature}")
        global_quartiles = global_stats[f"usual_{feature}"] or [0.0] * 3
        q1, median, q3 = (
            clinic_weight * clinic_quartiles[n]
            + (1 - clinic_weight) * global_quartiles[n]
            for n in range(3)
        )
        scale = F.greatest((q3 - q1) / _IQR_PER_SIGMA, F.lit(ANOMALY_FEATURES[feature]))
        return F.coalesce((F.col(feature) - median) / scale, F.lit(0.0))

    features = broadcast_or_salted_join(
        volumes, clinic_stats, ["clinic"], spread_by=["patient_id"]
    )
    features = features.withColumns(
        {feature: robust_z_score(feature) for feature in ANOMALY_FEATURES}
    )
    top_feature = F.greatest(
        *[
            F.struct(
                F.abs(c).alias("size"),
                F.lit(c).alias("trait"),
                F.col(c).alias("deviation"),
            )
            for c in ANOMALY_FEATURES
        ]
    )
    scored = features.select(
        "patient_id",
        "clinic.site",
        norm([F.col(feature) for feature in ANOMALY_FEATURES]).alias("anomaly_score"),
        top_feature["trait"].alias("top_trait"),
        top_feature["deviation"].alias("top_deviation"),
    )
    ranked = rank_descending(checkpoint(scored), "site", "anomaly_score", "site_rank")
    return ranked.withColumn("unusual", F.col("anomaly_score") > ANOMALY_THRESHOLD)
