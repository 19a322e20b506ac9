"""Detect metal restorations in CT volumes, using readers' findings as training labels."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import determinant, linear_rows, norm
from voxarch.functions.numeric import finite_max, is_finite, sum_columns
from voxarch.learning.classifier import Classifier, finite_or_zero
from voxarch.operators.volumes import INDEX, explode_voxels, volume_headers
from voxarch.sources.scratch import checkpoint

# Higher than the intensity of enamel, so only metal and noise exceed it.
BRIGHT_THRESHOLD = 2400.0

FINDING_CLASSIFIER = Classifier(
    "finding",
    (False, True),
    ("peak", "bright_size", "bright_density"),
    regularization=0.01,
)


def extract_finding_features(slabs: DataFrame) -> DataFrame:
    """Compute features for each volume's peak intensity and the size and density of its bright region.

    Density distinguishes a compact restoration from the scattered bright voxels of a noisy scan.
    Volumes with no finite voxels are dropped.
    """
    peaks = slabs.groupBy("patient_id").agg(
        F.max(finite_max(F.col("voxels"))).alias("highest")
    )
    intensity = F.col("intensity")
    bright_stats = (
        explode_voxels(slabs.filter(F.array_max("voxels") > BRIGHT_THRESHOLD))
        .filter((intensity > BRIGHT_THRESHOLD) & is_finite(intensity))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_bright"),
            *[F.var_pop(axis).alias(axis) for axis in INDEX]
        )
    )
    affine = F.col("affine")
    bright_mm3 = F.col("n_bright") * F.abs(determinant(affine))
    # Add 1/12, the variance of a uniform distribution over one voxel.
    variances = [
        (F.col(axis) + 1 / 12) * norm(step) ** 2
        for axis, step in zip(INDEX, zip(*linear_rows(affine)))
    ]
    return (
        peaks.filter(F.col("highest").isNotNull())
        .join(volume_headers(slabs), "patient_id")
        .join(bright_stats, "patient_id", "left")
        .select(
            "patient_id",
            F.tanh((F.col("highest") - BRIGHT_THRESHOLD) / 1000).alias("peak"),
            finite_or_zero(F.log1p(bright_mm3)).alias("bright_size"),
            finite_or_zero(
                F.log1p(F.try_divide(bright_mm3, sum_columns(variances) ** 1.5))
            ).alias("bright_density"),
        )
    )


def finding_classifier(
    slabs: DataFrame, patients: DataFrame, model_dir: str
) -> DataFrame:
    """Return out-of-fold predictions for each volume and save a model trained on all labels."""
    volumes = checkpoint(
        extract_finding_features(slabs).join(
            patients.select("patient_id", "finding"), "patient_id", "left"
        )
    )
    return _score_volumes(volumes, FINDING_CLASSIFIER.cross_fit(volumes, model_dir))


def score_findings(slabs: DataFrame, model_dir: str) -> DataFrame:
    """Score new volumes with the model saved by :func:`finding_classifier`."""
    return _score_volumes(
        extract_finding_features(slabs), [LogisticRegressionModel.load(str(model_dir))]
    )


def _score_volumes(
    volumes: DataFrame, models: list[LogisticRegressionModel]
) -> DataFrame:
    scored = volumes.withColumn(
        "probability", FINDING_CLASSIFIER.probability(models, True)
    )
    return scored.withColumn("predicted", F.col("probability") >= 0.5).drop(
        *FINDING_CLASSIFIER.features
    )
