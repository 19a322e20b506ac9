"""Classify scans as upper or lower jaw by shape to detect mislabelled scans."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import cross, dot, alias_vector, norm, vector
from voxarch.functions.numeric import sum_columns
from voxarch.functions.rigid import AXES
from voxarch.learning.classifier import Classifier, finite_or_zero
from voxarch.operators.meshes import FACE_VECTOR, mesh_points, mesh_triangles
from voxarch.operators.poses import JAW_KEY, JAWS
from voxarch.sources.scratch import checkpoint

JAW_SIDE_CLASSIFIER = Classifier(
    "jaw", JAWS, ("radius", "thickness", "coverage", "openness"), regularization=0.01
)


def extract_shape_features(meshes: DataFrame) -> DataFrame:
    """Compute rotation- and translation-invariant shape features for each mesh with at least three points.

    An upper scan is wider and includes the vault of the palate, so it is thicker and has more area for
    its size. The ``openness`` ratio, before log scaling, is 0 for a closed surface and 1 for a flat one.
    """
    meshes = meshes.filter(F.size("points") >= 3)
    covariance_exprs = [
        F.covar_pop(p, q).alias(p + q)
        for p, q in combinations_with_replacement(AXES, 2)
    ]
    covariances = mesh_points(meshes).groupBy(*JAW_KEY).agg(*covariance_exprs)
    area = F.sum(norm(vector(*FACE_VECTOR)))
    net_area = norm([F.sum(component) for component in FACE_VECTOR])
    areas = (
        mesh_triangles(meshes)
        .groupBy(*JAW_KEY)
        .agg(area.alias("area"), net_area.alias("net_area"))
    )

    a = vector("xx", "xy", "xz")
    b = vector("xy", "yy", "yz")
    c = vector("xz", "yz", "zz")
    trace = a[0] + b[1] + c[2]
    minor_sum = sum_columns([cross(b, c)[0], cross(c, a)[1], cross(a, b)[2]])
    # For a near-planar point cloud, determinant / sum of principal minors approximates the smallest covariance eigenvalue.
    min_variance = F.try_divide(dot(a, cross(b, c)), minor_sum)
    features = [
        F.sqrt(trace),
        F.sqrt(min_variance),
        F.try_divide("area", trace),
        F.try_divide("net_area", "area"),
    ]
    log_features = [finite_or_zero(F.log1p(feature)) for feature in features]
    return covariances.join(areas, JAW_KEY, "left").select(
        *JAW_KEY, *alias_vector(log_features, *JAW_SIDE_CLASSIFIER.features)
    )


def jaw_side_classifier(meshes: DataFrame) -> DataFrame:
    """Return each scan's out-of-fold upper-jaw probability and flag predictions that disagree with the label."""
    features = checkpoint(extract_shape_features(meshes))
    upper_probability = JAW_SIDE_CLASSIFIER.probability(
        JAW_SIDE_CLASSIFIER.cross_fit(features), "upper"
    ).alias("upper_probability")
    return (
        features.select(*JAW_KEY, upper_probability)
        .withColumn(
            "predicted_jaw",
            F.when(F.col("upper_probability") >= 0.5, "upper").otherwise("lower"),
        )
        .withColumn("suspect", F.col("predicted_jaw") != F.col("jaw"))
    )
