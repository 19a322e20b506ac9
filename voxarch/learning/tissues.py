"""Segment volumes into air, soft tissue, bone and teeth with a model trained on manually labelled voxels."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.numeric import is_finite
from voxarch.learning.classifier import Classifier, select_by_fold
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.volumes import (
    STRIP_KEY,
    VOXEL_KEY,
    dimensions,
    explode_strips,
    explode_voxels,
    strip_start,
    explode_strip_voxels,
)

# Piecewise-linear encoding: one feature ramps from 0 to 1 between each pair of adjacent knots. This lets a
# linear model give each tissue its own intensity band, and outliers have no more leverage than other voxels.
_INTENSITY_KNOTS = (-1000, -200, 300, 800, 1200, 1600)
_RAMP_RANGES = {f"ramp_{n}": span for n, span in enumerate(pairwise(_INTENSITY_KNOTS))}

TISSUE_CLASSIFIER = Classifier(
    "marked",
    ("air", "soft", "bone", "tooth"),
    tuple(_RAMP_RANGES),
    regularization=0.001,
)


class IntensityBands(NamedTuple):
    """Model predictions at integer intensities, stored as thresholds to avoid a matrix product per voxel."""

    borders: list[int]
    tissues: list[str]
    """The tissue class below each threshold in ``borders``, followed by the class above the last."""

    @classmethod
    def of(cls, model: LogisticRegressionModel) -> "IntensityBands":
        intensities = np.arange(_INTENSITY_KNOTS[0], _INTENSITY_KNOTS[-1] + 1)
        features = np.column_stack(
            [np.interp(intensities, span, (0, 1)) for span in _RAMP_RANGES.values()]
        )
        predictions = (
            features @ model.coefficientMatrix.toArray().T
            + model.interceptVector.toArray()
        ).argmax(axis=1)
        band_starts = np.flatnonzero(np.diff(predictions, prepend=-1))
        return cls(
            intensities[band_starts[1:]].tolist(),
            [TISSUE_CLASSIFIER.classes[idx] for idx in predictions[band_starts]],
        )

    def predicted(self) -> Column:
        """Return the predicted tissue class for a row's ``intensity``."""
        cases = [
            F.when(F.col("intensity") < threshold, tissue)
            for threshold, tissue in zip(self.borders, self.tissues)
        ]
        return F.coalesce(*cases, F.lit(self.tissues[-1]))

    def holds(self, tissue: str, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that are finite and classified as ``tissue``."""
        return (np.array(self.tissues) == tissue)[
            np.searchsorted(self.borders, values, "right")
        ] & np.isfinite(values)


def voxel_tissue_classifier(
    slabs: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Return each finite voxel with its label, if any, and its out-of-fold tissue prediction.

    Also saves a model trained on all labels for use by :func:`segment_volumes`.
    """
    models = TISSUE_CLASSIFIER.cross_fit(
        _build_training_examples(slabs, labels), model_dir
    )
    strips = _join_labels_to_strips(slabs, labels)
    voxels = classify_voxels(
        explode_strip_voxels(
            strips.withColumn("marks", _to_dense_labels(F.col("marks")))
        ),
        models,
    )
    return voxels.select(
        *VOXEL_KEY, F.get("marks", "offset").alias("marked"), "predicted"
    )


def segment_volumes(slabs: DataFrame, model_dir: str) -> DataFrame:
    """Predict the tissue class of each finite voxel in new volumes using a saved model."""
    model = LogisticRegressionModel.load(str(model_dir))
    return classify_voxels(explode_voxels(slabs), [model]).select(
        *VOXEL_KEY, "predicted"
    )


def fit_tissue_bands(slabs: DataFrame, labels: DataFrame) -> IntensityBands:
    """Train a model on all labels and convert it to intensity bands."""
    return IntensityBands.of(
        TISSUE_CLASSIFIER.fit(_build_training_examples(slabs, labels))
    )


def classify_voxels(
    voxels: DataFrame, models: list[LogisticRegressionModel]
) -> DataFrame:
    """Filter to rows with a finite ``intensity`` and add the ``predicted`` tissue class."""
    predicted = select_by_fold(
        [IntensityBands.of(model).predicted() for model in models]
    )
    return voxels.filter(is_finite(F.col("intensity"))).withColumn(
        "predicted", predicted
    )


def _get_latest_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("tissue").isin(*TISSUE_CLASSIFIER.classes))
    return valid_labels.groupBy(*VOXEL_KEY).agg(
        F.max_by("tissue", "label_id").alias("marked")
    )


def _join_labels_to_strips(slabs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all strips with ``marks``: the offset and latest label of each labelled voxel, sorted by offset.

    Joining at strip level avoids shuffling one row per voxel.
    """
    labels_per_strip = (
        _get_latest_labels(labels)
        .groupBy("patient_id", "k", strip_start(F.col("j")).alias("j_start"))
        .agg(F.sort_array(F.collect_list(F.struct("j", "i", "marked"))).alias("marks"))
    )
    nx, ny, _ = dimensions()

    def is_in_bounds(label: Column) -> Column:
        return label["i"].between(0, nx - 1) & label["j"].between(0, ny - 1)

    def to_offset_label(label: Column) -> Column:
        offset = (label["j"] - F.col("j_start")) * nx + label["i"]
        return F.struct(offset.alias("offset"), label["marked"].alias("marked"))

    strips = broadcast_or_salted_join(
        explode_strips(slabs), labels_per_strip, STRIP_KEY, how="left"
    )
    return strips.withColumn(
        "marks", F.transform(F.filter("marks", is_in_bounds), to_offset_label)
    )


def _build_training_examples(slabs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build training examples with ramp features from labelled voxels that have a finite intensity.

    Each label is matched to its slab using only the slab keys, then indexes into the voxel array.
    This avoids exploding the slabs.
    """
    nx, ny, nz = dimensions()
    i, j, k = F.col("i"), F.col("j"), F.col("k")
    slab_starts = slabs.groupBy("patient_id", "shape").agg(
        F.collect_set("k_start").alias("starts")
    )
    offset = ((k - F.col("k_start")).cast("long") * ny + j) * nx + i
    labels_per_slab = (
        broadcast_or_salted_join(
            _get_latest_labels(labels),
            slab_starts,
            ["patient_id"],
            spread_by=["i", "j", "k"],
        )
        .filter(i.between(0, nx - 1) & j.between(0, ny - 1) & k.between(0, nz - 1))
        .withColumn(
            "k_start", F.array_max(F.filter("starts", lambda start: start <= k))
        )
        .groupBy("patient_id", "k_start")
        .agg(
            F.collect_list(
                F.struct(offset.try_cast("int").alias("offset"), "marked")
            ).alias("marks")
        )
    )
    intensity = F.get("voxels", "offset")
    ramp_features = {
        name: F.least(
            F.greatest((intensity - low) / (high - low), F.lit(0.0)), F.lit(1.0)
        )
        for name, (low, high) in _RAMP_RANGES.items()
    }
    labelled = broadcast_or_salted_join(
        slabs, labels_per_slab, ["patient_id", "k_start"]
    ).select("patient_id", "voxels", F.inline("marks"))
    return labelled.filter(is_finite(intensity)).withColumns(ramp_features)


def _to_dense_labels(sparse_labels: Column) -> Column:
    """Convert sorted sparse labels to a dense array indexed by offset, with nulls in the gaps."""

    def pad_with_nulls(label: Column, idx: Column) -> Column:
        gap = (
            label["offset"]
            - F.coalesce(F.get(sparse_labels, idx - 1)["offset"], F.lit(-1))
            - 1
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("string"), gap), F.array(label["marked"])
        )

    return F.flatten(F.transform(sparse_labels, pad_with_nulls))
