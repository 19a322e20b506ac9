"""Score files and volumes with the released linear models, using 16-bin histograms as features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from voxarch.functions.numeric import is_finite, sigmoid, sum_columns
from voxarch.operators.guarded import Model, batch_inference, with_status
from voxarch.records import SUCCESS

N_BINS = 16

# Intensity bins for the voxel models. The first and last bins are open-ended.
FIRST_BIN_START = -1024
BIN_WIDTH = 256


class LinearModel(NamedTuple):
    """A row of ``model_weights``. A score of at least ``cutoff`` is a detection."""

    model_id: int
    bias: float
    weights: list[float]
    cutoff: float


def list_models(releases: DataFrame, input_kind: str) -> list[LinearModel]:
    """Collect all releases for ``bytes`` or ``voxels``, oldest first. Their count is independent of archive size."""
    rows = (
        releases.where(F.col("input_kind") == input_kind)
        .select(*LinearModel._fields)
        .collect()
    )
    if not rows:
        raise ValueError(f"no model has been released for {input_kind}")
    return sorted(LinearModel(*row) for row in rows)


def get_latest_model(releases: DataFrame, input_kind: str) -> LinearModel:
    """Return the latest released model for an input kind."""
    return list_models(releases, input_kind)[-1]


def _byte_scores(files: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute each file's ``scores``, one per model. The byte histogram is built once and shared by all models."""

    def load_model() -> Model:
        weights = np.array([model.weights for model in models])
        biases = np.array([model.bias for model in models])

        def predict(contents: pd.Series) -> np.ndarray:
            if not all(contents):
                raise ValueError("the file has no content")
            counts = np.array(
                [
                    np.bincount(np.frombuffer(c, np.uint8) >> 4, minlength=N_BINS)
                    for c in contents
                ]
            )
            frequencies = counts / counts.sum(axis=1, keepdims=True)
            # Unlike a matrix product, this sum gives bit-identical results for any batch size.
            logits = biases + (frequencies[:, None, :] * weights).sum(axis=2)
            return 1 / (1 + np.exp(-logits))

        return predict

    output_field = StructField("scores", ArrayType(DoubleType()))
    return batch_inference(
        files.withColumnRenamed("path", "file_path"),
        load_model,
        "file_path",
        ["content"],
        output_field,
    )


def _build_predictions(
    records: DataFrame, score: Column, model: LinearModel
) -> DataFrame:
    return records.select(
        "file_path",
        F.lit(model.model_id).cast("long").alias("model_id"),
        score.alias("score"),
        (score >= model.cutoff).alias("detected"),
        "status",
        "error_message",
    )


def score_files(files: DataFrame, model: LinearModel) -> DataFrame:
    """Score each ``(path, content)`` row by its byte histogram. Empty files are marked as failed."""
    return _build_predictions(_byte_scores(files, [model]), F.col("scores")[0], model)


def compare_models(files: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Count the non-empty files on which predictions agree and disagree, for each (older, newer) model pair."""
    scored = _byte_scores(files.where(F.octet_length("content") > 0), models)
    ids = F.lit([model.model_id for model in models]).cast("array<bigint>")
    cutoffs = F.lit([model.cutoff for model in models])

    scores = F.col("scores")
    old_index = F.col("old")
    new_index = F.col("new")
    old_detected = scores[old_index] >= cutoffs[old_index]
    new_detected = scores[new_index] >= cutoffs[new_index]
    return (
        scored.withColumn(
            "new", F.explode(F.lit(list(range(1, len(models)))).cast("array<int>"))
        )
        .withColumn("old", F.explode(F.sequence(F.lit(0), new_index - 1)))
        .groupBy(
            ids[old_index].alias("old_model_id"), ids[new_index].alias("new_model_id")
        )
        .agg(
            F.count_if(old_detected & new_detected).alias("n_both"),
            F.count_if(old_detected & ~new_detected).alias("n_old_only"),
            F.count_if(~old_detected & new_detected).alias("n_new_only"),
            F.count_if(~old_detected & ~new_detected).alias("n_neither"),
            F.avg(F.abs(scores[new_index] - scores[old_index])).alias(
                "mean_abs_change"
            ),
        )
    )


def normalized_intensity_histogram(slabs: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``features`` per group: the fraction of finite voxels in each intensity bin, or null if it has none."""
    value = F.col("value")
    bin_position = F.least(
        F.greatest((value - FIRST_BIN_START) / BIN_WIDTH, F.lit(0)), F.lit(N_BINS - 1)
    )
    counts = (
        slabs.select(*group_cols, F.explode_outer("voxels").alias("value"))
        .groupBy(
            *group_cols, F.when(is_finite(value), F.floor(bin_position)).alias("bin")
        )
        .count()
    )
    n_finite = F.sum(F.when(F.col("bin").isNotNull(), F.col("count")))
    frequencies = [
        F.sum(F.when(F.col("bin") == n, F.col("count")).otherwise(0)) / n_finite
        for n in range(N_BINS)
    ]
    return counts.groupBy(*group_cols).agg(
        F.when(n_finite.isNotNull(), F.array(*frequencies)).alias("features")
    )


def intensity_features(decoded: DataFrame) -> DataFrame:
    """Compute the :func:`normalized_intensity_histogram` of each decoded volume file.

    Decoding errors are preserved, and files with no finite voxels are marked as failed.
    """
    error = F.coalesce(
        "error_message",
        F.when(F.col("features").isNull(), "the volume has no finite voxel"),
    )
    return with_status(
        normalized_intensity_histogram(
            decoded, "file_path", "error_message"
        ).withColumn("error_message", error)
    )


def logit(model: LinearModel) -> Column:
    """Return the model's bias plus the weighted sum of a row's ``features``."""
    return model.bias + sum_columns(
        weight * F.col("features")[n] for n, weight in enumerate(model.weights)
    )


def score_features(features: DataFrame, model: LinearModel) -> DataFrame:
    """Score the successful feature records. Failed ones pass through without a score."""
    return _build_predictions(
        features, F.when(F.col("status") == SUCCESS, sigmoid(logit(model))), model
    )
