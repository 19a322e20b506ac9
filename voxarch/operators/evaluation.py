"""Evaluate released volume models against clinicians' findings at each site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.numeric import sigmoid
from voxarch.operators.ranking import with_sum_above_score
from voxarch.operators.scoring import LinearModel, normalized_intensity_histogram, logit


def evaluate_by_site(
    slabs: DataFrame, patients: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Compute the confusion matrix and ROC AUC over labelled volumes for each model and site.

    Intensity histograms are computed once for all models. AUC is computed from ranks rather than pairwise
    comparisons. Logits equal to nine decimal places are ties and get half credit. AUC is null for a site with
    only one class.
    """
    labels = patients.filter(F.col("finding").isNotNull()).select(
        "patient_id", "site", "finding"
    )
    volumes = normalized_intensity_histogram(slabs, "patient_id").join(
        labels, "patient_id"
    )

    def predict(model: LinearModel) -> Column:
        z = logit(model)
        return F.struct(
            F.lit(model.model_id).cast("long"),
            F.round(z, 9),
            sigmoid(z) >= model.cutoff,
        )

    predictions = F.inline(F.array(*map(predict, models))).alias(
        "model_id", "z", "detected"
    )
    finding = F.col("finding")
    detected = F.col("detected")
    outcomes = {
        "n_true_positive": detected & finding,
        "n_false_positive": detected & ~finding,
        "n_false_negative": ~detected & finding,
        "n_true_negative": ~detected & ~finding,
    }
    counts_by_score = (
        volumes.filter(F.col("features").isNotNull())
        .select("site", "finding", predictions)
        .groupBy("model_id", "site", "z")
        .agg(*[F.count_if(outcome).alias(name) for name, outcome in outcomes.items()])
    )
    n_positive = F.col("n_true_positive") + F.col("n_false_negative")
    n_negative = F.col("n_false_positive") + F.col("n_true_negative")
    auc = F.try_divide(
        F.sum(n_negative * (F.col("true_above") + n_positive / 2)),
        F.sum(n_positive * 1.0) * F.sum(n_negative),
    )
    ranked = with_sum_above_score(
        counts_by_score, ["model_id", "site"], "z", n_positive, "true_above"
    )
    return ranked.groupBy("model_id", "site").agg(
        *[F.sum(name).alias(name) for name in outcomes], auc.alias("auc")
    )
