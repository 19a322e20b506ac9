"""Logistic regression whose predictions for a patient never rest on that patient's labels."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import dot, vector
from voxarch.functions.numeric import is_finite, sum_columns
from voxarch.sources.scratch import checkpoint

N_FOLDS = 4

# Weight of the featureless example that every class gets. It keeps a fit defined when a class, or
# every class, has no real example.
_PRIOR_WEIGHT = 1e-3


def patient_fold(n_folds: int) -> Column:
    """The fold of a row's patient, the same in every run."""
    return F.pmod(F.xxhash64("patient_id"), n_folds)


def select_by_fold(results: Sequence[Column]) -> Column:
    """Of one result per fold, that of the row's patient. A single result applies to everyone."""
    fold = patient_fold(len(results))
    return F.coalesce(
        *[F.when(fold == n, result) for n, result in enumerate(results[:-1])],
        results[-1]
    )


def finite_or_zero(feature: Column) -> Column:
    """A feature that is 0 where it is null or not finite."""
    return F.when(is_finite(feature), feature).otherwise(0.0)


@dataclass(frozen=True)
class Classifier:
    """Learns the column ``label``, whose values are ``classes``, from finite ``features`` columns.

    Prediction takes a list of models: one per fold from :meth:`cross_fit`, or a single saved one.
    """

    label: str
    classes: Sequence[str | bool]
    features: Sequence[str]
    regularization: float

    def fit(self, rows: DataFrame) -> LogisticRegressionModel:
        """One model of all labelled rows."""
        return self._fit(self._examples(rows))

    def cross_fit(
        self, rows: DataFrame, model_dir: str | None = None
    ) -> list[LogisticRegressionModel]:
        """For each fold of patients, a model of the others. With ``model_dir``, one of all is saved there."""
        examples = self._examples(rows)

        @inheritable_thread_target(rows.sparkSession)
        def fit_without(fold: int) -> LogisticRegressionModel:
            return self._fit(examples.filter(F.col("fold") != fold))

        @inheritable_thread_target(rows.sparkSession)
        def save() -> None:
            if model_dir is not None:
                self._fit(examples).write().overwrite().save(str(model_dir))

        with ThreadPoolExecutor(N_FOLDS + 1) as pool:
            saving = pool.submit(save)
            models = list(pool.map(fit_without, range(N_FOLDS)))
            saving.result()
        return models

    def probability(
        self, models: Sequence[LogisticRegressionModel], outcome: str | bool
    ) -> Column:
        """The chance of a class, by the model for the row's fold.

        This is plain arithmetic in place of ``transform``, so that one pass serves all folds.
        """

        def softmax(model: LogisticRegressionModel) -> Column:
            weights = np.column_stack(
                [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
            )
            own = self.classes.index(outcome)
            rivals = np.delete(weights - weights[own], own, axis=0).tolist()
            return 1 / (
                1
                + sum_columns(
                    F.exp(bias + dot(row, vector(*self.features)))
                    for bias, *row in rivals
                )
            )

        return select_by_fold([softmax(model) for model in models])

    def _examples(self, rows: DataFrame) -> DataFrame:
        examples = rows.filter(F.col(self.label).isin(*self.classes)).select(
            patient_fold(N_FOLDS).alias("fold"),
            (F.array_position(F.lit(list(self.classes)), F.col(self.label)) - 1).alias(
                "label"
            ),
            F.array(*self.features).alias("features"),
            F.lit(1.0).alias("weight"),
        )
        prior = rows.sparkSession.range(len(self.classes), numPartitions=1).select(
            F.lit(-1),
            "id",
            F.array_repeat(F.lit(0.0), len(self.features)),
            F.lit(_PRIOR_WEIGHT),
        )
        # Every step of the optimizer is a job, so it pays to have no more partitions than needed.
        return checkpoint(
            examples.union(prior)
            .hint("rebalance")
            .withColumn("features", array_to_vector("features"))
        )

    def _fit(self, examples: DataFrame) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=self.regularization,
            tol=1e-4,
            maxIter=50,
        )
        return estimator.fit(examples)
