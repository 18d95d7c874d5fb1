"""Logistic regression that scores rows with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.session import checkpoint


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model's intercept and log-odds coefficients, keyed by feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability, rounded to six decimals to suppress float noise."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return F.round(1 / (1 + F.exp(-log_odds)), 6)


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float = 1e-4
) -> LogisticModel:
    """Fit an L2-regularized model on numeric ``feature_cols`` and a boolean ``label_col``.

    Identical examples are aggregated first, which reduces binned features to a small weighted
    table. Newton's method then converges to the same optimum regardless of partitioning. With
    fewer than two classes there is nothing to fit, so the model predicts the smoothed base rate.
    """
    weighted_df = checkpoint(df.groupBy(*feature_cols, label_col).count())
    class_counts = dict(weighted_df.groupBy(label_col).sum("count").collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
        return LogisticModel(math.log(odds), {})

    training_df = weighted_df.select(
        array_to_vector(F.array(*feature_cols).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        "count",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=reg_param
    )
    model = estimator.fit(training_df)
    weights = dict(zip(feature_cols, map(float, model.coefficients), strict=True))
    return LogisticModel(model.intercept, weights)


def area_under_roc(scored_df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one."""
    labelled_df = scored_df.select(
        score_col, F.col(label_col).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        labelled_df
    )
