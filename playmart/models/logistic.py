"""Logistic regression that exposes the fitted model as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from playmart.scratch import materialize

# Distributed summation order is nondeterministic, so coefficients are rounded to keep predictions reproducible.
_COEFFICIENT_DIGITS = 5


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return sigmoid(self.log_odds())


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 10.0
) -> LogisticModel:
    """Fit an MLlib logistic regression for a boolean ``label`` on all examples.

    The L2 ``penalty`` is divided by the row count, so it regularises small samples and has little effect on large
    ones. Unless both classes are present, the result is an intercept-only model of the smoothed base rate.
    """
    vector = array(*features).cast("array<double>").alias("features")
    training = materialize(
        examples.select(vector, col(label).cast("double").alias("label"))
    )
    num_rows, num_positives = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return LogisticModel(
            math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
        )
    estimator = LogisticRegression(regParam=penalty / num_rows, tol=1e-5)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DIGITS) for value in coefficients
    )
    return LogisticModel(intercept, dict(zip(features, weights)))
