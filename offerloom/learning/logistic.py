"""Logistic regression that scores rows with a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, exp, least, lit

from offerloom.sources.scratch import materialize_with_metrics

HOLD_OUT_ONE_IN = 5
REGULARIZATION = 0.005

# Training runs to convergence and raises an error if it reaches this iteration limit.
MAX_ITERATIONS = 1_000

# Clip negative log odds at this magnitude so that no probability is exactly 0.
MAX_LOG_ODDS = 30.0


def is_held_out(column: str) -> Column:
    """Return whether a row is in the 20% holdout set, which is scored but never trained on."""
    return col(column) % HOLD_OUT_ONE_IN == 0


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, features: list[str], label: str) -> LogisticModel:
        """Fit a Boolean label, falling back to its smoothed base rate if a class is missing."""
        train_df, class_counts = materialize_with_metrics(
            examples.select(
                array(*features).cast("array<double>").alias("features"),
                col(label).cast("double").alias("label"),
            ),
            n_true=count_if(col("label") == 1),
            n_false=count_if(col("label") == 0),
        )
        if 0 in class_counts.values():
            return cls(
                {},
                math.log((class_counts["n_true"] + 1) / (class_counts["n_false"] + 1)),
            )
        estimator = LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(f"the model of {label} has not converged")
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(least(-log_odds, lit(MAX_LOG_ODDS))))


def to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Convert feature expressions to named double columns, filling nulls with 0."""
    return [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    ]
