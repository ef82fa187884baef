"""Logistic regression fitted with MLlib, stored as coefficients and scored as a Column."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.vectors import linear_score
from trailsift.storage import files

# Floating-point summation order varies between runs; round to keep fits reproducible.
_DECIMALS = 7


@dataclass(frozen=True)
class LogisticModel:
    """Binary logistic regression model with one weight per feature column and an intercept."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, penalty: float
    ) -> "LogisticModel":
        """Fit on a materialized DataFrame, with an L2 penalty on standardized features.

        The ``label`` column must be boolean. If either class is missing, the model predicts the
        smoothed base rate for every row.
        """
        n, n_positive = df.agg(F.count("*"), F.count_if(label)).first()
        if n_positive in (0, n):
            odds = (n_positive + 1) / (n - n_positive + 1)
            return cls(list(features), [0.0] * len(features), math.log(odds))
        train_df = df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=penalty, family="binomial").fit(train_df)
        weights = [
            round(weight, _DECIMALS) for weight in model.coefficients.toArray().tolist()
        ]
        return cls(list(features), weights, round(model.intercept, _DECIMALS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return 1 / (
            1 + F.exp(-(linear_score(self.features, self.weights) + self.intercept))
        )
