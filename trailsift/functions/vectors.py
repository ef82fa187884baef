"""Arithmetic on feature vectors stored as one column per feature."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(features: Sequence[str], weights: Sequence[float | Column]) -> Column:
    """Return the dot product of the features and weights, summed from left to right."""
    if len(features) != len(weights):
        raise ValueError(f"{len(weights)} weights do not fit {len(features)} features")
    terms = (F.col(name) * weight for name, weight in zip(features, weights))
    return reduce(operator.add, terms, F.lit(0.0))


def squared_distance(features: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from a row's features to a fixed point."""
    terms = (
        f"pow(`{name}` - ({float(value)!r}D), 2)"
        for name, value in zip(features, point, strict=True)
    )
    return F.expr(" + ".join(terms))
