"""Predict the probability that a student's exam result falls in the bottom quartile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.models.logistic import LogisticModel
from trailsift.operators.exams import has_valid_score
from trailsift.operators.ordering import with_positions
from trailsift.operators.profiles import ENROLMENT_KEYS
from trailsift.storage.scratch import materialize

# The homework features are highly collinear. Strong regularization prevents offsetting weights
# that would not generalize to another year.
_REG_PARAM = 0.1


def with_risk_labels(profiles: DataFrame, exam_scores: DataFrame) -> DataFrame:
    """Add an ``at_risk`` label to materialized profiles.

    Among profiles with a valid exam score, the label is true for each cohort's bottom quartile
    and false for the rest. It is null for profiles without a valid score.
    """
    valid_scores = exam_scores.filter(has_valid_score()).join(
        profiles, ENROLMENT_KEYS, "semi"
    )
    ranked = with_positions(
        materialize(valid_scores), ["cohort"], {"worse": [F.desc("exam_rank")]}
    )
    labels = ranked.selectExpr(*ENROLMENT_KEYS, "worse < group_size DIV 4 AS at_risk")
    return profiles.join(labels, ENROLMENT_KEYS, "left")


def fit_risk_model(
    profiles: DataFrame, features: Sequence[str], cohort: int
) -> LogisticModel:
    """Fit an ``at_risk`` classifier on one cohort's materialized, labelled profiles."""
    train_df = profiles.filter(
        (F.col("cohort") == cohort) & F.col("at_risk").isNotNull()
    )
    return LogisticModel.fit(train_df, features, "at_risk", _REG_PARAM)
