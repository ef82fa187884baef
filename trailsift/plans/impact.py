"""Impact analysis of proposed grading rules before they take effect."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from trailsift.operators.prediction import score_profiles
from trailsift.operators.profiles import ENROLMENT_KEYS
from trailsift.plans.course import EXAM_WEIGHTS
from trailsift.plans.inputs import CourseData
from trailsift.rules import GradingRules

PROPOSED_RULES = GradingRules(
    pass_grade=60,
    suspect_grades=(100,),
    mock_markers=("simualtion", "simulation", "模拟"),
    programming_weight=Decimal("0.2"),
    choice_weight=Decimal("0.05"),
    other_weight=Decimal("0.01"),
)


def grading_rule_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    weights: Sequence[float] = EXAM_WEIGHTS,
    proposed: GradingRules = PROPOSED_RULES,
) -> DataFrame:
    """Compare each student's predicted score, exam score and rank under the old and new rules.

    Writes only the table ``rule_impact``. If a student has no profile or no exam score under a
    rule set, the corresponding columns are null.
    """
    data = CourseData(spark, data_dir, cohort).parsed_once()

    def compute_metrics(prefix: str, course_data: CourseData) -> DataFrame:
        predictions = score_profiles(course_data.profiles(), weights)
        return predictions.join(
            course_data.exam_scores(), ENROLMENT_KEYS, "full"
        ).selectExpr(
            *ENROLMENT_KEYS,
            f"score AS {prefix}_predicted",
            f"exam_score AS {prefix}_exam_score",
            f"exam_rank AS {prefix}_exam_rank",
        )

    old_df = compute_metrics("old", data)
    new_df = compute_metrics("new", replace(data, rules=proposed))
    metrics = ("predicted", "exam_score", "exam_rank")
    comparison_df = old_df.join(new_df, ENROLMENT_KEYS, "full").select(
        *ENROLMENT_KEYS,
        *(f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")),
    )
    return data.output_folder(output_dir).write_table("rule_impact", comparison_df)
