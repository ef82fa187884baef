"""Grading rules for coursework."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from trailsift.operators.attempts import (
    PASS_GRADE,
    PROGRAMMING,
    SINGLE_CHOICE,
    SUSPECT_GRADES,
)
from trailsift.operators.exams import TYPE_WEIGHTS, UNKNOWN_TYPE_WEIGHT
from trailsift.sources.course import MOCK_EXAM_MARKERS


@dataclass(frozen=True)
class GradingRules:
    """The passing grade that ends an attempt history, first-attempt grades that flag it as suspect,
    substrings that mark mock exam names, and exam points per grade point by question type.
    """

    pass_grade: int = PASS_GRADE
    suspect_grades: Sequence[int] = SUSPECT_GRADES
    mock_markers: Sequence[str] = MOCK_EXAM_MARKERS
    programming_weight: Decimal = TYPE_WEIGHTS[PROGRAMMING]
    choice_weight: Decimal = TYPE_WEIGHTS[SINGLE_CHOICE]
    other_weight: Decimal = UNKNOWN_TYPE_WEIGHT

    @property
    def type_weights(self) -> dict[str, Decimal]:
        """The weights of the known question types."""
        return {PROGRAMMING: self.programming_weight, SINGLE_CHOICE: self.choice_weight}


DEFAULT_RULES = GradingRules()
