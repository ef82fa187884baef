"""Parsers for course records: the grader's log and folders of single-record files.

Every record includes its ``cohort``. IDs are strings scoped to a cohort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.functions.text import strip, to_integer, words
from trailsift.functions.times import course_time
from trailsift.sources.parsed import ParseResult, validate_records

# Substrings that identify mock exam names. The first matches a typo in the source data.
MOCK_EXAM_MARKERS = ("simualtion", "模拟")


def parse_submission_log(lines: DataFrame) -> ParseResult:
    """Parse tab-separated lines of submission ID, student, assignment, time and grade.

    Extra fields are ignored. A line with a non-integer grade still counts as an attempt: the grade
    is coerced to 0 and ``grade_coerced`` is set.
    """
    fields = F.col("fields")
    records = with_computed_columns(
        lines.withColumn("fields", F.split("line", "\t", 6)),
        fields=fields,
        submit_time=course_time(F.get(fields, 3)),
        given_grade=to_integer(F.get(fields, 4)),
    )
    reject_conditions = {
        "lost": F.col("line").isNull(),
        "too_few_fields": F.size(fields) < 5,
        "bad_time": F.col("submit_time").isNull(),
    }
    typed_columns = [
        "cohort",
        "file_date",
        F.get(fields, 0).alias("submission_id"),
        F.get(fields, 1).alias("student_id"),
        F.get(fields, 2).alias("assignment_id"),
        "submit_time",
        F.coalesce("given_grade", F.lit(0)).alias("grade"),
        F.col("given_grade").isNull().alias("grade_coerced"),
    ]
    return validate_records(lines, records, reject_conditions, typed_columns)


def parse_submission_files(files: DataFrame) -> ParseResult:
    """Parse archived submissions: student, assignment, time, language, grade, then feedback.

    Unlike in the log, records with a non-integer grade are rejected.
    """
    records = with_computed_columns(
        _with_lines(files, needed=5),
        submit_time=course_time(_line(3)),
        grade=to_integer(_line(5)),
    )
    reject_conditions = {
        **_completeness_checks(5),
        "bad_time": F.col("submit_time").isNull(),
        "bad_grade": F.col("grade").isNull(),
    }
    typed_columns = [
        *_key_columns("submission_id"),
        _line(1).alias("student_id"),
        _line(2).alias("assignment_id"),
        "submit_time",
        "grade",
    ]
    return validate_records(files, records, reject_conditions, typed_columns)


def parse_classes(files: DataFrame) -> ParseResult:
    """Parse classes: name, homework ID, space-separated exam IDs, then one student per line."""
    typed_columns = [
        *_key_columns("class_id"),
        _line(1).alias("class_name"),
        _line(2).alias("homework_id"),
        words(_line(3)).alias("exam_ids"),
        _lines_from(4).alias("student_ids"),
    ]
    return validate_records(
        files, _with_lines(files), _completeness_checks(3), typed_columns
    )


def parse_exams(
    files: DataFrame, mock_markers: Sequence[str] = MOCK_EXAM_MARKERS
) -> ParseResult:
    """Parse exams: name (used to detect mock exams), then one assignment per line."""
    is_mock = F.lit(False)
    for marker in mock_markers:
        is_mock |= _line(1).contains(marker)
    typed_columns = [
        *_key_columns("exam_id"),
        _line(1).alias("exam_name"),
        _lines_from(2).alias("assignment_ids"),
        is_mock.alias("is_mock"),
    ]
    return validate_records(
        files, _with_lines(files), _completeness_checks(1), typed_columns
    )


def parse_homework(files: DataFrame) -> ParseResult:
    """Parse homework lists: one assignment per line, keeping duplicates and inner blank lines."""
    typed_columns = [
        *_key_columns("homework_id"),
        F.col("lines").alias("assignment_ids"),
        F.size("lines").alias("assignment_count"),
    ]
    return validate_records(
        files, _with_lines(files), _completeness_checks(1), typed_columns
    )


def parse_assignments(files: DataFrame) -> ParseResult:
    """Parse assignments: exercise ID, then start, hard due and soft due times (null if invalid)."""
    typed_columns = [
        *_key_columns("assignment_id"),
        _line(1).alias("exercise_id"),
        course_time(_line(2)).alias("start_time"),
        course_time(_line(3)).alias("hard_due"),
        course_time(_line(4)).alias("soft_due"),
    ]
    return validate_records(
        files, _with_lines(files, needed=4), _completeness_checks(1), typed_columns
    )


def parse_exercises(files: DataFrame) -> ParseResult:
    """Parse exercises: title, type, then the problem statement."""
    typed_columns = [*_key_columns("exercise_id"), _line(2).alias("exercise_type")]
    return validate_records(
        files, _with_lines(files, needed=2), _completeness_checks(2), typed_columns
    )


def _with_lines(files: DataFrame, needed: int | None = None) -> DataFrame:
    """Split the stripped body into ``lines``, leaving text after ``needed`` lines unsplit."""
    split_limit = -1 if needed is None else needed + 1
    return with_computed_columns(
        files, lines=F.split(strip(F.col("body")), "\n", split_limit)
    )


def _completeness_checks(min_lines: int) -> dict[str, Column]:
    return {
        "lost": F.col("body").isNull(),
        "empty": _line(1) == "",
        "too_few_lines": F.size("lines") < min_lines,
    }


def _key_columns(id_column: str) -> list[Column]:
    return [F.col("cohort"), F.col("file_name").alias(id_column)]


def _line(line_number: int) -> Column:
    return F.get("lines", line_number - 1)


def _lines_from(line_number: int) -> Column:
    return F.slice("lines", line_number, F.size("lines"))
