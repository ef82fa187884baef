"""Test that exam leaderboard updates do not broadcast per-student questions or grades."""

import re
from functools import partial

from pyspark.sql import DataFrameWriter

from tests.building import create_df
from tests.comparing import get_final_plan, rows
from trailsift.incremental import course
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Store


def test_student_tables_are_not_broadcast(spark, monkeypatch):
    def capture_plan_and_write(writer, path, write=DataFrameWriter.parquet):
        plans.append(get_final_plan(writer._df))
        write(writer, path)

    store, plans = Store(spark), []
    question_rows = [
        (2013, student, "c", question, 2) for student in "abc" for question in "12"
    ]
    schema = "cohort int, student_id string, class_id string, assignment_id string, weight int"
    questions = materialize(create_df(spark, question_rows, schema))
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for grades in ([("a", "1", 50), ("b", "1", 40), ("c", "2", 30)], [("c", "1", 45)]):
        best_df = create_df(
            spark, [(2013, *grade) for grade in grades], course.EXAM_GRADES.schema
        )
        update = partial(
            course.update_leaderboards, best_grades=best_df, questions=questions, k=2
        )
        store.apply(store.new_batch_id("day"), update)

    assert rows(store.read(course.LEADERBOARDS)) == [
        (2013, "c", 1, "c", 150.0),
        (2013, "c", 2, "a", 100.0),
    ]
    assert plans and not any(
        re.search("BroadcastHashJoin.*student_id", plan) for plan in plans
    )
