"""End-to-end tests for the course jobs, using synthetic text files and hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    read_lines,
    make_submission_line,
    write_file,
    write_text_files,
)
from tests.comparing import assert_same_rows, rows
from trailsift.operators.attempts import PROGRAMMING, SINGLE_CHOICE
from trailsift.plans import course
from trailsift.plans.chain import CoursePipeline
from trailsift.plans.inputs import read_profiles, read_ranks

SUBMISSIONS = """
s1 a1 10:30 100, s1 a1 10:00 40, s1 a1 10:10 95, s2 a1 09:00 60, s2 a1 09:30 None, s2 a1 10:00 80,
s2 a1 11:00 70, s3 a1 11:00 90, s4 a1 08:00 100, s5 a1 08:00 0, s5 a1 08:30 100, s1 a2 12:00 50,
s1 a3 12:30 70, s1 a4 13:00 0, s1 a4 13:30 80, s2 a4 13:00 100, s1 a5 14:00 100, s2 a5 14:00 0,
s1 a6 15:00 100
"""
RECORDS = {
    "class_files": {
        "c1": "one\nh1\nx1 x2\ns1\ns2\ns3\ns5\ns4\n2494",
        "c2": "two\nh1\nx1\ns9",
    },
    "homework_files": {"h1": "a1\na2\na3\n"},
    "exam_files": {"x1": "final\na4\na5", "x2": "模拟 1\na6"},
    "assignment_files": {
        f"a{n}": "choice" if n in (3, 5) else "code" for n in range(1, 7)
    },
    "exercise_files": {
        "code": f"title\n{PROGRAMMING}",
        "choice": f"title\n{SINGLE_CHOICE}",
    },
}
COHORTS = (2013, 2014)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    attempts = [entry.split() for entry in SUBMISSIONS.split(",")]
    log = [
        (
            date(year, 3, 7),
            year,
            make_submission_line(n, student, assignment, f"{year}-03-07 {time}", grade),
        )
        for year in COHORTS
        for n, (student, assignment, time, grade) in enumerate(attempts)
    ]
    files = {
        source: [
            (name, year, body) for year in COHORTS for name, body in bodies.items()
        ]
        for source, bodies in RECORDS.items()
    }
    return write_text_files(
        tmp_path_factory.mktemp("course"), submission_log=log, **files
    )


@pytest.fixture(scope="module")
def out(spark, data_dir, tmp_path_factory) -> Path:
    """Return the output directory of a pipeline that was stopped after two stages and resumed."""
    output_dir = tmp_path_factory.mktemp("chain")
    assert len(chain(spark, data_dir, output_dir).run(stop_after=2)) == 2
    assert len(chain(spark, data_dir, output_dir).run()) == 5
    return output_dir


def chain(spark, data_dir, output_dir, weight=1.0):
    return CoursePipeline(
        spark, data_dir, str(output_dir), *COHORTS, weights=[weight] * 7
    )


def test_computes_normalized_ranks(spark, out):
    rank_numerators = {
        ("s1", "a1"): (3, 1, 2, 2, 2, 2, 3),
        ("s2", "a1"): (1, 2, 1, 1, 3, 1, 1),
        ("s3", "a1"): (2, 3, 3, 3, 1, 3, 2),
        ("s1", "a2"): (3, 3, 3, 3, 3, 3, 3),
    }
    assert_same_rows(
        rows(read_ranks(spark, str(out / course.RANKS), 2013)),
        [
            (2013, *key, *(n / 3 for n in ranks))
            for key, ranks in rank_numerators.items()
        ],
    )


def test_profiles_are_normalized_by_assigned_homework_count(spark, out):
    numerators = {
        "s1": (6, 4, 5, 5, 5, 5, 6),
        "s2": (1, 2, 1, 1, 3, 1, 1),
        "s3": (2, 3, 3, 3, 1, 3, 2),
    }
    assert_same_rows(
        rows(read_profiles(spark, str(out / course.PROFILES))),
        [
            (year, key, "c1", *(n / 9 for n in numerators[key]))
            for key in numerators
            for year in COHORTS
        ],
    )


def test_exam_scores_exclude_mock_exams_and_training_set_is_sorted_worst_first(out):
    assert read_lines(out / course.LABELS) == ["0\ts2\tc1\t10.0", "1\ts1\tc1\t9.0"]
    training_rows = [line.split("\t") for line in read_lines(out / course.TRAINING_SET)]
    assert [(row[0], len(row), *row[-2:]) for row in training_rows] == [
        ("s1", 11, "1", "9.0"),
        ("s2", 11, "0", "10.0"),
    ]
    assert (out / "n_features" / "2013.txt").read_text() == "7\n"


def test_class_rankings_list_unscored_students_last_in_roster_order(out):
    rankings_dir = out / course.CLASS_RANKINGS / "cohort=2014"
    assert [path.name for path in rankings_dir.glob("class_id=*")] == ["class_id=c1"]
    assert read_lines(rankings_dir) == ["s1", "s3", "s2", "s5", "s4"]
    assert sorted(read_lines(out / "imputed_students")) == ["c1\ts4", "c1\ts5"]


def test_rerun_overwrites_only_its_cohort_partition(spark, data_dir, out, tmp_path):
    def write_rankings(year, **options):
        profiles_dir = str(out / course.PROFILES)
        classes_dir = f"{data_dir}/{year}/classes"
        course.write_class_rankings(
            spark, profiles_dir, classes_dir, str(tmp_path), year, **options
        )
        return read_lines(tmp_path / course.CLASS_RANKINGS)

    rankings_2013 = write_rankings(2013, weights=[1] * 7, exclude_ids=[])
    assert rankings_2013 == ["s1", "s3", "s2", "s5", "s4", "2494"]
    write_rankings(2014)
    negative_weights_file = write_file(tmp_path / "weights.txt", "-1 " * 7)
    assert write_rankings(2014, weights_file=negative_weights_file) == [
        *rankings_2013,
        "s5",
        "s4",
        "s2",
        "s3",
        "s1",
    ]
    with pytest.raises(ValueError, match="25 weights do not fit 7 features"):
        write_rankings(2014, weights=[1] * 25)
    assert len(read_lines(tmp_path / course.CLASS_RANKINGS)) == 11


def test_ranks_and_models_support_any_feature_count(spark, data_dir, tmp_path):
    ranks_path = write_file(
        tmp_path / "ranks.tsv", "s1\ta1\t3\t6\ns1\ta2\t3\t0\ns9\ta9\t1\t1\n"
    )
    profiles_path = course.write_profiles(
        spark, data_dir, ranks_path, str(tmp_path / "out"), 2014
    )
    scores_df = course.score_vector_files(spark, profiles_path, [10, 1])
    assert rows(scores_df) == [(2014, "s1", "c1", 2, 22.0)]
    with pytest.raises(ValueError, match="3 weights do not fit 2 features"):
        course.score_vector_files(spark, profiles_path, [1, 1, 1])


def test_uncommitted_output_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "cohort=2014" / "_temporary").mkdir(parents=True)
    for cohort in (2014, None):
        with pytest.raises(ValueError, match="still being written"):
            read_ranks(spark, str(tmp_path), cohort)


def test_exam_scores_accept_grade_summaries_instead_of_log(spark, data_dir, tmp_path):
    lines = "s3 a4 0.5 70 2 0.0 0.0\ns3 a5 0.5 50 1 0.0 0.0\ns1 a4 0.5 None 1 0.0 0.0\n"
    summaries_path = write_file(tmp_path / "summaries.tsv", lines.replace(" ", "\t"))
    scores_df = course.exam_scores(
        spark, data_dir, cohort=2013, summary_dir=summaries_path
    )
    assert rows(scores_df) == [(2013, "s3", "c1", 7.5, 0)]


def test_pipeline_reruns_only_incomplete_or_stale_stages(spark, data_dir, out):
    def rerun(**overrides):
        return [
            stage.job.name for stage in chain(spark, data_dir, out, **overrides).run()
        ]

    counts = rows(chain(spark, data_dir, out).summary())
    assert (2014, "predict_class_ranking", 5, 5) in counts and len(counts) == 7
    assert rerun() == []

    # Truncate an output file while leaving Spark's _SUCCESS marker in place.
    part_file = max(
        (out / course.LABELS).rglob("part-*"), key=lambda path: path.stat().st_size
    )
    part_file.write_bytes(part_file.read_bytes()[:5])
    with pytest.raises(RuntimeError, match="exam_scores is not finished"):
        chain(spark, data_dir, out).summary()
    assert rerun() == ["exam_scores", "training_set"]

    assert rerun(weight=2.0) == ["predict_class_ranking"]
    assert rows(chain(spark, data_dir, out, weight=2.0).summary()) == counts
