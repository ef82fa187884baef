"""Report tests on synthetic site and course data, with hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import DAY, make_access_log_line, make_submission_line, write_tables
from tests.comparing import assert_same_rows, rows
from tests.test_course_jobs import RECORDS, SUBMISSIONS
from trailsift.operators.covisits import ANCHOR
from trailsift.plans import (
    coursework,
    covisitation,
    customers,
    impact,
    ingest,
    similarity,
    streams,
)
from trailsift.settings import MAX_BLOCK_ITEMS, MAX_GROUP_ROWS, MAX_PAIRING_ROWS

NEXT_DAY = DAY + timedelta(1)

# (client, URL, seconds after noon). Inactivity gaps are 1,800 seconds for "a" and 1,801 for "b",
# and the session for "c" spans midnight.
BROWSING_REQUESTS = [
    *[
        ("a", "/", 0),
        ("a", "/x.jpg", 0),
        ("a", f"/{ANCHOR}", 1800),
        ("a", "/b.html?q", 3600),
    ]
    * 2,
    *[("b", "/", 0), ("b", "/2/x.jpg", 0), ("b", f"/{ANCHOR}", 1801), ("b", "/", 1801)],
    *[("c", "/x.jpg", 43_199), ("c", f"/{ANCHOR}", 43_200)],
]
# The twelve "r" users visit pages 0-10, "u" also visits 11, and "v" is one page below the minimum.
PAGES_BY_CLIENT = {
    **{f"r{n}": range(11) for n in range(9, 21)},
    "u": range(12),
    "v": range(10),
}

# In 2014, three students submit perfect first attempts 600 and then 660 seconds apart.
COPIED_SUBMISSION_TIMES = {"k1": "10:00", "k2": "10:10", "k3": "10:21"}

# Maps each job to (filter condition, selected columns, expected rows).
EXPECTED_REPORTS = {
    customers.frequent_customers_from_orders: ("true", "*", [(1, None, 3)]),
    customers.customer_name_conflicts: ("true", "*", [(1, 2, 26, "AL", True)]),
    ingest.input_quality_report: (
        "n_rejected > 0",
        "*",
        [("order_records", 29, 1, 2, 4)],
    ),
    ingest.course_reference_audit: (
        "true",
        "*",
        [(2014, "submission_assignment", "lost", 2)],
    ),
    ingest.unrostered_students: ("true", "student_id", [("k1",), ("k2",), ("k3",)]),
    covisitation.covisit_confidence_daily: ("true", "*", [(DAY, "x.jpg", 3, 2, 2 / 3)]),
    covisitation.covisit_confidence_by_session: ("true", "*", [("x.jpg", 3, 2, 2 / 3)]),
    covisitation.image_baskets: (
        "true",
        "*",
        [(c, [ANCHOR, "x.jpg"], 2, True) for c in "abc"],
    ),
    covisitation.next_page_transitions: (
        "true",
        "*",
        [
            ("/", "/b.html", 1, 1, 1 / 3),
            ("/", "", 2, 1, 2 / 3),
            ("/b.html", "", 1, 1, 1.0),
        ],
    ),
    streams.stream_covisit_confidence: ("true", "*", [("x.jpg", 3, 3, 1.0)]),
    streams.stream_active_users: ("client > 'r3'", "*", [("r9", NEXT_DAY), ("u", DAY)]),
    similarity.user_url_sets: ("client > 'r9'", "*", [("u", list(range(12)), 12)]),
    similarity.url_dictionary_coverage: (
        "url IN ('/', '/p/10', '/p/12')",
        "*",
        [("/", None, 4, 2), ("/p/10", 10, 13, 13), ("/p/12", 12, 0, 0)],
    ),
    similarity.identical_user_groups: ("client > 'r3'", "*", [("r9", "r10", 12, 11)]),
    similarity.recommend_urls: ("client > 'r3'", "*", [("r9", 1, 11, 1, 11 / 12)]),
    similarity.similar_urls: (
        "url_a >= 8",
        "*",
        [(8, 9, 14, 14, 1.0), (8, 10, 13, 14, 13 / 14), (9, 10, 13, 14, 13 / 14)],
    ),
    coursework.attempt_history: (
        "student_id = 's1' AND assignment_id = 'a1'",
        "attempt_no best_so_far gap_seconds is_finishing",
        [(1, 40, None, False), (2, 95, 600, True), (3, 100, 1200, False)],
    ),
    coursework.suspect_history_rates: (
        "student_id = 's2'",
        "*",
        [(2013, "s2", 2, 1, 0, 0.5)],
    ),
    coursework.copy_suspect_pairs: ("true", "*", [(2014, "k1", "k2", 3, 3, 3, 1.0)]),
    coursework.copy_suspect_rings: (
        "true",
        "student_id ring_id",
        [("k1", "k1"), ("k2", "k1")],
    ),
    coursework.homework_gradebook: (
        "student_id IN ('s1', 's5') AND assignment_id != 'a2'",
        "n_submissions best_grade status",
        [
            (3, 100, "ranked"),
            (1, 70, "unranked"),
            (2, 100, "suspect"),
            (0, None, "missing"),
        ],
    ),
    coursework.deadline_compliance: ("true", "*", [(2014, "p1", 1, 1, 1)]),
    coursework.assignment_difficulty: (
        "assignment_id IN ('a1', 'a4')",
        "n_students pass_rate mean_first_grade median_attempts",
        [(5, 0.8, 58.0, 2.0), (2, 0.5, 50.0, 1.5)],
    ),
    coursework.exam_score_breakdown: (
        "true",
        "student_id exam_id n_graded programming_points choice_points other_points",
        [("s1", "x1", 2, 8.0, 1.0, 0.0), ("s2", "x1", 2, 10.0, 0.0, 0.0)],
    ),
    coursework.student_profiles_as_of: (
        "student_id = 's2'",
        "as_of r_start",
        [(date(2013, month, 1), 1 / 3) for month in (4, 5, 6)],
    ),
    coursework.ranking_accuracy: ("true", "*", [(2013, "c1", 2, -1.0, 1, -1.0)]),
    coursework.feature_label_report: (
        "feature = 'r_finish'",
        "n mean stddev correlation",
        [(2, 7 / 18, 5 / 18, -1.0)],
    ),
    streams.stream_exam_leaderboard: (
        "true",
        "position exam_score",
        [(1, 10.0), (2, 9.0)],
    ),
    impact.grading_rule_impact: (
        "student_id != 's3'",
        "student_id isnull(old_predicted) old_exam_rank new_exam_score new_exam_rank",
        [
            ("s1", False, 1, 21.0, 0),
            ("s2", False, 0, 20.0, 1),
            ("s5", True, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    order_dates = [datetime(1995, 12, 31)] * 5 + [datetime(1996, 1, 1), None]
    orders = {"o_custkey": [1, 1, 1, 2, 2, 2, 2], "o_orderdate": order_dates}
    pq.write_table(pa.table(orders), input_dir / "orders.parquet")
    customer_names = {"c_custkey": [1, 2], "c_name": [None, "Bo"]}
    pq.write_table(pa.table(customer_names), input_dir / "customer.parquet")

    order_lines = [
        *["1|Al|x|1995-01-01", "1|AL|x|1995-01-01"] * 13,
        "1|Bo|x|1996-01-01",
        "cut",
        None,
    ]
    log_rows = [(DAY, make_access_log_line(*hit)) for hit in BROWSING_REQUESTS]
    for client, pages in PAGES_BY_CLIENT.items():
        log_rows += [
            (DAY if page else NEXT_DAY, make_access_log_line(client, f"/p/{page}"))
            for page in pages
        ]

    attempts = [(2013, *entry.split()) for entry in SUBMISSIONS.split(",")]
    attempts += [
        (2014, student, f"p{n}", time, 100)
        for student, time in COPIED_SUBMISSION_TIMES.items()
        for n in (1, 2, 3)
    ]
    attempts += [(2014, "k1", "lost", "09:00", 1)] * 2
    assignment_with_deadlines = (
        "code\n\n2014-03-07 10:10:00+00:00\n2014-03-07 10:00:00+00:00"
    )
    files = {
        source: [(name, 2013, contents[name]) for name in contents]
        for source, contents in RECORDS.items()
    }
    files["assignment_files"] += [
        ("p1", 2014, assignment_with_deadlines),
        ("p2", 2014, "code"),
        ("p3", 2014, "code"),
    ]
    files["exercise_files"] += [("code", 2014, RECORDS["exercise_files"]["code"])]
    return write_tables(
        input_dir,
        order_records=[(DAY, line) for line in order_lines],
        access_log=log_rows,
        url_dictionary=[(page, f"{page} /p/{page}") for page in range(13)],
        submission_log=[
            (
                date(year, 3, 7),
                year,
                make_submission_line(
                    n, student, assignment, f"{year}-03-07 {time}", grade
                ),
            )
            for n, (year, student, assignment, time, grade) in enumerate(attempts)
        ],
        **files,
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future of filtered rows per selected job, with low limits to force skew handling."""
    session = spark.newSession()
    for limit, value in (
        (MAX_GROUP_ROWS, 14),
        (MAX_PAIRING_ROWS, 6),
        (MAX_BLOCK_ITEMS, 5),
    ):
        session.conf.set(limit.key, value)

    def run_job(job):
        condition, columns, _ = EXPECTED_REPORTS[job]
        return rows(
            job(session, data_dir).filter(condition).selectExpr(*columns.split())
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    jobs = (item.callspec.params["job"] for item in selected_tests)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_REPORTS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED_REPORTS[job][2])
