"""Tests for streams and scheduled updates with late data, duplicates and failures (synthetic)."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.building import (
    DAY,
    NOON,
    make_access_log_line,
    make_submission_line,
    write_file,
    write_tables,
    write_text_files,
)
from tests.comparing import assert_same_rows, rows
from trailsift.operators.attempts import PROGRAMMING
from trailsift.operators.covisits import ANCHOR
from trailsift.plans import similarity, streams, updates
from trailsift.settings import MAX_BATCH_BYTES, MAX_PAIRING_ROWS
from trailsift.storage import files
from trailsift.storage.store import Store

FIXED_SOURCES = {
    "url_dictionary": [(page, f"{page} /p/{page}") for page in range(100)],
    "assignment_files": [("a", 2014, "code"), ("b", 2014, "code")],
    "exercise_files": [("code", 2014, f"title\n{PROGRAMMING}")],
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a day's lines and runs a job, reusing one data dir and store."""

    def write_and_run(job, source, day, lines, **options):
        partition_values = (
            (date(2014, 3, day), 2014)
            if source == "submission_log"
            else (date(2015, 3, day),)
        )
        sources = {
            source: [(*partition_values, line) for line in lines],
            **FIXED_SOURCES,
        }
        data_dir = write_text_files(tmp_path / "data", **sources)
        return job(spark, data_dir, str(tmp_path / "store"), **options)

    return write_and_run


def visits(**pages):
    return [
        make_access_log_line(client, f"/p/{page}")
        for client in pages
        for page in pages[client]
    ]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_stream_processes_records_exactly_once_after_mid_batch_failure(
    deliver, monkeypatch, committed
):
    def ingest(day, n_copies):
        lines = ["1|Al|x|1995-01-01"] * n_copies
        return deliver(
            streams.stream_frequent_customers, "order_records", day, lines, min_count=3
        )

    def failing_publish(*args, publish=files.publish_text):
        if committed:
            publish(*args)
        raise OSError("the job is stopped here")

    assert rows(ingest(1, 2)) == []
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped here"):
        patch.setattr(files, "publish_text", failing_publish)
        ingest(2, 3)
    assert rows(ingest(3, 4)) == [(1, "Al", 9)]


def test_running_stream_ingests_new_files_until_stopped(spark, deliver, tmp_path):
    store = Store(spark, str(tmp_path / "store"))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while store.last_batch_id() != batch_id:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    hit = make_access_log_line("a", "/a.jpg", 3599)
    with ThreadPoolExecutor() as pool:
        job = streams.stream_image_traffic
        future = pool.submit(deliver, job, "access_log", 20, [hit], every_seconds=1)
        try:
            wait_for_batch("stream-0")
            late_file = write_file(
                tmp_path / "late.txt", f"{hit}\n{make_access_log_line('b', '/a.jpg')}\n"
            )
            (tmp_path / "data" / "access_log" / "2015-03-23.txt").hardlink_to(late_file)
            wait_for_batch("stream-1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result()) == [(NOON, "a.jpg", 3, 2)]


def test_late_event_merges_two_stored_sessions(deliver):
    def ingest(day, *requests):
        lines = [make_access_log_line("c", url, seconds) for url, seconds in requests]
        return rows(deliver(streams.stream_client_sessions, "access_log", day, lines))

    assert len(ingest(20, ("/a.jpg", 0), ("/", 3600))) == 2
    assert ingest(23, (f"/{ANCHOR}", 1800)) == [
        ("c", NOON, NOON + timedelta(hours=1), 3, 2, True)
    ]


def test_session_spans_midnight_without_rewriting_older_partitions(deliver, tmp_path):
    def ingest(day, *seconds):
        lines = [make_access_log_line("c", "/", offset) for offset in seconds]
        sessions_df = deliver(streams.stream_client_sessions, "access_log", day, lines)
        return rows(sessions_df, "session_start", "n_requests")

    midnight = 60 * 3600
    first_day = (DAY - date(1970, 1, 1)).days
    late_start = NOON + timedelta(seconds=midnight - 1)
    assert ingest(22, 0, midnight - 1) == [(NOON, 1), (late_start, 1)]
    assert ingest(23, midnight + 1799) == [(NOON, 1), (late_start, 2)]
    assert len(list(tmp_path.glob(f"store/tables/sessions/*/part={first_day}"))) == 1


def test_late_first_attempt_removes_and_restores_summary(deliver):
    def ingest(day, time_of_day, grade):
        line = make_submission_line(day, "s", "a", f"2014-03-01 {time_of_day}", grade)
        summaries_df = deliver(
            streams.stream_attempt_summary, "submission_log", day, [line]
        )
        return rows(summaries_df, "first_grade", "attempts_to_finish")

    assert ingest(1, "12:00", 70) == [(70, 1)]
    assert ingest(2, "11:00", 0) == []
    assert ingest(3, "10:00", 20) == [(20, 3)]


def test_deduplicates_resent_submissions_and_quarantines_all_malformed_lines(
    spark, deliver, tmp_path
):
    first, regrade = (
        make_submission_line(1, "s", "a", "2014-03-01 10:00", grade)
        for grade in (70, 75)
    )
    deliver(
        streams.stream_land_submissions, "submission_log", 1, [first, first, "header"]
    )
    resent = [first.replace("\t70", "\t+70 \textra"), regrade, "header"]
    submissions_df = deliver(
        streams.stream_land_submissions, "submission_log", 20, resent
    )
    assert rows(submissions_df, "cohort", "grade") == [(2014, 70), (2014, 75)]
    quarantine_df = spark.read.parquet(str(tmp_path / "store" / "quarantine"))
    assert rows(quarantine_df, "line", "reason") == [("header", "too_few_fields")] * 2


def test_evicted_pair_can_reenter_top_k(deliver):
    def ingest(day, **pages):
        job = streams.stream_similar_users
        return rows(deliver(job, "access_log", day, visits(**pages), band_size=1, k=1))

    initial_pairs = ingest(
        1, a=range(11), b=range(12), c=range(50, 70), d=range(50, 71)
    )
    assert initial_pairs == [("c", "d", 20 / 21)]
    assert ingest(2, d=range(71, 99)) == [("a", "b", 11 / 12)]
    # A page set that lost its only user (d) reappears under a different user (e).
    assert ingest(3, e=range(50, 71)) == [("c", "e", 20 / 21)]


def test_pairs_are_retained_when_oversized_bucket_shrinks(deliver, configure):
    def ingest(day, **pages):
        job = streams.stream_similar_users
        return rows(deliver(job, "access_log", day, visits(**pages), band_size=10, k=1))

    configure({MAX_PAIRING_ROWS.key: 2})
    pages_by_user = {"a": range(60), "b": range(61), "c": range(62), "d": range(63)}
    assert ingest(1, **pages_by_user) == [("c", "d", 62 / 63)]
    assert ingest(2, c=range(63, 80), d=range(80, 100)) == [("a", "b", 60 / 61)]


def test_streaming_top_k_matches_batch(spark, sample_dir):
    streamed_df = streams.stream_similar_users(spark, sample_dir)
    assert_same_rows(
        rows(streamed_df), rows(similarity.similar_users(spark, sample_dir))
    )


def test_weekly_refresh_reports_changes_and_is_idempotent(deliver):
    def ingest(day, **pages):
        return rows(
            deliver(updates.refresh_similar_pairs, "access_log", day, visits(**pages))
        )

    assert ingest(1, a=range(11), b=range(12)) == [("a", "b", None, 11 / 12)]
    changes = [
        ("a", "b", 11 / 12, None),
        ("a", "c", None, 12 / 13),
        ("b", "c", None, 12 / 13),
    ]
    assert ingest(8, a=[11], c=range(13)) == ingest(8, a=[11], c=range(13)) == changes


def test_rank_refresh_reports_incremental_changes(deliver):
    def ingest(day, *attempts):
        lines = [
            make_submission_line(1, *key, f"2014-03-01 {time_of_day}", grade)
            for *key, time_of_day, grade in attempts
        ]
        changes_df = deliver(
            updates.refresh_rank_features, "submission_log", day, lines
        )
        return rows(
            changes_df, "student_id", "assignment_id", "change", "r_first_grade"
        )

    assert (
        ingest(
            1, ("s", "a", "10:00", 50), ("t", "a", "10:00", 60), ("s", "b", "10:00", 50)
        )
        == []
    )
    assert ingest(2, ("t", "a", "09:00", 100), ("s", "b", "11:00", 40)) == [
        ("s", "a", "update", 1.0),
        ("t", "a", "delete", None),
    ]


def test_url_dictionary_is_append_only(deliver):
    def ingest(day, *urls):
        lines = [make_access_log_line("c", url) for url in urls]
        dictionary_df = deliver(updates.extend_url_dictionary, "access_log", day, lines)
        source_entries = rows(dictionary_df.filter("NOT is_new"), "url_id", "url")
        assert source_entries == [(page, f"/p/{page}") for page in range(100)]
        return rows(dictionary_df.filter("is_new"), "url_id", "url")

    initial_entries = [(100, "/P/1"), (101, "/z z")]
    assert (
        ingest(1, "/z z", "/p/1", "/P/1", "/P/1")
        == ingest(2, "/z z")
        == initial_entries
    )
    assert ingest(3, "/a") == [*initial_entries, (102, "/a")]


def test_upsert_skips_processed_periods_applies_appends_and_rejects_modified_lines(
    deliver,
):
    def ingest(day, *grades):
        lines = [
            make_submission_line(1, "s", "a", f"2014-03-0{9 - day} 10:00", grade)
            for grade in grades
        ]
        best_grades_df = deliver(
            updates.upsert_best_grades, "submission_log", day, lines, period="day"
        )
        return [
            (grade, achieved_at.day, n)
            for *_, grade, achieved_at, n in rows(best_grades_df)
        ]

    assert ingest(1, 80, 50) == ingest(1, 80, 50) == [(80, 8, 2)]
    assert ingest(2, 80) == [(80, 7, 3)]
    assert ingest(1, 80, 50, 99, 80) == [(99, 8, 5)]
    with pytest.raises(ValueError, match="1 applied lines .* filed from 2014-03-02"):
        ingest(2, 81)


def test_backfills_and_mid_period_runs_count_each_line_once(spark, tmp_path):
    def upsert_counts(*days):
        lines = [(day, f"1|Al|x|{day}") for day in days]
        data_dir = write_tables(tmp_path / "data", order_records=lines)
        counts_df = updates.upsert_customer_year_counts(
            spark, data_dir, str(tmp_path / "store")
        )
        return rows(counts_df, "order_year", "n")

    may = date(1995, 5, 1)
    june = date(1995, 6, 1)
    backfill_date = date(1994, 1, 1)
    assert upsert_counts(may) == [(1995, 1)]
    assert (
        upsert_counts(backfill_date, may, may, june)
        == upsert_counts(june)
        == [(1994, 1), (1995, 3)]
    )


def test_rank_refresh_includes_new_file_for_processed_day(deliver, tmp_path):
    first, second = (
        make_submission_line(1, student, "a", "2014-03-01 10:00", 50)
        for student in "st"
    )
    deliver(updates.refresh_rank_features, "submission_log", 1, [first])
    write_file(tmp_path / "data/2014/submission_log/2014-03-01/more.log", second)
    changes_df = deliver(updates.refresh_rank_features, "submission_log", 1, [])
    assert rows(changes_df, "student_id", "change") == [("t", "insert")]


def test_merge_reflects_updated_and_deleted_archive_files(spark, tmp_path):
    def merge_sources(**grades):
        log = [
            (
                date(2014, 3, 1),
                2014,
                make_submission_line("x", "s", "a", "2014-03-01 10:00", 50),
            )
        ]
        body = "s\na\n2014-03-01 10:00:00+00:00\nc\n"
        archive = [(name, 2014, f"{body}{grade}") for name, grade in grades.items()]
        data_dir = write_tables(
            tmp_path / "data", submission_log=log, submission_files=archive
        )
        merged_df = updates.merge_submission_sources(
            spark, data_dir, str(tmp_path / "store")
        )
        return rows(merged_df, "submission_id", "grade", "source", "conflicting")

    assert merge_sources(x=50, y=1) == [
        ("x", 50, "file", False),
        ("y", 1, "file", False),
    ]
    assert merge_sources(x=99, y=2) == [
        ("x", 99, "file", True),
        ("y", 2, "file", False),
    ]
    assert merge_sources() == [("x", 50, "log", False)]


def test_new_source_dictionary_entries_are_merged_unless_they_conflict(spark, tmp_path):
    def extend_dictionary(url, *entries):
        source_entries = enumerate([f"{2**63 - 1} /last", "1 /a", *entries])
        log = [(DAY, make_access_log_line("c", url))]
        data_dir = write_tables(
            tmp_path / "data", access_log=log, url_dictionary=source_entries
        )
        dictionary_df = updates.extend_url_dictionary(
            spark, data_dir, str(tmp_path / "store")
        )
        return rows(dictionary_df.filter("url NOT IN ('/a', '/last')"))

    assert extend_dictionary("/new") == [("/new", 2, True)]
    assert extend_dictionary("/now", "3 /b") == [
        ("/b", 3, False),
        ("/new", 2, True),
        ("/now", 4, True),
    ]
    with pytest.raises(ValueError, match="'2 /c' clashes"):
        extend_dictionary("/now", "2 /c")


def test_backlog_is_split_into_multiple_micro_batches(spark, configure, tmp_path):
    configure({MAX_BATCH_BYTES.key: 1})
    log = [
        (DAY + timedelta(days), make_access_log_line("c", "/a.jpg", 86_400 * days))
        for days in range(2)
    ]
    data_dir = write_text_files(tmp_path / "data", access_log=log)
    store_dir = str(tmp_path / "store")
    assert streams.stream_image_traffic(spark, data_dir, store_dir).count() == 2
    assert Store(spark, store_dir).last_batch_id() == "stream-1"


def test_stream_rejects_single_file_source(spark, tmp_path):
    with pytest.raises(ValueError, match="a stream follows a folder"):
        streams.stream_frequent_customers(
            spark, write_tables(tmp_path), str(tmp_path / "store")
        )
