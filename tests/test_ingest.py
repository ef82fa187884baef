"""Test text file ingestion, quarantining and reloading. All malformed records are synthetic."""

from datetime import date

import pytest

from tests.building import (
    read_lines,
    read_tables,
    make_access_log_line,
    write_file,
    write_text_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows, expected, rows
from trailsift.plans import ingest
from trailsift.plans.inputs import read_dictionary
from trailsift.plans.sql import statement
from trailsift.sources.folder import PARSERS, DataFolder


@pytest.fixture(scope="module")
def text_dir(sample_dir, tmp_path_factory):
    return write_text_files(
        tmp_path_factory.mktemp("text files"), **read_tables(sample_dir)
    )


@pytest.mark.parametrize("source", PARSERS)
def test_text_files_and_tables_yield_same_records(spark, sample_dir, text_dir, source):
    text_df = (
        DataFolder(spark, text_dir).raw(source, include_empty=True).drop("line_no")
    )
    table_df = DataFolder(spark, sample_dir).raw(source).drop("line_no").dropna()
    assert_same_rows(rows(text_df), rows(table_df))


def test_dictionary_keeps_last_entry_per_url_across_file_splits(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"{1000 - i} /page{i % 3}" for i in range(300)]
    dictionary = read_dictionary(
        spark, write_file(tmp_path / "urls.txt", "\n".join(lines))
    )
    assert rows(dictionary) == [
        ("/page0", 703, 100),
        ("/page1", 702, 100),
        ("/page2", 701, 100),
    ]


def test_reloading_day_overwrites_only_its_data_and_quarantine_partitions(
    spark, tmp_path
):
    day1 = date(2015, 3, 1)
    day2 = date(2015, 3, 2)
    out = str(tmp_path / "out")

    def ingest_log(dir_name, *lines, **options):
        data_dir = write_text_files(tmp_path / dir_name, access_log=lines)
        return rows(ingest.ingest_access_log(spark, data_dir, out, **options), "client")

    log = [
        (day1, make_access_log_line("a", "/")),
        (day1, "cut"),
        (day2, make_access_log_line("b", "/")),
        (day2, "off"),
    ]
    assert ingest_log("sent", *log) == ingest_log("sent", *log) == [("a",), ("b",)]
    corrected_log = [
        (day1, make_access_log_line("x", "/")),
        (day2, make_access_log_line("c", "/")),
    ]
    assert ingest_log("fixed", *corrected_log, day=str(day2)) == [("a",), ("c",)]
    quarantine = spark.read.parquet(f"{out}/quarantine/access_log")
    assert rows(quarantine, "file_date", "line", "reason") == [
        (day1, "cut", "too_few_tokens")
    ]


def test_reloading_cohort_overwrites_only_its_partition(spark, tmp_path):
    out = str(tmp_path / "out")
    initial = [
        ("h", 2013, "1"),
        ("h", 2014, "2"),
        ("no bytes", 2013, ""),
        ("blank", 2014, "\n"),
    ]
    ingest.ingest_homework(
        spark, write_text_files(tmp_path / "sent", homework_files=initial), out
    )
    corrected = [("h", 2013, "8"), ("h", 2014, "9")]
    corrected_dir = write_text_files(tmp_path / "fixed", homework_files=corrected)

    assert rows(ingest.ingest_homework(spark, corrected_dir, out, 2014)) == [
        (2014, "h", ["9"], 1)
    ]
    stored = spark.read.parquet(f"{out}/homework")
    assert rows(stored, "cohort", "assignment_ids") == [(2013, ["1"]), (2014, ["9"])]
    quarantine = spark.read.parquet(f"{out}/quarantine/homework_files")
    assert rows(quarantine, "file_name", "body", "reason") == [
        ("no bytes", "", "empty")
    ]


def test_ingest_preserves_cohorts_missing_from_input(spark, tmp_path):
    out = str(tmp_path / "out")
    initial = [
        ("h", 2013, "1"),
        ("h", 2014, "2"),
        ("blank", 2013, " "),
        ("blank", 2014, " "),
    ]
    ingest.ingest_homework(
        spark, write_text_files(tmp_path / "sent", homework_files=initial), out
    )
    update_dir = write_text_files(tmp_path / "later", homework_files=[("h", 2014, "9")])

    assert rows(ingest.ingest_homework(spark, update_dir, out)) == [
        (2014, "h", ["9"], 1)
    ]
    stored = spark.read.parquet(f"{out}/homework")
    assert rows(stored, "cohort", "assignment_ids") == [(2013, ["1"]), (2014, ["9"])]
    assert rows(spark.read.parquet(f"{out}/quarantine/homework_files"), "cohort") == [
        (2013,)
    ]


def test_submission_archive_is_compacted(spark, sample_dir, text_dir, tmp_path):
    compacted = ingest.ingest_submission_files(spark, text_dir, str(tmp_path))
    assert (
        assert_matches_sql(compacted, statement("archived_submissions"), sample_dir) > 0
    )
    assert len(list((tmp_path / "archived_submissions").rglob("part-*"))) == 2


def test_assignments_without_an_exercise_are_reported(spark, sample_dir, tmp_path):
    ingest.typed_assignments(spark, sample_dir, str(tmp_path), 2013)
    assert "orphan\tuntyped" in read_lines(tmp_path / "assignments_without_exercise")


def test_rejection_reason_counts_sum_to_source_totals(spark, sample_dir):
    reasons = ingest.rejection_reasons(spark, sample_dir)
    assert_same_rows(
        rows(reasons.groupBy("source").sum("n_rejected", "share")),
        [
            (row["source"], row["n_rejected"], row["n_rejected"] / row["n_rows"])
            for row in expected(sample_dir, "input_quality")
            if row["n_rejected"]
        ],
    )
