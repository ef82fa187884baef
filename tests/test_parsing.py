"""Test the parsers on hand-picked and generated text. All malformed records are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import DAY, create_df
from tests.comparing import assert_same_rows, rows
from trailsift.functions.text import (
    WHITE_SPACE,
    escape_field,
    to_integer,
    unescape_field,
)
from trailsift.functions.times import course_time, log_time
from trailsift.sources import course, orders, results, weblog

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(*fragments: str):
    text = st.lists(st.sampled_from(fragments), max_size=9).map("".join)
    return st.lists(text, min_size=80, max_size=80)


def create_dated_lines_df(spark, lines):
    return create_df(
        spark, [(DAY, line) for line in lines], "file_date date, line string"
    )


def applied(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(rows(df.select("text", column_fn(F.col("text")).alias("value"))))


@batch_settings
@given(
    texts=text_batch_strategy(
        "0", "7", "21474", "83648", "+", "-", ".", " ", "\r", "\x00", "٣", "e"
    )
)
def test_to_integer_accepts_only_optional_sign_and_ascii_digits_in_range(spark, texts):
    def parse_int32(text):
        value = (
            int(text) if re.fullmatch(r"[+-]?[0-9]+", text.strip(WHITE_SPACE)) else None
        )
        return value if value is not None and -(2**31) <= value < 2**31 else None

    assert applied(spark, to_integer, texts) == {
        text: parse_int32(text) for text in texts
    }


@batch_settings
@given(texts=text_batch_strategy("\\", "t", "n", "r", "b", "\t", "\n", "\r", "é"))
def test_escaped_fields_contain_no_delimiters_and_round_trip(spark, texts):
    assert not re.search(
        "[\t\n\r]", "".join(applied(spark, escape_field, texts).values())
    )
    restored = applied(spark, lambda text: unescape_field(escape_field(text)), texts)
    assert restored == {text: text for text in texts}


@batch_settings
@given(
    lines=text_batch_strategy(
        " ", " ", '"GET', ' "POST ', "HTTP", " /", "/", ".jpg", "😀", "\t", "\n"
    )
)
def test_access_log_fields_match_reference_parser(spark, lines):
    def parse_fields(line):
        tokens = [token for token in line.strip(WHITE_SPACE).split(" ") if token]
        path = next(
            (token for token in reversed(tokens) if token.startswith("/")), None
        )
        basename = (path or "").rpartition("/")[2]
        is_image_hit = ".jpg" in basename and {'"GET', '"POST'} & set(tokens)
        raw_url = line.partition('"GET' if '"GET' in line else '"POST')[2].rpartition(
            "HTTP"
        )[0]
        if len(tokens) > 1:
            yield tokens[0], path, basename if is_image_hit else None, raw_url[
                1:-1
            ] or None

    requests = weblog.parse_access_log(create_dated_lines_df(spark, lines)).accepted
    assert_same_rows(
        rows(requests, "client", "path", "image", "url"),
        [row for line in lines for row in parse_fields(line)],
    )


def test_course_time_requires_valid_timestamp_in_strict_format(spark):
    valid = {
        "2014-03-07 15:43:19+00:00": datetime(2014, 3, 7, 15, 43, 19),
        "2012-02-29 00:10:00+05:45": datetime(2012, 2, 28, 18, 25),
        "1969-12-31 23:59:59-00:30": datetime(1970, 1, 1, 0, 29, 59),
    }
    invalid = [
        "2013-02-29 10:00:00+00:00",
        "2014-03-07 24:00:00+00:00",
        "2014-03-07 15:43:60+00:00",
        "2014-03-07 15:43:19+00:60",
        "2014-03-07 15:43:19Z",
        "2014-03-07T15:43:19+00:00",
        "2014-3-7 15:43:19+00:00",
        "2014-03-07 15:43:19+00:00\n",
        "0000-03-07 15:43:19+00:00",
        "",
    ]
    assert applied(spark, course_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_log_time_parses_only_first_bracketed_field(spark):
    valid = {"c [05/Apr/2015:00:30:00 +0200] [x]": datetime(2015, 4, 4, 22, 30)}
    invalid = [
        "c [x] [05/Apr/2015:00:30:00 +0200]",
        "c [31/Apr/2015:00:30:00 +0200]",
        "c [05/APR/2015:00:30:00 +0200]",
        "c [05/Foo/2015:00:30:00 +0200]",
        "c [5/Apr/2015:00:30:00 +0200]",
        "c [05/Apr/2015:00:30:00 +0200",
    ]
    assert applied(spark, log_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_each_order_line_is_accepted_or_rejected_with_a_reason(spark):
    reasons = {
        None: "lost",
        "2|Bob|x|1993-01-01|": "wrong_field_count",
        '2|"Bob|Co"|x|1993-01-01': "wrong_field_count",
        "key|name|order|date": "bad_customer_key",
        "2|Bob|x|1993": "bad_year",
    }
    parsed = orders.parse_order_records(
        create_dated_lines_df(spark, [" 01|Al |x|95-03-01\r", *reasons])
    )
    assert rows(parsed.accepted) == [(DAY, 1, "Al ", "95-03-01", 95)]
    assert dict(rows(parsed.rejected, "line", "reason")) == reasons


def test_invalid_grade_is_coerced_to_zero_in_log_but_rejected_in_archive(spark):
    time = "2014-03-07 15:43:19+00:00"
    lines = create_dated_lines_df(spark, [f"1\ts\ta\t{time}\t85.5"]).withColumn(
        "cohort", F.lit(2014)
    )
    accepted = course.parse_submission_log(lines).accepted
    assert rows(accepted, "grade", "grade_coerced") == [(0, True)]

    bodies = {
        "1": f"s\na\n{time}\nc\n85.5",
        "2": "s\na\nNone\nc\n85",
        "3": "s\na",
        "4": " \n",
    }
    files = create_df(spark, bodies.items(), "file_name string, body string")
    rejected = course.parse_submission_files(
        files.withColumn("cohort", F.lit(2014))
    ).rejected
    assert rows(rejected, "file_name", "reason") == [
        ("1", "bad_grade"),
        ("2", "bad_time"),
        ("3", "too_few_lines"),
        ("4", "empty"),
    ]


def create_cohort_lines_df(spark, *lines):
    return create_df(spark, [(2014, line) for line in lines], "cohort int, line string")


def test_vector_dimension_is_inferred_from_data(spark):
    lines = create_cohort_lines_df(spark, "s\tc\t0.1\t-2\t1.0E-4", "\t\\t\t.5\t6.\t7")
    vectors = results.parse_keyed_vectors(lines, ["student_id", "class_id"], ["only"])
    assert vectors.columns[3:] == ["feature_1", "feature_2", "feature_3"]
    assert rows(vectors) == [
        (2014, "", "\t", 0.5, 6.0, 7.0),
        (2014, "s", "c", 0.1, -2.0, 1e-4),
    ]


@pytest.mark.parametrize(
    "bad", ["s\tc\t1", "s\tc\t1\t2\t3", "s\tc\t1\tNaN", "s\tc\t1d\t2", "s"]
)
def test_malformed_vector_raises_error_with_offending_line(spark, bad):
    vectors = results.parse_keyed_vectors(
        create_cohort_lines_df(spark, "s\tc\t1\t2", bad), ["a", "b"]
    )
    with pytest.raises(
        Exception, match=f"expected 2 IDs and 2 numbers, but a line reads: {bad}"
    ):
        vectors.collect()


def test_label_and_summary_parsers_validate_field_count_and_types(spark):
    lines = ["0\ts\tc\t9.5", "1\ts\tc\t9\t", "x\t\t\t1"]
    labels = results.parse_exam_labels(create_cohort_lines_df(spark, *lines))
    assert rows(labels.accepted) == [(2014, "s", "c", 9.5, 0)]
    assert rows(labels.rejected, "reason") == [("bad_rank",), ("wrong_field_count",)]

    lines = [
        "s\ta\t.5\t80\t3\t0\tanything",
        "s\tb\t.5\t80\t3\t0",
        "s\tc\t.5\t80\t3\tx\t0",
    ]
    summaries = results.parse_grade_summaries(create_cohort_lines_df(spark, *lines))
    assert rows(summaries.accepted) == [(2014, "s", "a", 80)]
    assert rows(summaries.rejected, "reason") == [
        ("bad_number",),
        ("wrong_field_count",),
    ]
