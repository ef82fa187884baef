"""Test that only complete, quality-checked reports are published. All records are synthetic."""

from pathlib import Path

import pytest

from tests.building import DAY, read_lines, make_access_log_line, write_tables
from tests.comparing import rows
from trailsift.operators.covisits import ANCHOR
from trailsift.plans import publishing
from trailsift.storage import files

JOBS = ["frequent_customers", "covisit_confidence"]


def test_rejected_or_interrupted_run_preserves_previous_reports(
    spark, tmp_path, monkeypatch
):
    def write_input(name, order, image):
        log = [(DAY, make_access_log_line("c", f"/{file}")) for file in (ANCHOR, image)]
        return write_tables(
            tmp_path / name, order_records=[(DAY, order)] * 25, access_log=log
        )

    def read_published_reports():
        publisher = publishing.Publisher(spark, "", out)
        return [read_lines(Path(publisher.report_path(job))) for job in JOBS]

    def fail_publish(*args):
        raise OSError("the job is stopped here")

    out = str(tmp_path / "out")
    publishing.publish_reports(
        spark, write_input("good", "1|Al|x|1995-01-01", "a.jpg"), out, JOBS
    )
    with pytest.raises(
        publishing.DataQualityError, match="order_records has 25 rejected"
    ):
        publishing.publish_reports(
            spark, write_input("odd", "1,Al,x,1995-01-01", "b.jpg"), out, JOBS
        )
    assert read_published_reports() == [["1\tAl\t25"], ["b.jpg\t1.0"]]
    assert spark.read.parquet(f"{out}/quarantine/order_records").count() == 25

    monkeypatch.setattr(files, "publish_text", fail_publish)
    with pytest.raises(OSError):
        publishing.publish_reports(
            spark, write_input("next", "2|Bo|x|1995-01-01", "c.jpg"), out, JOBS
        )
    assert read_published_reports() == [["1\tAl\t25"], ["b.jpg\t1.0"]]


def test_quality_check_passes_at_rejection_threshold_and_for_empty_tables(
    spark, tmp_path
):
    orders = [(DAY, "1|Al|x|1995-01-01")] * 38 + [(DAY, None)] * 2
    data_dir = write_tables(tmp_path, order_records=orders, url_dictionary=[(1, "x")])
    assert rows(publishing.publish_checked_reports(spark, data_dir)) == [
        ("covisit_confidence", 0, 0, 0, True, 0),
        ("covisit_confidence", 5, 0, 0, True, 0),
        ("frequent_customers", 0, 40, 2, False, 1),
        ("frequent_customers", 5, 40, 2, True, 1),
        ("similar_users", 0, 1, 1, False, None),
        ("similar_users", 5, 1, 1, False, None),
        ("submission_rank_features", 0, 0, 0, True, 0),
        ("submission_rank_features", 5, 0, 0, True, 0),
    ]
