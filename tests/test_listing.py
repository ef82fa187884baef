"""Test that listing output partitioned by class uses a bounded number of tasks."""

from tests.building import write_file
from trailsift.sources.results import read_result_lines
from trailsift.storage import files


def test_partition_listing_uses_one_task_per_core(spark, tmp_path):
    names = sorted(f"class_id=班 %2F{number}" for number in range(100))
    for name in names:
        write_file(tmp_path / name / "part-0", "student\n")
    (tmp_path / "_empty").mkdir()
    assert files.list_names(spark, str(tmp_path)) == names
    assert files.list_names(spark, str(tmp_path / "_empty")) == []

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    lines = read_result_lines(spark, str(tmp_path), 2014)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert lines.count() == 100
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
