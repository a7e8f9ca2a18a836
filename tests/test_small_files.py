"""Test that jobs pack many small input files into few tasks."""

import pytest

from gridloom.plans.ingest import ingest_files
from gridloom.session import setting
from gridloom.sources.deliveries import read_daily_files


@pytest.fixture
def folder(spark, tmp_path):
    """Create 300 single-row files, which Spark's default openCostInBytes packs two per task."""
    (tmp_path / "in").mkdir()
    for n in range(300):
        (tmp_path / f"in/{n}_{n}_0_merged.csv").write_text(
            "date,peak_demand_mw\n2024-01-01,5\n"
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8m"):
        yield str(tmp_path / "in")


def max_tasks_per_stage(spark, job_group, job):
    """Run the job and return the maximum task count across its stages."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        s
        for j in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(j).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def get_task_limit(spark):
    return 4 * spark.sparkContext.defaultParallelism + 20


def test_ingest_packs_small_files_into_few_tasks(spark, folder, out):
    files_df = read_daily_files(spark, folder)
    assert max_tasks_per_stage(
        spark, "ingest", lambda: ingest_files(files_df, out)
    ) < get_task_limit(spark)
