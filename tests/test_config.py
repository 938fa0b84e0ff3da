"""Session settings."""

from __future__ import annotations

import os


def test_many_result_folders_are_listed_by_few_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_race")
    spark.range(300).selectExpr("id AS race_id", "id AS n").coalesce(4).write.partitionBy("race_id").parquet(path)
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        assert spark.read.parquet(path).count() == 300
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(stage.numTasks for stage in stages if stage) <= 256
