"""Helpers for reading Spark job metrics and detecting leftover scratch tables."""

from tunelake.runtime import files
from tunelake.runtime.scratch import get_checkpoint_dir


def list_scratch_folders(spark):
    """Return the names of this application's scratch tables. Other applications may share the directory."""
    app_marker = f"-scratch-{spark.sparkContext.applicationId}-"
    return {
        name
        for name in files.list_names(spark, get_checkpoint_dir(spark))
        if app_marker in name
    }


def count_jobs(spark):
    """Return the number of Spark jobs the session has started."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def count_rows_read_since(spark, first_job_id):
    """Return the number of rows read from files by jobs from `first_job_id` onward."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, count_jobs(spark)),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _get_stages_since(spark, first_job_id):
    """Return the last attempt of each retained stage for jobs from `first_job_id` onward.

    In a long session, Spark evicts skipped stages from the status store first. They processed
    no rows, so they are safe to omit.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, range(first_job_id, count_jobs(spark)))
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_rows_shuffled_since(spark, first_job_id):
    """Return the number of shuffle records written by jobs from `first_job_id` onward."""
    return sum(
        stage.shuffleWriteRecords() for stage in _get_stages_since(spark, first_job_id)
    )


def max_rows_per_task_since(spark, first_job_id):
    """Return the highest per-stage average of shuffle records read per task, from `first_job_id` onward."""
    return max(
        stage.shuffleReadRecords() / max(1, stage.numTasks())
        for stage in _get_stages_since(spark, first_job_id)
    )
