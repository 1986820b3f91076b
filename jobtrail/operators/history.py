"""Job selection and the join of the status log with the job archive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.columns import error_signature, scout_flag
from jobtrail.sources.schemas import ERROR_CODE_COLUMNS, ERROR_DIAG_COLUMNS

LOG_COLUMNS = ["job_id", "status_ts", "status", "site", "host"]


TaskIds = Iterable[int] | DataFrame | None


def restrict_to_tasks(df: DataFrame, task_ids: TaskIds) -> DataFrame:
    """Rows of ``df`` whose task_id is listed; all rows when ``task_ids`` is None.

    A Python list becomes an ``IN`` predicate that reaches the Parquet scan.  A
    DataFrame with a ``task_id`` column (for instance the result of a ranking) becomes
    a left semi join, so the list never has to pass through the driver; Spark
    broadcasts it when its measured size is small.
    """
    if task_ids is None:
        return df
    if isinstance(task_ids, DataFrame):
        listed = task_ids.select("task_id").distinct()
        return df.join(listed, "task_id", "left_semi").select(*df.columns)
    return df.where(F.col("task_id").isin(list(task_ids)))


def task_jobs(
    jobs: DataFrame,
    task_ids: TaskIds = None,
    final_status: str | None = None,
) -> DataFrame:
    """Jobs of the given tasks (all tasks when None), optionally with one exact outcome.

    Both predicates are on plain columns and reach the Parquet scan as pushed filters.
    """
    jobs = restrict_to_tasks(jobs, task_ids)
    if final_status is not None:
        jobs = jobs.where(F.col("final_status") == F.lit(final_status))
    return jobs


def flag_scouts(jobs: DataFrame) -> DataFrame:
    """job_id, special_handling and the SCOUT / NOT_SCOUT label."""
    return jobs.select("job_id", "special_handling", scout_flag().alias("is_scout"))


def job_error_signatures(jobs: DataFrame) -> DataFrame:
    """One row per job with its error-signature label such as EXE:65,PILOT:1150."""
    return jobs.select("job_id", "task_id", "final_status", error_signature().alias("error_signature"))


def error_signature_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per task, outcome and error signature (the empty signature included)."""
    return (
        job_error_signatures(jobs)
        .groupBy("task_id", "final_status", "error_signature")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


def usable_log(status_log: DataFrame) -> DataFrame:
    """Log rows that can be placed on a timeline: both time and status present."""
    return status_log.where(F.col("status_ts").isNotNull() & F.col("status").isNotNull())


def failed_job_history(
    status_log: DataFrame, jobs: DataFrame, task_ids: TaskIds = None
) -> DataFrame:
    """Every log row of the jobs whose final status is exactly 'failed', scouts included.

    The outcome filter is applied to the job archive before the join, so only failed
    jobs are shuffled and Spark can push a runtime filter into the log scan.
    """
    failed = task_jobs(jobs, task_ids, "failed").select("job_id", "task_id", "attempt", "final_status")
    return usable_log(status_log).select(*LOG_COLUMNS).join(failed, "job_id", "inner")


def job_history(
    status_log: DataFrame, jobs: DataFrame, task_ids: TaskIds = None
) -> DataFrame:
    """Every log row of archived jobs of any outcome, with the job's error columns.

    site and host come from the log row; the job's own site is not carried.
    """
    job_side = task_jobs(jobs, task_ids).select(
        "job_id",
        "task_id",
        "attempt",
        "final_status",
        *ERROR_CODE_COLUMNS,
        *ERROR_DIAG_COLUMNS,
        scout_flag().alias("is_scout"),
    )
    joined = usable_log(status_log).select(*LOG_COLUMNS).join(job_side, "job_id", "inner")
    return joined.select(
        "job_id",
        "task_id",
        "status_ts",
        F.to_date("status_ts").alias("status_date"),
        "status",
        "site",
        "host",
        "attempt",
        "final_status",
        *ERROR_CODE_COLUMNS,
        *ERROR_DIAG_COLUMNS,
        "is_scout",
    )


def job_labels(jobs: DataFrame, task_ids: TaskIds = None, final_status: str | None = None) -> DataFrame:
    """The job columns of a timeline.  Labels are computed here, once per job and not once per log row."""
    return task_jobs(jobs, task_ids, final_status).select(
        "job_id",
        "task_id",
        "attempt",
        "final_status",
        scout_flag().alias("is_scout"),
        error_signature().alias("error_signature"),
    )


def history_with_labels(
    status_log: DataFrame,
    jobs: DataFrame,
    task_ids: TaskIds = None,
    final_status: str | None = None,
) -> DataFrame:
    """Log rows joined to the job columns a timeline needs (scout flag, error signature)."""
    return usable_log(status_log).select(*LOG_COLUMNS).join(job_labels(jobs, task_ids, final_status), "job_id", "inner")
