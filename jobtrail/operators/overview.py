"""Per-task outcome overview from the job archive alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.columns import scout_flag

OUTCOMES = ["finished", "failed", "closed", "cancelled"]


def task_failure_overview(jobs: DataFrame) -> DataFrame:
    """Per task: all jobs, jobs per exact outcome, scouts, failed scouts and the failed share.

    failed_share is failed / (finished + failed), NULL when both are 0.  One grouped
    aggregation of conditional counts, combined partially on every partition, so a
    task owning a large share of all jobs does not gather its rows in one place.
    """
    status = F.col("final_status")
    scout = scout_flag() == F.lit("SCOUT")
    counts = jobs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.count(F.when(status == F.lit(o), 1)).alias(o) for o in OUTCOMES],
        F.count(F.when(scout, 1)).alias("scouts"),
        F.count(F.when(scout & (status == F.lit("failed")), 1)).alias("failed_scouts"),
    )
    share = F.try_divide(
        F.col("failed").cast("double"), (F.col("finished") + F.col("failed")).cast("double")
    )
    return counts.withColumn("failed_share", share)


def job_retry_outcomes(jobs: DataFrame) -> DataFrame:
    """Per task and attempt number: jobs, jobs per exact outcome and the failed share.

    Shows whether retried jobs of a task fare better than first attempts.  A two-phase
    aggregation on (task, attempt), so a task with most of the jobs is combined on
    every partition first.
    """
    status = F.col("final_status")
    counts = jobs.groupBy("task_id", "attempt").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.count(F.when(status == F.lit(o), 1)).alias(o) for o in OUTCOMES],
    )
    share = F.try_divide(
        F.col("failed").cast("double"), (F.col("finished") + F.col("failed")).cast("double")
    )
    return counts.withColumn("failed_share", share)


# Reference SQL (DuckDB dialect) over archived_jobs.

TASK_FAILURE_OVERVIEW_SQL = """
WITH c AS (
    SELECT task_id, count(*) AS jobs,
           count(*) FILTER (WHERE final_status = 'finished') AS finished,
           count(*) FILTER (WHERE final_status = 'failed') AS failed,
           count(*) FILTER (WHERE final_status = 'closed') AS closed,
           count(*) FILTER (WHERE final_status = 'cancelled') AS cancelled,
           count(*) FILTER (WHERE instr(lower(special_handling), 'sj') > 0) AS scouts,
           count(*) FILTER (WHERE instr(lower(special_handling), 'sj') > 0
                              AND final_status = 'failed') AS failed_scouts
    FROM archived_jobs GROUP BY task_id
)
SELECT *, CASE WHEN finished + failed = 0 THEN NULL
               ELSE CAST(failed AS DOUBLE) / CAST(finished + failed AS DOUBLE) END AS failed_share
FROM c
"""

JOB_RETRY_OUTCOMES_SQL = """
WITH c AS (
    SELECT task_id, attempt, count(*) AS jobs,
           count(*) FILTER (WHERE final_status = 'finished') AS finished,
           count(*) FILTER (WHERE final_status = 'failed') AS failed,
           count(*) FILTER (WHERE final_status = 'closed') AS closed,
           count(*) FILTER (WHERE final_status = 'cancelled') AS cancelled
    FROM archived_jobs GROUP BY task_id, attempt
)
SELECT *, CASE WHEN finished + failed = 0 THEN NULL
               ELSE CAST(failed AS DOUBLE) / CAST(finished + failed AS DOUBLE) END AS failed_share
FROM c
"""
