"""Find jobs whose records are incomplete or disagree, so that reports drop or misstate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.columns import error_signature
from jobtrail.operators.retries import retry_links


def log_facts(status_log: DataFrame) -> DataFrame:
    """Per job with log rows: how many there are, how many are unusable or repeated, and the last status.

    Rows are partitioned by job once; both groupings keep to that.  Equal rows are counted together first.
    """
    columns = ["job_id", "status_ts", "status", "host", "site"]
    rows = status_log.where("job_id is not null").select(*columns).repartition("job_id")
    usable = F.col("status_ts").isNotNull() & F.col("status").isNotNull()
    last = F.max(F.when(usable, F.struct("status_ts", "status", "host", "site")))
    return rows.groupBy(*columns).agg(F.count("*").alias("n")).groupBy("job_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(usable, 0).otherwise(F.col("n"))).alias("unusable"),
        F.sum(F.col("n") - 1).alias("repeated"),
        last["status"].alias("last_status"),
    )


def lost_retries(status_log: DataFrame, jobs: DataFrame, retries: DataFrame) -> DataFrame:
    """Jobs that retry one of which neither the archive nor the log knows anything."""
    links = retry_links(retries)
    for known in (jobs, status_log):
        links = links.join(known.select(F.col("job_id").alias("retried_job_id")), "retried_job_id", "left_anti")
    return links.select("job_id").distinct()


def job_record_audit(status_log: DataFrame, jobs: DataFrame, tasks: DataFrame, retries: DataFrame) -> DataFrame:
    """One row per job and problem: job_id, problem, task_id and, for problems of the log, the rows concerned.

    unusable_rows: log rows without a time or status.  repeated_rows: log rows equal to another.
    not_archived: a log, but no archive row.  no_history: an archive row, but no usable log row.
    other_end: the last status logged is not the final one.  no_error: failed without an error code.
    unknown_task: its task is not in the catalogue.  negative_run: ended before it started.
    lost_retry: retries a job that is recorded nowhere.
    """
    catalogue = tasks.select("task_id", F.lit(True).alias("_known")).distinct()
    archive = jobs.select(
        "job_id", "task_id", "final_status", F.lit(True).alias("_archived"),
        (error_signature() == "").alias("_no_error"), (F.col("end_time") < F.col("start_time")).alias("_negative"),
    ).join(catalogue, "task_id", "left")
    lost = lost_retries(status_log, jobs, retries).withColumn("_lost", F.lit(True))
    archived, logged = F.col("_archived").isNotNull(), F.col("last_status").isNotNull()
    problems = {
        "unusable_rows": (F.col("unusable") > 0, F.col("unusable")),
        "repeated_rows": (F.col("repeated") > 0, F.col("repeated")),
        "not_archived": (~archived & F.col("rows").isNotNull(), F.col("rows")),
        "no_history": (archived & ~logged, None),
        "other_end": (archived & logged & ~F.col("last_status").eqNullSafe(F.col("final_status")), None),
        "no_error": ((F.col("final_status") == "failed") & F.col("_no_error"), None),
        "unknown_task": (archived & F.col("_known").isNull(), None),
        "negative_run": (F.col("_negative"), None),
        "lost_retry": (F.col("_lost"), None),
    }
    found = [
        F.when(wrong, F.struct(F.lit(name).alias("problem"), (F.lit(None) if rows is None else rows).cast("long").alias("log_rows")))
        for name, (wrong, rows) in problems.items()
    ]
    everyone = archive.join(log_facts(status_log), "job_id", "full").join(lost, "job_id", "full")
    return everyone.select("job_id", "task_id", F.explode(F.array_compact(F.array(*found))).alias("p")).select(
        "job_id", "p.problem", "task_id", "p.log_rows"
    )


def job_record_audit_sql(signature: str, order: str) -> str:
    """Reference SQL (DuckDB dialect), given a statement for (job_id, error_signature) and the timeline's order."""
    return f"""
WITH usable AS (SELECT * FROM job_status_log WHERE status_ts IS NOT NULL AND status IS NOT NULL),
ends AS (
    SELECT job_id, status FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {order}) AS n,
                                       count(*) OVER (PARTITION BY job_id) AS size FROM usable) WHERE n = size
),
problems AS (
    SELECT job_id, 'unusable_rows' AS problem, count(*) AS log_rows FROM job_status_log
    WHERE status_ts IS NULL OR status IS NULL GROUP BY job_id
    UNION ALL
    SELECT job_id, 'repeated_rows', sum(n - 1) FROM (SELECT job_id, count(*) AS n FROM job_status_log
        GROUP BY job_id, status_ts, status, site, host) GROUP BY job_id HAVING sum(n) > count(*)
    UNION ALL
    SELECT job_id, 'not_archived', count(*) FROM job_status_log WHERE job_id NOT IN (SELECT job_id FROM archived_jobs) GROUP BY job_id
    UNION ALL SELECT job_id, 'no_history', NULL FROM archived_jobs WHERE job_id NOT IN (SELECT job_id FROM usable)
    UNION ALL SELECT job_id, 'other_end', NULL FROM archived_jobs JOIN ends USING (job_id) WHERE status IS DISTINCT FROM final_status
    UNION ALL SELECT job_id, 'no_error', NULL FROM archived_jobs
        WHERE final_status = 'failed' AND job_id IN (SELECT job_id FROM ({signature}) WHERE error_signature = '')
    UNION ALL SELECT job_id, 'unknown_task', NULL FROM archived_jobs a
        WHERE NOT EXISTS (SELECT 1 FROM production_tasks t WHERE t.task_id = a.task_id)
    UNION ALL SELECT job_id, 'negative_run', NULL FROM archived_jobs WHERE end_time < start_time
    UNION ALL SELECT DISTINCT job_id, 'lost_retry', NULL FROM job_retries WHERE retried_job_id < job_id
        AND retried_job_id NOT IN (SELECT job_id FROM archived_jobs) AND retried_job_id NOT IN (SELECT job_id FROM job_status_log)
)
SELECT job_id, problem, task_id, CAST(log_rows AS BIGINT) AS log_rows FROM problems LEFT JOIN archived_jobs USING (job_id)
"""
