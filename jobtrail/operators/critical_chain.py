"""Why a task ended only when it did: the retries that led to its last job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import hours_between, micros_between
from jobtrail.operators.history import restrict_to_tasks, usable_log
from jobtrail.operators.retries import ANCESTORS_SQL, retry_links
from jobtrail.operators.timeline import exact_hours, job_window
from jobtrail.session import cut_lineage


def with_ancestors(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``starts`` (with a job_id) and, for each row, one more per job that its retries lead back to.

    ``back`` counts the links between.  Every pass doubles the distance covered, so a chain of a
    thousand retries takes ten.
    """
    found = cut_lineage(starts.withColumn("back", F.lit(0).cast("long")))
    jumps = links.select("job_id", F.col("retried_job_id").alias("_to"))
    reach = 1
    while True:
        further = cut_lineage(
            found.join(jumps, "job_id").withColumn("job_id", F.col("_to")).withColumn("back", F.col("back") + reach).select(*found.columns)
        )
        if further.isEmpty():
            return found
        found = found.unionByName(further)
        second = jumps.select(F.col("job_id").alias("_to"), F.col("_to").alias("_second"))
        jumps = cut_lineage(jumps.join(second, "_to").select("job_id", F.col("_second").alias("_to")))
        reach *= 2


def job_spans(status_log: DataFrame) -> DataFrame:
    """Per job: its first and last logged change, and the status that took most of its time."""
    rows = usable_log(status_log).withColumn("_next", F.coalesce(F.lead("status_ts").over(job_window()), "status_ts"))
    statuses = rows.groupBy("job_id", "status").agg(
        F.min("status_ts").alias("first"), F.max("status_ts").alias("last"), F.sum(micros_between("status_ts", "_next")).alias("micros")
    )
    main = F.min(F.struct((-F.col("micros")).alias("less"), "status"))
    return statuses.groupBy("job_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), main.alias("main"))


def task_critical_chain(status_log: DataFrame, jobs: DataFrame, retries: DataFrame, task_ids=None) -> DataFrame:
    """Per task, its last job and the jobs that this one retried, earliest first, and where each lost its time.

    The last job is the one with the latest end (of several, the largest id).  Jobs without a usable log are
    passed over.  ``wait_hours`` is the time since the previous step's last change, and ``lead_hours`` how long
    before the last job all others of the task had ended.
    """
    ended = restrict_to_tasks(jobs, task_ids).where("end_time is not null and task_id is not null").select("task_id", "job_id", "end_time")
    last = ended.groupBy("task_id").agg(F.max(F.struct("end_time", "job_id")).alias("last")).select("task_id", "last.*")
    chain = with_ancestors(last.withColumnRenamed("end_time", "task_end"), retry_links(retries))
    others = ended.join(chain.select("task_id", "job_id"), ["task_id", "job_id"], "left_anti")
    others = others.groupBy("task_id").agg(F.max("end_time").alias("others_end"))
    spans = job_spans(status_log.join(chain.select("job_id").distinct(), "job_id", "left_semi"))
    steps = (
        chain.join(jobs.select("job_id", "site", "final_status"), "job_id")
        .join(spans, "job_id")
        .join(others, "task_id", "left")
    )
    in_order = Window.partitionBy("task_id").orderBy(F.desc("back"))
    return steps.select(
        "task_id",
        F.row_number().over(in_order).alias("step"),
        "job_id",
        "site",
        "final_status",
        hours_between("first", "last").alias("hours"),
        hours_between(F.lag("last").over(in_order), "first").alias("wait_hours"),
        F.col("main.status").alias("main_status"),
        exact_hours(-F.col("main.less")).alias("main_hours"),
        hours_between("others_end", "task_end").alias("lead_hours"),
    )


def critical_chain_sql(timeline: str) -> str:
    """Reference SQL (DuckDB dialect), given the timeline's statement."""
    return f"""
WITH RECURSIVE {ANCESTORS_SQL},
timeline AS ({timeline}),
lasts AS (
    SELECT task_id, job_id AS last_job, end_time AS task_end FROM archived_jobs WHERE end_time IS NOT NULL AND task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY end_time DESC, job_id DESC) = 1
),
chain AS (SELECT l.*, u.ancestor AS job_id, u.step AS back FROM lasts l JOIN up u ON u.job_id = l.last_job),
others AS (
    SELECT task_id, max(end_time) AS others_end FROM archived_jobs a
    WHERE NOT EXISTS (SELECT 1 FROM chain c WHERE c.task_id = a.task_id AND c.job_id = a.job_id) GROUP BY task_id
),
statuses AS (SELECT job_id, status, sum(epoch_us(end_ts) - epoch_us(start_ts)) AS micros FROM timeline GROUP BY ALL),
mains AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY micros DESC, status) = 1),
spans AS (SELECT job_id, epoch_us(min(status_ts)) AS first, epoch_us(max(status_ts)) AS last FROM timeline GROUP BY job_id)
SELECT c.task_id, CAST(row_number() OVER w AS INTEGER) AS step, c.job_id, a.site, a.final_status,
       (s.last - s.first) / 3600000000.0 AS hours, (s.first - lag(s.last) OVER w) / 3600000000.0 AS wait_hours,
       m.status AS main_status, m.micros / 3600000000.0 AS main_hours,
       (epoch_us(c.task_end) - epoch_us(o.others_end)) / 3600000000.0 AS lead_hours
FROM chain c JOIN archived_jobs a USING (job_id) JOIN spans s USING (job_id) JOIN mains m USING (job_id)
LEFT JOIN others o ON o.task_id = c.task_id
WINDOW w AS (PARTITION BY c.task_id ORDER BY c.back DESC)
"""
