"""Chains of retried jobs: who took up whose work, and what a failure cost.

A retry names the job it retries, so jobs form trees whose roots retry nothing.  The trees are
climbed by doubling: each pass replaces a job's furthest known ancestor by that ancestor's own,
so a chain of a thousand retries takes ten passes.  Only jobs with links take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.columns import error_signature, hours_between, micros_between
from jobtrail.operators.timeline import exact_hours
from jobtrail.session import cut_lineage


def retry_links(retries: DataFrame) -> DataFrame:
    """(job_id, retried_job_id) of the rows that name an earlier job; others are no links."""
    return retries.where("retried_job_id < job_id").select("job_id", "retried_job_id")


def climb_chains(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each job on either side of a link: ``root``, ``step`` (links up to it) and ``finished``.

    ``finished`` says whether the job or any that retries it, directly or through others, finished.
    """
    nodes = links.select("job_id").union(links.select("retried_job_id")).distinct()
    outcomes = jobs.select("job_id", (F.col("final_status") == "finished").alias("finished"))
    state = cut_lineage(
        nodes.join(links, "job_id", "left").join(outcomes, "job_id", "left").select(
            "job_id",
            F.coalesce("retried_job_id", "job_id").alias("root"),
            F.when(F.col("retried_job_id").isNull(), 0).otherwise(1).cast("long").alias("step"),
            F.coalesce("finished", F.lit(False)).alias("finished"),
        )
    )
    reach = 1
    while not state.where(F.col("step") == reach).isEmpty():
        above = state.select(F.col("job_id").alias("root"), F.col("root").alias("_root"), F.col("step").alias("_step"))
        below = state.where((F.col("step") == reach) & F.col("finished")).select(F.col("root").alias("job_id")).distinct()
        state = cut_lineage(
            state.join(above, "root").join(below.withColumn("_below", F.lit(True)), "job_id", "left").select(
                "job_id",
                F.col("_root").alias("root"),
                (F.col("step") + F.col("_step")).alias("step"),
                (F.col("finished") | F.coalesce("_below", F.lit(False))).alias("finished"),
            )
        )
        reach *= 2
    return state


def attempt_chains(jobs: DataFrame, retries: DataFrame) -> DataFrame:
    """Every job with its work item: the job that the chain started with, and how it ended.

    ``step`` counts the retries up to the job, ``wait_hours`` is the time from the retried job's end to
    this one's start, ``retries`` counts the jobs that directly retry it.  Jobs that only a link names
    are listed too, without archive columns.
    """
    links = retry_links(retries)
    chains = climb_chains(links, jobs).select("job_id", F.col("root").alias("item_id"), F.col("step").cast("int").alias("step"), "finished")
    # A root's own flag covers everything that followed it, so it is the item's.
    sizes = chains.groupBy("item_id").agg(
        F.count("*").alias("item_jobs"), F.max(F.col("finished") & (F.col("step") == 0)).alias("item_finished")
    )
    followed = links.groupBy(F.col("retried_job_id").alias("job_id")).agg(F.count("*").alias("retries"))
    ends = links.join(jobs.select(F.col("job_id").alias("retried_job_id"), F.col("end_time").alias("_before")), "retried_job_id", "left")
    linked = chains.drop("finished").join(sizes, "item_id").join(followed, "job_id", "left").join(ends, "job_id", "left")
    archive = jobs.select("job_id", "task_id", "attempt", "final_status", "start_time")
    return archive.join(linked, "job_id", "full").select(
        F.coalesce("item_id", "job_id").alias("item_id"),
        F.coalesce("step", F.lit(0)).alias("step"),
        "job_id",
        "retried_job_id",
        "task_id",
        "attempt",
        "final_status",
        hours_between("_before", "start_time").alias("wait_hours"),
        F.coalesce("retries", F.lit(0).cast("long")).alias("retries"),
        F.coalesce("item_jobs", F.lit(1).cast("long")).alias("item_jobs"),
        F.coalesce("item_finished", F.col("final_status") == "finished").alias("item_finished"),
    )


def failure_cost_by_error(jobs: DataFrame, retries: DataFrame) -> DataFrame:
    """Per error signature of failed jobs: hours lost, and how many a later retry made good.

    A job without a start or an end, or that ends before it starts, lost no hours.
    """
    links = retry_links(retries)
    retried = links.select(F.col("retried_job_id").alias("job_id")).distinct().withColumn("_retried", F.lit(True))
    chains = climb_chains(links, jobs).select("job_id", F.col("finished").alias("_recovered"))
    lost = F.greatest(F.coalesce(micros_between("start_time", "end_time"), F.lit(0)), F.lit(0))
    failed = jobs.where(F.col("final_status") == "failed").select(
        "job_id", "task_id", error_signature().alias("error_signature"), lost.alias("_lost")
    )
    known = failed.join(retried, "job_id", "left").join(chains, "job_id", "left")
    recovered = F.coalesce("_recovered", F.lit(False))
    per_task = known.groupBy("error_signature", "task_id").agg(
        F.count("*").alias("_jobs"),
        F.sum("_lost").alias("_lost"),
        F.count("_retried").alias("_retried"),
        F.count(F.when(recovered, 1)).alias("_recovered"),
        F.sum(F.when(recovered, 0).otherwise(F.col("_lost"))).alias("_open"),
    )
    return per_task.groupBy("error_signature").agg(
        F.sum("_jobs").alias("failed_jobs"),
        F.count("task_id").alias("tasks"),
        exact_hours(F.sum("_lost")).alias("lost_hours"),
        F.sum("_retried").alias("retried_jobs"),
        F.sum("_recovered").alias("recovered_jobs"),
        exact_hours(F.sum("_open")).alias("unrecovered_hours"),
    )


# Reference SQL (DuckDB dialect) over archived_jobs and job_retries: every job with all its ancestors.

ANCESTORS_SQL = """
links AS (SELECT job_id, retried_job_id FROM job_retries WHERE retried_job_id < job_id),
everyone AS (
    SELECT job_id FROM archived_jobs UNION SELECT job_id FROM links UNION SELECT retried_job_id FROM links
),
up AS (
    SELECT job_id, job_id AS ancestor, 0 AS step FROM everyone
    UNION ALL
    SELECT u.job_id, l.retried_job_id, u.step + 1 FROM up u JOIN links l ON l.job_id = u.ancestor
)
"""

ATTEMPT_CHAINS_SQL = f"""
WITH RECURSIVE {ANCESTORS_SQL},
roots AS (SELECT job_id, arg_max(ancestor, step) AS item_id, max(step) AS step FROM up GROUP BY job_id),
items AS (
    SELECT item_id, count(*) AS item_jobs, coalesce(bool_or(final_status = 'finished'), false) AS item_finished
    FROM roots LEFT JOIN archived_jobs USING (job_id) GROUP BY item_id
)
SELECT r.item_id, CAST(r.step AS INTEGER) AS step, r.job_id, l.retried_job_id, a.task_id, a.attempt, a.final_status,
       CAST(epoch_us(a.start_time) - epoch_us(b.end_time) AS DOUBLE) / 3600000000.0 AS wait_hours,
       (SELECT count(*) FROM links f WHERE f.retried_job_id = r.job_id) AS retries, i.item_jobs, i.item_finished
FROM roots r JOIN items i USING (item_id)
LEFT JOIN links l ON l.job_id = r.job_id
LEFT JOIN archived_jobs a ON a.job_id = r.job_id
LEFT JOIN archived_jobs b ON b.job_id = l.retried_job_id
"""


def failure_cost_sql(signature: str) -> str:
    """The statement, given one that returns job_id and error_signature."""
    return f"""
WITH RECURSIVE {ANCESTORS_SQL},
signatures AS ({signature}),
recovered AS (
    SELECT DISTINCT ancestor AS job_id FROM up JOIN archived_jobs USING (job_id) WHERE final_status = 'finished' AND step > 0
),
failed AS (
    SELECT job_id, task_id, s.error_signature,
           CASE WHEN end_time > start_time THEN epoch_us(end_time) - epoch_us(start_time) ELSE 0 END AS lost,
           job_id IN (SELECT retried_job_id FROM links) AS retried, job_id IN (FROM recovered) AS good
    FROM archived_jobs JOIN signatures s USING (job_id) WHERE final_status = 'failed'
)
SELECT error_signature, count(*) AS failed_jobs, count(DISTINCT task_id) AS tasks, sum(lost) / 3600000000.0 AS lost_hours,
       count(*) FILTER (retried) AS retried_jobs, count(*) FILTER (good) AS recovered_jobs,
       coalesce(sum(lost) FILTER (NOT good), 0) / 3600000000.0 AS unrecovered_hours
FROM failed GROUP BY error_signature
"""
