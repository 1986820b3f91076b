"""What goes wrong, and where: common error messages and unbroken runs of failures at a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import error_signature
from jobtrail.sources.schemas import ERROR_FAMILIES


def error_message_groups(jobs: DataFrame) -> DataFrame:
    """Error messages of all families grouped by wording: their first line with each number as ``#``.

    Counts are taken per task and site first, so a message that most jobs share is combined
    where it is read.
    """
    failed = F.col("final_status") == "failed"
    messages = F.explode(F.array(*[F.struct(F.lit(f.upper()).alias("family"), F.col(f"{f}_error_diag").alias("text")) for f in ERROR_FAMILIES]))
    said = jobs.select("job_id", "task_id", "site", "state_change_time", failed.alias("failed"), messages.alias("m")).where("m.text <> ''")
    wording = F.regexp_replace(F.substring_index("m.text", "\n", 1), "[0-9]+", "#")
    per_place = said.groupBy(F.col("m.family").alias("family"), wording.alias("pattern"), "task_id", "site").agg(
        F.count("*").alias("jobs"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_jobs"),
        F.min("state_change_time").alias("first_seen"),
        F.max("state_change_time").alias("last_seen"),
        F.min("job_id").alias("example_job_id"),
    )
    return per_place.groupBy("family", "pattern").agg(
        F.sum("jobs").alias("jobs"),
        F.sum("failed_jobs").alias("failed_jobs"),
        F.count_distinct("task_id").alias("tasks"),
        F.count_distinct("site").alias("sites"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_job_id").alias("example_job_id"),
    )


def site_failure_streaks(jobs: DataFrame) -> DataFrame:
    """Unbroken runs of failed jobs at each site, in order of their last status change.

    A run is known by the number of the site's jobs that finished before it; the next job to finish has
    the same number and ends it.  That number is counted within each day and added to that of the days
    before, so no task sorts more than a site's day.
    """
    ended = jobs.where(F.col("final_status").isin("finished", "failed") & F.col("site").isNotNull() & F.col("state_change_time").isNotNull())
    finished = F.col("final_status") == "finished"
    ended = ended.select(
        "site", F.to_date("state_change_time").alias("day"), "state_change_time", "job_id", "task_id",
        error_signature().alias("error"), finished.alias("finished"),
    )
    by_day = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ended.groupBy("site", "day").agg(F.count(F.when(F.col("finished"), 1)).alias("_n"))
    days = days.select("site", "day", F.coalesce(F.sum("_n").over(by_day), F.lit(0)).alias("_days_before"))
    in_day = Window.partitionBy("site", "day").orderBy("state_change_time", "job_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.count(F.when(F.col("finished"), 1)).over(in_day)
    runs = ended.withColumn("_before", before).join(days, ["site", "day"]).withColumn("run", F.col("_before") + F.col("_days_before"))

    bad = ~F.col("finished")
    per_error = runs.groupBy("site", "run", "task_id", "error").agg(
        F.count(F.when(bad, 1)).alias("n"),
        F.min(F.when(bad, F.struct("state_change_time", "job_id"))).alias("first"),
        F.max(F.when(bad, F.col("state_change_time"))).alias("last"),
        F.min(F.when(~bad, F.col("state_change_time"))).alias("success"),
    )
    of_error = F.sum("n").over(Window.partitionBy("site", "run", "error"))
    return (
        per_error.withColumn("of_error", of_error)
        .groupBy("site", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last_failure_at"),
            F.min("success").alias("next_success_at"),
            F.sum("n").alias("failed_jobs"),
            F.count_distinct(F.when(F.col("n") > 0, F.col("task_id"))).alias("tasks"),
            F.min(F.when(F.col("n") > 0, F.struct((-F.col("of_error")).alias("rank"), "error"))).alias("main"),
        )
        .where("failed_jobs > 0")
        .select(
            "site", F.col("first.job_id").alias("first_job_id"), F.col("first.state_change_time").alias("started_at"),
            "last_failure_at", "next_success_at", "failed_jobs", "tasks", F.col("main.error").alias("main_error"),
        )
    )


# Reference SQL (DuckDB dialect) over archived_jobs.

ERROR_MESSAGE_GROUPS_SQL = f"""
WITH said AS ({" UNION ALL ".join(f"SELECT '{f.upper()}' AS family, {f}_error_diag AS text, * FROM archived_jobs" for f in ERROR_FAMILIES)})
SELECT family, regexp_replace(split_part(text, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, count(*) AS jobs,
       count(*) FILTER (final_status = 'failed') AS failed_jobs, count(DISTINCT task_id) AS tasks, count(DISTINCT site) AS sites,
       min(state_change_time) AS first_seen, max(state_change_time) AS last_seen, min(job_id) AS example_job_id
FROM said WHERE text <> '' GROUP BY ALL
"""


def failure_streaks_sql(signature: str) -> str:
    """The statement, given one that returns job_id and error_signature."""
    return f"""
WITH signatures AS ({signature}),
ended AS (
    SELECT a.*, s.error_signature, lead(state_change_time) OVER w AS next_time,
           row_number() OVER w - row_number() OVER (PARTITION BY site, final_status ORDER BY state_change_time, job_id) AS run
    FROM archived_jobs a JOIN signatures s USING (job_id)
    WHERE final_status IN ('finished', 'failed') AND site IS NOT NULL AND state_change_time IS NOT NULL
    WINDOW w AS (PARTITION BY site ORDER BY state_change_time, job_id)
),
failed AS (SELECT * FROM ended WHERE final_status = 'failed'),
errors AS (
    SELECT site, run, error_signature, row_number() OVER (PARTITION BY site, run ORDER BY count(*) DESC, error_signature) AS place
    FROM failed GROUP BY site, run, error_signature
)
SELECT site, arg_min(job_id, (state_change_time, job_id)) AS first_job_id, min(state_change_time) AS started_at,
       max(state_change_time) AS last_failure_at, arg_max(struct_pack(t := next_time), (state_change_time, job_id)).t AS next_success_at,
       count(*) AS failed_jobs, count(DISTINCT task_id) AS tasks, any_value(e.error_signature) AS main_error
FROM failed JOIN errors e USING (site, run) WHERE place = 1 GROUP BY site, run
"""
