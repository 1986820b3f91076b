"""Stays in a status at one moment or hour: jobs that seem stuck, and how full a site was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import EPOCH_NTZ, MICROS_PER_HOUR, hour_index, micros_between
from jobtrail.operators.history import usable_log
from jobtrail.operators.timeline import exact_hours, job_window

MICROS_PER_MINUTE = 60_000_000


def share_of_shorter(stays: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each (status, micros) of ``wanted``, the share of ``stays`` in that status that are shorter.

    Equal stays are counted together, then ranked within each minute of length and added to the counts of
    shorter minutes, so that no task sorts all stays of a common status.
    """
    counts = stays.groupBy("status", "micros").agg(F.count("*").alias("n"))
    points = counts.union(wanted.select("status", "micros", F.lit(0).cast("long"))).groupBy("status", "micros").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    points = points.withColumn("minute", F.floor(F.col("micros") / MICROS_PER_MINUTE))
    minutes = points.groupBy("status", "minute").agg(F.sum("n").alias("n"))
    by_minute = Window.partitionBy("status").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(
        "status", "minute",
        F.coalesce(F.sum("n").over(by_minute), F.lit(0)).alias("_minutes"),
        F.sum("n").over(Window.partitionBy("status")).alias("_all"),
    )
    within = Window.partitionBy("status", "minute").orderBy("micros").rowsBetween(Window.unboundedPreceding, -1)
    placed = points.withColumn("_within", F.coalesce(F.sum("n").over(within), F.lit(0))).where("least = 0").join(minutes, ["status", "minute"])
    share = F.try_divide((F.col("_minutes") + F.col("_within")).cast("double"), F.col("_all").cast("double"))
    return placed.select("status", "micros", share.alias("longer_than"))


def stalled_jobs(status_log: DataFrame, jobs: DataFrame, moment: str) -> DataFrame:
    """Jobs in progress at ``moment`` and how unusually long each had been in its status.

    A job is in progress if its log goes on later or it is not in the archive.  ``longer_than`` is the share
    of all completed stays in the same status that were shorter, or null if there are none.
    """
    now = F.lit(moment).cast("timestamp_ntz")
    rows = usable_log(status_log).withColumn("_next", F.lead("status_ts").over(job_window()))
    stays = rows.where("_next is not null").select("status", micros_between("status_ts", "_next").alias("micros"))
    current = rows.where((F.col("status_ts") <= now) & (F.col("_next").isNull() | (F.col("_next") > now)))
    archive = jobs.select("job_id", "task_id", F.lit(True).alias("_ended"))
    current = current.join(archive, "job_id", "left").where("_next is not null or _ended is null")
    current = current.withColumn("micros", micros_between("status_ts", now))
    shares = share_of_shorter(stays, current.select("status", "micros"))
    return current.join(shares, ["status", "micros"]).select(
        "job_id", "task_id", "status", "site", "host", F.col("status_ts").alias("since"), exact_hours(F.col("micros")).alias("hours"), "longer_than"
    )


def site_running_load(durations: DataFrame) -> DataFrame:
    """Per site and clock hour: jobs that ran, their hours, and the most that ran at once.

    ``durations`` are rows with start_ts and end_ts.  Stays are cut at full hours.  Within an hour, starts and
    ends are gone through in order; at one moment, ends come first.
    """
    running = durations.where((F.col("status") == "running") & F.col("site").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    hours = F.sequence(hour_index("start_ts"), hour_index(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = running.select("site", "job_id", "start_ts", "end_ts", F.explode(hours).alias("hour"))
    pieces = pieces.withColumn("hour_start", F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit(EPOCH_NTZ).cast("timestamp_ntz")))
    start = F.greatest(micros_between("hour_start", "start_ts"), F.lit(0))
    end = F.least(micros_between("hour_start", "end_ts"), F.lit(MICROS_PER_HOUR))
    changes = F.array(*[F.struct(at.alias("at"), F.lit(by).alias("by")) for at, by in ((start, 1), (end, -1))])
    changes = pieces.select("site", "hour_start", "job_id", F.explode(changes).alias("c")).select("site", "hour_start", "job_id", "c.*")
    in_order = Window.partitionBy("site", "hour_start").orderBy("at", "by").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("_running", F.sum("by").over(in_order)).groupBy("site", "hour_start").agg(
        F.count_distinct("job_id").alias("jobs"),
        exact_hours(F.sum(-F.col("at") * F.col("by"))).alias("running_hours"),
        F.max("_running").alias("peak_jobs"),
    )


# Reference SQL (DuckDB dialect) over job_status_log and archived_jobs.


def stalled_jobs_sql(moment: str, order: str) -> str:
    return f"""
WITH rows AS (
    SELECT *, lead(status_ts) OVER (PARTITION BY job_id ORDER BY {order}) AS next_ts
    FROM job_status_log WHERE status_ts IS NOT NULL AND status IS NOT NULL
),
stays AS (SELECT status, next_ts - status_ts AS length FROM rows WHERE next_ts IS NOT NULL),
now AS (
    SELECT r.*, a.task_id, TIMESTAMP '{moment}' - status_ts AS length FROM rows r LEFT JOIN archived_jobs a USING (job_id)
    WHERE status_ts <= TIMESTAMP '{moment}' AND (next_ts > TIMESTAMP '{moment}' OR next_ts IS NULL AND a.job_id IS NULL)
)
SELECT job_id, task_id, status, site, host, status_ts AS since,
       CAST(epoch_us(TIMESTAMP '{moment}') - epoch_us(status_ts) AS DOUBLE) / 3600000000.0 AS hours,
       (SELECT avg(CASE WHEN s.length < now.length THEN 1.0 ELSE 0.0 END) FROM stays s WHERE s.status = now.status) AS longer_than
FROM now
"""


def running_load_sql(timeline: str) -> str:
    """The statement, given the timeline's; the peak is looked for at every start."""
    return f"""
WITH timeline AS ({timeline}),
running AS (SELECT * FROM timeline WHERE status = 'running' AND site IS NOT NULL AND end_ts > start_ts),
pieces AS (
    SELECT site, job_id, h AS hour_start, greatest(start_ts, h) AS s, least(end_ts, h + INTERVAL 1 HOUR) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM running)
),
peaks AS (
    SELECT site, hour_start, max(n) AS peak_jobs FROM (
        SELECT p.site, p.hour_start, p.s, count(DISTINCT q.job_id) AS n
        FROM pieces p JOIN pieces q ON p.site = q.site AND p.hour_start = q.hour_start AND q.s <= p.s AND p.s < q.e
        GROUP BY ALL
    ) GROUP BY ALL
)
SELECT site, hour_start, count(DISTINCT job_id) AS jobs, CAST(sum(epoch_us(e) - epoch_us(s)) AS DOUBLE) / 3600000000.0 AS running_hours,
       any_value(peak_jobs) AS peak_jobs
FROM pieces JOIN peaks USING (site, hour_start) GROUP BY site, hour_start
"""
