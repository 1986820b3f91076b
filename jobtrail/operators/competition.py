"""Whose jobs ran at a site while a slow task's jobs waited there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import MICROS_PER_HOUR, epoch_micros
from jobtrail.operators.timeline import exact_hours


def hourly_pieces(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows from start_ts to end_ts cut at full hours: ``hour`` and the microseconds ``s`` to ``e``.

    A busy site's rows are then spread over its hours instead of meeting in one task.
    """
    start, end = epoch_micros("start_ts"), epoch_micros("end_ts")
    spans = rows.where("end_ts > start_ts").select(*columns, start.alias("s"), end.alias("e"))
    hours = F.sequence(F.floor(F.col("s") / MICROS_PER_HOUR), F.floor((F.col("e") - 1) / MICROS_PER_HOUR))
    pieces = spans.withColumn("hour", F.explode(hours))
    begin = F.col("hour") * MICROS_PER_HOUR
    return pieces.withColumn("s", F.greatest("s", begin)).withColumn("e", F.least("e", begin + MICROS_PER_HOUR))


def merged(pieces: DataFrame, *keys: str) -> DataFrame:
    """Per keys and hour, the pieces with those that overlap or touch made one."""
    in_order = Window.partitionBy(*keys, "hour").orderBy("s", "e")
    before = F.max("e").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("_new", F.when(F.col("s") <= before, 0).otherwise(1))
    parts = starts.withColumn("_part", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(*keys, "hour", "_part").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("_part")


def queue_slot_holders(timeline: DataFrame, slow_tasks: DataFrame, waiting: str = "activated") -> DataFrame:
    """Per slow task and site where its jobs waited: the tasks whose jobs ran there meanwhile.

    ``slow_tasks`` has the columns rank and task_id.  Moments in which several of the task's jobs waited count
    once.  ``share`` is a holder's part of all hours run in the waiting time.  A site that stood idle
    gives one row without a holder.
    """
    present = timeline.where("site is not null")
    waits = present.where(F.col("status") == waiting).join(slow_tasks.select("task_id"), "task_id", "left_semi")
    waits = merged(hourly_pieces(waits, "task_id", "site"), "task_id", "site")
    running = hourly_pieces(present.where("status = 'running'"), F.col("task_id").alias("holder_task_id"), "site", "job_id")
    slots = running.select("holder_task_id", "site", "job_id", "hour", F.col("s").alias("_s"), F.col("e").alias("_e"))
    shared: Column = F.least("e", "_e") - F.greatest("s", "_s")
    held = waits.join(slots, ["site", "hour"]).where(shared > 0)
    per_job = held.groupBy("task_id", "site", "holder_task_id", "job_id").agg(F.sum(shared).alias("held"))
    holders = per_job.groupBy("task_id", "site", "holder_task_id").agg(F.count("*").alias("jobs"), F.sum("held").alias("held"))
    totals = waits.groupBy("task_id", "site").agg(F.sum(F.col("e") - F.col("s")).alias("waited"))
    all_held = F.sum("held").over(Window.partitionBy("task_id", "site"))
    return slow_tasks.select("rank", "task_id").join(totals, "task_id").join(holders, ["task_id", "site"], "left").select(
        "rank",
        "task_id",
        "site",
        exact_hours(F.col("waited")).alias("waiting_hours"),
        "holder_task_id",
        F.coalesce("jobs", F.lit(0).cast("long")).alias("jobs"),
        exact_hours(F.coalesce("held", F.lit(0))).alias("holder_hours"),
        (F.col("held") / all_held).alias("share"),
    )


def slot_holders_sql(timeline: str, slow_tasks: str, waiting: str = "activated") -> str:
    """Reference SQL (DuckDB dialect): time between any two neighbouring changes is waited or not as a whole."""
    return f"""
WITH timeline AS ({timeline}),
slow AS ({slow_tasks}),
rows AS (SELECT task_id, job_id, site, status, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e FROM timeline WHERE site IS NOT NULL AND end_ts > start_ts),
waits AS (SELECT r.* FROM rows r JOIN slow USING (task_id) WHERE status = '{waiting}'),
moments AS (SELECT task_id, site, s AS t FROM waits UNION SELECT task_id, site, e FROM waits),
gaps AS (SELECT task_id, site, t AS s, lead(t) OVER (PARTITION BY task_id, site ORDER BY t) AS e FROM moments),
waited AS (
    SELECT * FROM gaps g WHERE e IS NOT NULL
    AND EXISTS (SELECT 1 FROM waits w WHERE w.task_id = g.task_id AND w.site = g.site AND w.s <= g.s AND w.e >= g.e)
),
totals AS (SELECT task_id, site, sum(e - s) AS waited FROM waited GROUP BY ALL),
holders AS (
    SELECT w.task_id, w.site, r.task_id AS holder_task_id, count(DISTINCT r.job_id) AS jobs, sum(least(r.e, w.e) - greatest(r.s, w.s)) AS held
    FROM waited w JOIN rows r ON r.site = w.site AND r.status = 'running' AND r.s < w.e AND w.s < r.e GROUP BY ALL
)
SELECT rank, task_id, site, waited / 3600000000.0 AS waiting_hours, holder_task_id, coalesce(jobs, 0) AS jobs,
       coalesce(held, 0) / 3600000000.0 AS holder_hours, held / sum(held) OVER (PARTITION BY task_id, site) AS share
FROM slow JOIN totals USING (task_id) LEFT JOIN holders USING (task_id, site)
"""
