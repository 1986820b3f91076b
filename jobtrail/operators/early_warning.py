"""Estimate while a job is still under way how likely it is to fail.

What a job has gone through lately says most about its end: one that was held and activated anew fails far more
often than one on its first way.  So the model counts, for each run of recent statuses, how many earlier
jobs that were at that point failed.  Long runs are specific but rare; their shares are drawn towards those of
shorter ones, the more so the fewer jobs they rest on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.history import restrict_to_tasks, usable_log
from jobtrail.operators.timeline import timeline_order
from jobtrail.session import cut_lineage

LENGTHS = [1, 2, 3, 5, 8]  # of the runs of statuses that are counted
WEIGHT = 10.0  # rows that the estimate from the next shorter run counts for
ENDED = ["finished", "failed", "closed", "cancelled"]
CUTOFF = "2026-04-20 00:00:00"


def recent(length: int) -> Column:
    """The last ``length`` statuses of the column ``recent``, or all if the job has had fewer."""
    return F.slice("recent", F.greatest(F.size("recent") - length, F.lit(0)) + 1, length)


def under_way(rows: DataFrame) -> DataFrame:
    """Rows with the job's statuses up to them as ``recent``, without those in which a job has ended."""
    before = Window.partitionBy("job_id").orderBy(*timeline_order()).rowsBetween(1 - LENGTHS[-1], 0)
    return rows.withColumn("recent", F.collect_list("status").over(before)).where(~F.lower("status").isin(ENDED))


def learned_shares(rows: DataFrame) -> DataFrame:
    """How many rows follow each run of recent statuses (``run``), and how many of them belong to failed jobs.

    ``rows`` has the columns recent and failed.  Equal long runs are counted before shorter ones are made of
    them.  The empty run stands for all rows.
    """
    longest = rows.groupBy("recent").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    runs = F.array_distinct(F.array(F.array().cast("array<string>"), *map(recent, LENGTHS)))
    return longest.select(F.explode(runs).alias("run"), "n", "n_failed").groupBy("run").agg(F.sum("n").alias("n"), F.sum("n_failed").alias("n_failed"))


def risks(runs: DataFrame, shares: DataFrame) -> DataFrame:
    """The estimate for each row of ``runs`` (column recent), from the shortest known run to the longest."""
    risk = F.lit(0.5)
    for length in [0, *LENGTHS]:
        known = shares.select(F.col("run").alias("_run"), "n", "n_failed")
        run = F.array().cast("array<string>") if length == 0 else recent(length)
        weight = 1.0 if length == 0 else WEIGHT
        failed, n = F.coalesce("n_failed", F.lit(0)), F.coalesce("n", F.lit(0))
        runs = runs.withColumn("_run", run).join(known, "_run", "left").withColumn("risk", (failed + weight * risk) / (n + weight)).drop("_run", "n", "n_failed")
        risk = F.col("risk")
    return runs


def failure_early_warning(status_log: DataFrame, jobs: DataFrame, cutoff: str = CUTOFF, task_ids=None) -> DataFrame:
    """The chance of failure after each status change of the jobs that began at ``cutoff`` or later.

    Learns from jobs archived before the cutoff and from their log rows before it.  An estimate depends on
    nothing that the job's log says later.  With nothing to learn from, every risk is one half.
    """
    moment = F.lit(cutoff).cast("timestamp_ntz")
    log = usable_log(status_log)
    past = jobs.where(F.col("state_change_time") < moment).select("job_id", F.col("final_status").eqNullSafe("failed").alias("failed"))
    shares = cut_lineage(learned_shares(under_way(log.where(F.col("status_ts") < moment).join(past, "job_id"))))
    first = F.min("status_ts").over(Window.partitionBy("job_id"))
    wanted = log.join(restrict_to_tasks(jobs, task_ids).select("job_id", "task_id"), "job_id")
    rows = under_way(wanted.withColumn("_first", first).where(F.col("_first") >= moment))
    # Far fewer different runs than rows occur, so each is looked up once.
    estimates = risks(rows.select("recent").distinct(), shares)
    return rows.join(estimates, "recent").select("job_id", "task_id", "status_ts", "status", "site", "host", "risk")
