"""Job timelines: time in each status, the path of distinct statuses and each row's level.

A job's rows are ordered by (status_ts, status, host, site), ascending with NULLs first.
Every per-job quantity comes from windows partitioned by ``job_id`` (or by ``job_id``
and status, which the same partitioning satisfies), so the whole timeline costs a
single shuffle on ``job_id`` (usually the one the join already made) and sorts inside
partitions.  Aggregates that follow group on keys that include
``job_id`` first, which reuses that partitioning, and only then on task-level keys,
where Spark's partial aggregation absorbs hot tasks and sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import MICROS_PER_HOUR, hours_between, micros_between, path_label
from jobtrail.operators.history import LOG_COLUMNS, history_with_labels, job_history, job_labels, usable_log
from jobtrail.session import shuffle_partitions

ORDER_KEYS = ["status_ts", "status", "host", "site"]
ROWS_PER_PARTITION = 250_000  # log rows that one task sorts, on average

TIMELINE_COLUMNS = [
    "job_id",
    "task_id",
    "status_ts",
    "status_date",
    "status",
    "site",
    "host",
    "attempt",
    "final_status",
    "is_scout",
    "error_signature",
    "start_ts",
    "end_ts",
    "duration_hours",
    "status_level",
    "sequence",
]

# Columns of the command-line report rows (failed jobs only).
REPORT_COLUMNS = [
    "job_id",
    "task_id",
    "status_ts",
    "status",
    "site",
    "host",
    "attempt",
    "final_status",
    "start_ts",
    "end_ts",
    "duration_hours",
    "status_level",
    "sequence",
]


def timeline_order(descending: bool = False) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in ORDER_KEYS]
    return [F.col(c).asc_nulls_first() for c in ORDER_KEYS]


def job_window() -> Window:
    return Window.partitionBy("job_id").orderBy(*timeline_order())


def _whole_job(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_timeline(history: DataFrame) -> DataFrame:
    """Add start_ts, end_ts, duration_hours, path, status_level and sequence.

    * A status lasts until the job's next row; the last row ends at its own start,
      so its duration is 0.  Repeated statuses stay separate rows.
    * The path is the job's distinct statuses in order of first appearance, collected
      from each status's first row, so it never holds more than the distinct statuses.
    * The level is the 0-based position of the row's status in the path.
    * ``_rn`` (1-based place in the job) and ``_cnt`` (rows of the job) stay attached
      so later steps can pick a job's last or second-to-last row without sorting again.

    All window layers share the partitioning by job, so Spark plans one exchange; the
    first-row flag needs one extra sort inside each partition.
    """
    w = job_window()
    whole = _whole_job(w)
    # A status's first row in its job, from a window on (job_id, status): the rows are
    # already hash-partitioned by job, so this needs a sort but no shuffle.  Collecting
    # only first rows keeps each row's copy of the path as short as the path itself,
    # even for a job that logs hundreds of rows.
    first_of_status = Window.partitionBy("job_id", "status").orderBy(*timeline_order())
    staged = (
        history.withColumn("_first", F.row_number().over(first_of_status) == 1)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("end_ts", F.coalesce(F.lead("status_ts").over(w), F.col("status_ts")))
        .withColumn("_cnt", F.count(F.lit(1)).over(whole))
        .withColumn("path", F.collect_list(F.when(F.col("_first"), F.col("status"))).over(whole))
        .drop("_first")
    )
    return (
        staged.withColumn("start_ts", F.col("status_ts"))
        .withColumn("duration_hours", hours_between("start_ts", "end_ts"))
        .withColumn("status_level", (F.array_position("path", F.col("status")) - 1).cast("int"))
        .withColumn("sequence", path_label("path"))
    )


def job_timeline_full(
    status_log: DataFrame,
    jobs: DataFrame,
    task_ids=None,
    final_status: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Timeline rows with the helper columns ``path`` and ``_rn`` still attached.

    The archive holds each job once, so a job's rows can be sorted before or after the join.  If all jobs are
    wanted, the log's own columns are sorted first: these rows are short, and the join needs no sort of its own.
    The log is counted for this, unless its ``partitions`` are given, so that a longer one gives more partitions and
    not larger sorts.
    A selection of jobs is joined first, which leaves fewer rows to sort.
    """
    if task_ids is None and final_status is None:
        return timeline_of_partitioned_log(partitioned_by_job(status_log, partitions), jobs)
    rows = with_timeline(history_with_labels(status_log, jobs, task_ids, final_status))
    return rows.withColumn("status_date", F.to_date("status_ts"))


def log_partitions(status_log: DataFrame) -> int:
    """How many partitions the rows of a log are sorted in: those of the session, or more for a longer log."""
    return max(shuffle_partitions(status_log.sparkSession), math.ceil(status_log.count() / ROWS_PER_PARTITION))


def partitioned_by_job(status_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """The usable log rows of all jobs, with a job's rows in one partition and more partitions for a longer log."""
    parts = partitions or log_partitions(status_log)
    log = usable_log(status_log).where(F.col("job_id").isNotNull()).select(*LOG_COLUMNS)
    return log.repartition(parts, "job_id")


def timeline_of_partitioned_log(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """The timeline of all jobs from the rows of ``partitioned_by_job``, which are not shuffled again."""
    rows = with_timeline(log).join(job_labels(jobs), "job_id", "inner")
    return rows.withColumn("status_date", F.to_date("status_ts"))


def job_timeline(
    status_log: DataFrame,
    jobs: DataFrame,
    task_ids=None,
    final_status: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Every log row of every archived job with time in status, path, level and labels.

    ``final_status`` restricts the jobs before the join (for the failure reports).
    """
    return job_timeline_full(status_log, jobs, task_ids, final_status, partitions).select(*TIMELINE_COLUMNS)


def failed_timeline(
    status_log: DataFrame, jobs: DataFrame, task_ids=None, keep_positions: bool = False
) -> DataFrame:
    """Timeline rows of the jobs whose final status is exactly 'failed', scouts included.

    With ``keep_positions`` the rows keep ``_rn`` and ``_cnt`` for the pre-failure steps.
    """
    full = job_timeline_full(status_log, jobs, task_ids, "failed")
    extra = ["_rn", "_cnt"] if keep_positions else []
    return full.select(*REPORT_COLUMNS, *extra)


def status_durations(
    status_log: DataFrame, jobs: DataFrame, task_ids=None
) -> DataFrame:
    """Time each job spent in each logged status, until its next status change."""
    w = job_window()
    rows = job_history(status_log, jobs, task_ids).select(
        "job_id", "task_id", "status_ts", "status", "site", "host"
    )
    return (
        rows.withColumn("start_ts", F.col("status_ts"))
        .withColumn("end_ts", F.coalesce(F.lead("status_ts").over(w), F.col("status_ts")))
        .withColumn("duration_hours", hours_between("start_ts", "end_ts"))
    )


def status_paths(
    status_log: DataFrame, jobs: DataFrame, task_ids=None
) -> DataFrame:
    """One row per job: its path of distinct statuses, the path length and its label."""
    full = job_timeline_full(status_log, jobs, task_ids)
    return full.where(F.col("_rn") == 1).select(
        "job_id",
        "task_id",
        "path",
        F.size("path").cast("int").alias("path_length"),
        "sequence",
    )


def status_levels(
    status_log: DataFrame, jobs: DataFrame, task_ids=None
) -> DataFrame:
    """Each log row with the position of its status in the job's path."""
    return job_timeline(status_log, jobs, task_ids).select(
        "job_id", "status_ts", "status", "site", "host", "status_level"
    )


PRE_FAILED_COLUMNS = [
    "job_id",
    "task_id",
    "status_ts",
    "pre_failed",
    "site",
    "host",
    "attempt",
    "final_status",
    "start_ts",
    "end_ts",
    "duration_hours",
    "status_level",
    "sequence",
]


def _as_pre_failed(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("status", "pre_failed").select(*PRE_FAILED_COLUMNS)


def _pre_failure_by_sort(timeline: DataFrame, position: int, drop_failed: bool) -> DataFrame:
    # For timelines that no longer carry their row numbers.  Exactly repeated rows tie
    # on the order keys; the one placed later in the job has the later end, so end_ts
    # breaks the tie the way the timeline order does.
    w_rev = Window.partitionBy("job_id").orderBy(
        *timeline_order(descending=True), F.col("end_ts").desc_nulls_last()
    )
    rows = timeline.where(F.col("status") != F.lit("failed")) if drop_failed else timeline
    return rows.withColumn("_pos", F.row_number().over(w_rev)).where(F.col("_pos") == position)


def last_status_before_failure(timeline: DataFrame) -> DataFrame:
    """``rows_before_failure`` with the report's columns, the status being named ``pre_failed``."""
    return _as_pre_failed(rows_before_failure(timeline))


def rows_before_failure(timeline: DataFrame) -> DataFrame:
    """For each job of ``timeline``, its last row whose status is not exactly 'failed'.

    ``timeline`` holds the rows of failed jobs with durations computed over all rows;
    the 'failed' rows are dropped afterwards.  A job with nothing left gives no row.
    When the rows still carry their place in the job (``_rn``), the last remaining row
    is found with a whole-job maximum over the existing partitioning and order, so no
    further shuffle or sort is planned.
    """
    if "_rn" in timeline.columns:
        whole = _whole_job(job_window())
        keep = F.when(F.col("status") != F.lit("failed"), F.col("_rn"))
        picked = timeline.withColumn("_last_kept", F.max(keep).over(whole)).where(
            F.col("_rn") == F.col("_last_kept")
        )
    else:
        picked = _pre_failure_by_sort(timeline, 1, drop_failed=True)
    return picked.select(*timeline.columns)


def penultimate_status(timeline: DataFrame) -> DataFrame:
    """For each job, its second-to-last row whatever its status (none for one-row jobs)."""
    if "_rn" in timeline.columns:
        picked = timeline.where(F.col("_rn") == F.col("_cnt") - 1)
    else:
        picked = _pre_failure_by_sort(timeline, 2, drop_failed=False)
    return _as_pre_failed(picked)


def exact_hours(micros: Column) -> Column:
    """Summed whole microseconds as hours, converted once.

    Totals are summed as integers, so they do not depend on the order in which
    partitions are combined, and lose no precision however many rows they add up.
    """
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def _micros_in_status() -> Column:
    return micros_between("start_ts", "end_ts")


def pre_failure_status_counts(pre_failed: DataFrame) -> DataFrame:
    """Per task and pre-failure status: failed jobs, total and longest time in it."""
    return pre_failed.groupBy("task_id", "pre_failed").agg(
        F.count(F.lit(1)).alias("failed_jobs"),
        exact_hours(F.sum(_micros_in_status())).alias("total_hours"),
        F.max("duration_hours").alias("max_hours"),
    )


def job_lifetimes(timeline: DataFrame) -> DataFrame:
    """Per job: first and last change, row count, path length and lifetime in hours."""
    per_job = timeline.groupBy("job_id", "task_id", "final_status").agg(
        F.min("status_ts").alias("first_ts"),
        F.max("status_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("log_rows"),
        F.max("status_level").alias("_top_level"),
    )
    return per_job.select(
        "job_id",
        "task_id",
        "final_status",
        "first_ts",
        "last_ts",
        "log_rows",
        # The path holds every distinct status once, so its length is one more
        # than the largest level.
        (F.col("_top_level") + 1).cast("int").alias("path_length"),
        hours_between("first_ts", "last_ts").alias("lifetime_hours"),
    )


def rows_and_jobs_per_group(rows: DataFrame, keys: list[str], with_hours: bool) -> DataFrame:
    """Rows, distinct jobs and (``with_hours``) total and longest time in status per ``keys``.

    Rows are first summed per job (the data is already partitioned by job), then per
    key, so the distinct-job count needs no separate distinct aggregation.  Time is
    summed in whole microseconds and turned into hours at the end.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if with_hours:
        aggs += [F.sum(_micros_in_status()).alias("_micros"), F.max("duration_hours").alias("_max")]
    per_job = rows.groupBy("job_id", *keys).agg(*aggs)
    out = [F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("jobs")]
    if with_hours:
        out += [exact_hours(F.sum("_micros")).alias("total_hours"), F.max("_max").alias("max_hours")]
    return per_job.groupBy(*keys).agg(*out)


def time_in_status_by_task(timeline: DataFrame) -> DataFrame:
    """Hours each task's jobs spent per status, with row and job counts."""
    g = rows_and_jobs_per_group(timeline, ["task_id", "status"], True)
    return g.select(
        "task_id",
        "status",
        "rows",
        "jobs",
        "total_hours",
        (F.col("total_hours") / F.col("rows")).alias("mean_hours"),
        "max_hours",
    )


def site_status_hours(timeline: DataFrame) -> DataFrame:
    """Per log site, status and outcome: rows, jobs and hours spent (NULL site is a group)."""
    g = rows_and_jobs_per_group(timeline, ["site", "status", "final_status"], True)
    return g.select("site", "status", "final_status", "rows", "jobs", "total_hours", "max_hours")


def status_transition_counts(timeline: DataFrame) -> DataFrame:
    """Per task, how often jobs moved from one status to the next (NULL after the last)."""
    with_next = timeline.withColumn("next_status", F.lead("status").over(job_window()))
    g = rows_and_jobs_per_group(with_next, ["task_id", "status", "next_status"], False)
    return g.select("task_id", "status", "next_status", F.col("rows").alias("transitions"), "jobs")


def sequence_groups(timeline: DataFrame) -> DataFrame:
    """Catalogue of distinct status paths per task with a stable id and job/row counts."""
    g = rows_and_jobs_per_group(timeline, ["task_id", "sequence"], False)
    return g.select(
        "task_id",
        "sequence",
        F.md5(F.encode("sequence", "UTF-8")).alias("sequence_id"),
        "jobs",
        "rows",
    )


def site_queue_wait_daily(history: DataFrame, jobs: DataFrame, running: str = "running") -> DataFrame:
    """Per job site and day a job first appeared: how long jobs waited before running.

    A job's wait is the time from its first logged change to its first row whose
    status is exactly ``running``; jobs that never ran count in ``jobs`` only.  The day
    is the calendar date of the first change, the site the job's own site (NULL is a
    group).  Waits are found per job first, so the site-day aggregation works on one
    row per job and combines partially even for the busiest site.
    """
    per_job = history.groupBy("job_id").agg(
        F.min("status_ts").alias("_first"),
        F.min(F.when(F.col("status") == F.lit(running), F.col("status_ts"))).alias("_running"),
    )
    placed = per_job.join(jobs.select("job_id", "site"), "job_id", "inner")
    wait = micros_between("_first", "_running")
    counts = (
        placed.select("site", F.to_date("_first").alias("status_date"), wait.alias("_wait"))
        .groupBy("site", "status_date")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count("_wait").alias("jobs_running"),
            F.sum("_wait").alias("_total"),
            F.max("_wait").alias("_max"),
        )
    )
    return counts.select(
        "site",
        "status_date",
        "jobs",
        "jobs_running",
        exact_hours(F.col("_total")).alias("total_wait_hours"),
        (exact_hours(F.col("_total")) / F.col("jobs_running")).alias("mean_wait_hours"),
        exact_hours(F.col("_max")).alias("max_wait_hours"),
    )


def status_coverage_by_task(timeline: DataFrame) -> DataFrame:
    """Per task and status: hours during which at least one of its jobs was in it.

    covered_hours is the length of the union of the task's [start_ts, end_ts) rows with
    that status; span_hours runs from the task's first to its last logged change, and
    coverage_share = covered_hours / span_hours (NULL for a zero span).  Where the
    per-status sums of time_in_status_by_task add up overlapping jobs, this shows for
    how much of the task's wall-clock time a status held it up.

    Intervals are cut at midnight, so the union is merged per task, status and day: a
    sort by start with a running maximum of earlier ends.  A task holding a large share
    of all rows is spread over its days instead of one window partition.  Lengths are
    summed in whole microseconds.
    """
    rows = timeline.where(F.col("end_ts") > F.col("start_ts")).select(
        "task_id", "status", "start_ts", "end_ts"
    )
    first_day = F.to_date("start_ts")
    last_day = F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = rows.withColumn("_day", F.explode(F.sequence(first_day, last_day))).select(
        "task_id",
        "status",
        "_day",
        F.greatest(F.col("start_ts"), F.col("_day").cast("timestamp_ntz")).alias("_s"),
        F.least(F.col("end_ts"), F.date_add("_day", 1).cast("timestamp_ntz")).alias("_e"),
    )
    by_start = Window.partitionBy("task_id", "status", "_day").orderBy("_s", "_e")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = pieces.withColumn("_reach", F.max("_e").over(earlier)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("_s") > F.col("_reach")), 1).otherwise(0)
    )
    segments = flagged.withColumn("_seg", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = segments.groupBy("task_id", "status", "_day", "_seg").agg(
        micros_between(F.min("_s"), F.max("_e")).alias("_len")
    )
    covered = merged.groupBy("task_id", "status").agg(F.sum("_len").alias("_covered"))
    span = timeline.groupBy("task_id").agg(micros_between(F.min("status_ts"), F.max("status_ts")).alias("_span"))
    statuses = timeline.select("task_id", "status").distinct()
    out = statuses.join(covered, ["task_id", "status"], "left").join(span, "task_id", "inner")
    covered_hours = exact_hours(F.coalesce(F.col("_covered"), F.lit(0)))
    span_hours = exact_hours(F.col("_span"))
    return out.select(
        "task_id",
        "status",
        covered_hours.alias("covered_hours"),
        span_hours.alias("span_hours"),
        F.try_divide(F.coalesce(F.col("_covered"), F.lit(0)).cast("double"), F.col("_span").cast("double")).alias(
            "coverage_share"
        ),
    )


def host_failure_hotspots(failed_rows: DataFrame) -> DataFrame:
    """Per modification host and day: failed jobs whose first 'failed' row it logged.

    ``failed_rows`` are timeline rows of failed jobs that still carry their place in
    the job (``_rn``).  Each job's first row with status exactly 'failed' is picked by
    a per-job ``min_by`` (a two-phase aggregate), then jobs are counted per host and
    calendar day of that row; a NULL host is a group of its own.
    """
    first = (
        failed_rows.where(F.col("status") == F.lit("failed"))
        .groupBy("job_id")
        .agg(F.min_by(F.struct("host", "status_ts"), "_rn").alias("_f"))
    )
    return first.groupBy(F.col("_f.host").alias("host"), F.to_date("_f.status_ts").alias("status_date")).agg(
        F.count(F.lit(1)).alias("failed_jobs")
    )


def _slowest_order() -> list[Column]:
    return [
        F.col("duration_hours").desc_nulls_last(),
        F.col("job_id").asc(),
        *timeline_order(),
    ]


def best_of_parts(rows: DataFrame, limit: int, parts: int) -> DataFrame:
    """The ``limit`` longest rows of every part of a task, its jobs being dealt over ``parts`` parts."""
    w = Window.partitionBy("task_id", "_part").orderBy(*_slowest_order())
    dealt = rows.withColumn("_part", F.pmod(F.hash("job_id"), F.lit(parts)))
    return dealt.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= limit).select(*rows.columns)


def slowest_statuses(report_rows: DataFrame, limit: int = 400) -> DataFrame:
    """Per task, the ``limit`` longest status rows, ranked from 1.

    ``row_number() <= limit`` is planned as a group limit that runs before and after
    the shuffle, so a task with many rows ships at most ``limit`` rows per partition.  Spark
    plans none for large limits; then the rows are ranked by parts of each task's jobs first,
    and only the best of every part meet.
    """
    session = report_rows.sparkSession
    if limit > int(session.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        report_rows = best_of_parts(report_rows, limit, int(session.conf.get("spark.sql.shuffle.partitions")))
    w = Window.partitionBy("task_id").orderBy(*_slowest_order())
    ranked = report_rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("rank", *REPORT_COLUMNS)


def slowest_statuses_overall(report_rows: DataFrame, limit: int = 400) -> DataFrame:
    """Across all tasks, the ``limit`` longest status rows, ranked from 1.

    The ordered limit is a top-k (TakeOrderedAndProject); the rank is then numbered
    over those ``limit`` rows only.
    """
    top = report_rows.orderBy(*_slowest_order()).limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy(*_slowest_order())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *REPORT_COLUMNS)


def status_duration_quantiles_approx(timeline: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of time in status per task and status.

    ``percentile_approx`` keeps a mergeable sketch, so it aggregates partially on each
    partition and a hot task or status never has to fit its values in one task.
    """
    q = F.percentile_approx("duration_hours", [0.5, 0.9], accuracy)
    g = timeline.groupBy("task_id", "status").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "task_id",
        "status",
        "rows",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
    )


# Reference SQL (DuckDB dialect) over the tables job_status_log and archived_jobs.

# Time in status summed in whole microseconds, then turned into hours.
TOTAL_HOURS_SQL = "CAST(sum(epoch_us(end_ts) - epoch_us(start_ts)) AS DOUBLE) / 3600000000.0"
# Tests compare the operators above with these statements.

TIMELINE_ORDER_SQL = (
    "status_ts ASC NULLS FIRST, status ASC NULLS FIRST, host ASC NULLS FIRST, site ASC NULLS FIRST"
)

JOB_TIMELINE_SQL = f"""
WITH jobs_labelled AS (
    SELECT job_id, task_id, attempt, final_status,
           CASE WHEN instr(lower(special_handling), 'sj') > 0 THEN 'SCOUT' ELSE 'NOT_SCOUT' END AS is_scout,
           concat_ws(',',
               CASE WHEN exe_error_code <> 0 THEN 'EXE:' || CAST(exe_error_code AS VARCHAR) END,
               CASE WHEN sup_error_code <> 0 THEN 'SUP:' || CAST(sup_error_code AS VARCHAR) END,
               CASE WHEN pilot_error_code <> 0 THEN 'PILOT:' || CAST(pilot_error_code AS VARCHAR) END,
               CASE WHEN ddm_error_code <> 0 THEN 'DDM:' || CAST(ddm_error_code AS VARCHAR) END,
               CASE WHEN taskbuffer_error_code <> 0
                    THEN 'TASKBUFFER:' || CAST(taskbuffer_error_code AS VARCHAR) END
           ) AS error_signature
    FROM archived_jobs
),
hist AS (
    SELECT l.job_id, j.task_id, l.status_ts, l.status, l.site, l.host,
           j.attempt, j.final_status, j.is_scout, j.error_signature
    FROM job_status_log l JOIN jobs_labelled j ON l.job_id = j.job_id
    WHERE l.status_ts IS NOT NULL AND l.status IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER w AS rn, coalesce(lead(status_ts) OVER w, status_ts) AS end_ts
    FROM hist
    WINDOW w AS (PARTITION BY job_id ORDER BY {TIMELINE_ORDER_SQL})
),
firsts AS (SELECT job_id, status, min(rn) AS first_rn FROM ordered GROUP BY job_id, status),
paths AS (SELECT job_id, list(status ORDER BY first_rn) AS path FROM firsts GROUP BY job_id)
SELECT o.job_id, o.task_id, o.status_ts, CAST(o.status_ts AS DATE) AS status_date, o.status, o.site,
       o.host, o.attempt, o.final_status, o.is_scout, o.error_signature,
       o.status_ts AS start_ts, o.end_ts,
       CAST(epoch_us(o.end_ts) - epoch_us(o.status_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE)
           AS duration_hours,
       CAST(list_position(p.path, o.status) - 1 AS INTEGER) AS status_level,
       '[''' || array_to_string(p.path, ''', ''') || ''']' AS sequence
FROM ordered o JOIN paths p ON o.job_id = p.job_id
"""


def over_timeline(select: str, source: str = "timeline") -> str:
    """A statement that reads the job timeline under the name ``source``."""
    return f"WITH {source} AS ({JOB_TIMELINE_SQL})\n{select}"


REPORT_COLUMNS_SQL = ", ".join(REPORT_COLUMNS)

FAILED_TIMELINE_SQL = over_timeline(
    f"SELECT {REPORT_COLUMNS_SQL} FROM timeline WHERE final_status = 'failed'"
)

STATUS_DURATIONS_SQL = over_timeline(
    "SELECT job_id, task_id, status_ts, status, site, host, start_ts, end_ts, duration_hours FROM timeline"
)

STATUS_PATHS_SQL = over_timeline(
    """
SELECT job_id, any_value(task_id) AS task_id,
       string_split(trim(any_value(sequence), '[]'''), ''', ''') AS path,
       CAST(max(status_level) + 1 AS INTEGER) AS path_length,
       any_value(sequence) AS sequence
FROM timeline GROUP BY job_id
"""
)

STATUS_LEVELS_SQL = over_timeline(
    "SELECT job_id, status_ts, status, site, host, status_level FROM timeline"
)

_PRE_FAILED_SELECT = """
SELECT job_id, task_id, status_ts, status AS pre_failed, site, host, attempt, final_status,
       start_ts, end_ts, duration_hours, status_level, sequence
FROM ranked WHERE pos = {pos}
"""

_REVERSE_ORDER_SQL = (
    "status_ts DESC NULLS LAST, status DESC NULLS LAST, host DESC NULLS LAST, "
    "site DESC NULLS LAST, end_ts DESC"
)

LAST_STATUS_BEFORE_FAILURE_SQL = over_timeline(
    f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_REVERSE_ORDER_SQL}) AS pos
    FROM timeline WHERE final_status = 'failed' AND status <> 'failed'
)
{_PRE_FAILED_SELECT.format(pos=1)}
"""
).replace(")\n, ranked", "), ranked", 1)

PENULTIMATE_STATUS_SQL = over_timeline(
    f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_REVERSE_ORDER_SQL}) AS pos
    FROM timeline WHERE final_status = 'failed'
)
{_PRE_FAILED_SELECT.format(pos=2)}
"""
).replace(")\n, ranked", "), ranked", 1)

PRE_FAILURE_STATUS_COUNTS_SQL = f"""
WITH pre AS ({LAST_STATUS_BEFORE_FAILURE_SQL})
SELECT task_id, pre_failed, count(*) AS failed_jobs, {TOTAL_HOURS_SQL} AS total_hours,
       max(duration_hours) AS max_hours
FROM pre GROUP BY task_id, pre_failed
"""

JOB_LIFETIMES_SQL = over_timeline(
    """
SELECT job_id, task_id, final_status, min(status_ts) AS first_ts, max(status_ts) AS last_ts,
       count(*) AS log_rows, CAST(count(DISTINCT status) AS INTEGER) AS path_length,
       CAST(epoch_us(max(status_ts)) - epoch_us(min(status_ts)) AS DOUBLE)
           / CAST(3600000000 AS DOUBLE) AS lifetime_hours
FROM timeline GROUP BY job_id, task_id, final_status
"""
)

TIME_IN_STATUS_BY_TASK_SQL = over_timeline(
    f"""
SELECT task_id, status, count(*) AS rows, count(DISTINCT job_id) AS jobs,
       {TOTAL_HOURS_SQL} AS total_hours, {TOTAL_HOURS_SQL} / count(*) AS mean_hours,
       max(duration_hours) AS max_hours
FROM timeline GROUP BY task_id, status
"""
)

SITE_STATUS_HOURS_SQL = over_timeline(
    f"""
SELECT site, status, final_status, count(*) AS rows, count(DISTINCT job_id) AS jobs,
       {TOTAL_HOURS_SQL} AS total_hours, max(duration_hours) AS max_hours
FROM timeline GROUP BY site, status, final_status
"""
)

STATUS_TRANSITION_COUNTS_SQL = over_timeline(
    f"""
, moves AS (
    SELECT task_id, job_id, status,
           lead(status) OVER (PARTITION BY job_id ORDER BY {TIMELINE_ORDER_SQL}, end_ts) AS next_status
    FROM timeline
)
SELECT task_id, status, next_status, count(*) AS transitions, count(DISTINCT job_id) AS jobs
FROM moves GROUP BY task_id, status, next_status
"""
).replace(")\n, moves", "), moves", 1)

SEQUENCE_GROUPS_SQL = over_timeline(
    """
SELECT task_id, sequence, md5(sequence) AS sequence_id, count(DISTINCT job_id) AS jobs,
       count(*) AS rows
FROM timeline GROUP BY task_id, sequence
"""
)

_SLOWEST_ORDER_SQL = (
    "duration_hours DESC NULLS LAST, job_id ASC, status_ts ASC NULLS FIRST, "
    "status ASC NULLS FIRST, host ASC NULLS FIRST, site ASC NULLS FIRST"
)

SLOWEST_STATUSES_SQL = f"""
WITH report AS ({FAILED_TIMELINE_SQL}),
ranked AS (
    SELECT row_number() OVER (PARTITION BY task_id ORDER BY {_SLOWEST_ORDER_SQL}) AS rank, *
    FROM report
)
SELECT CAST(rank AS INTEGER) AS rank, {REPORT_COLUMNS_SQL} FROM ranked WHERE rank <= 400
"""

SLOWEST_STATUSES_OVERALL_SQL = f"""
WITH report AS ({FAILED_TIMELINE_SQL}),
ranked AS (SELECT row_number() OVER (ORDER BY {_SLOWEST_ORDER_SQL}) AS rank, * FROM report)
SELECT CAST(rank AS INTEGER) AS rank, {REPORT_COLUMNS_SQL} FROM ranked WHERE rank <= 400
"""

ORDERED_TIMELINE_SQL = over_timeline(
    f"""
SELECT row_number() OVER (ORDER BY job_id ASC, {TIMELINE_ORDER_SQL}, end_ts ASC) AS position, *
FROM timeline
"""
)

SITE_QUEUE_WAIT_DAILY_SQL = """
WITH h AS (
    SELECT l.job_id, l.status_ts, l.status FROM job_status_log l JOIN archived_jobs j USING (job_id)
    WHERE l.status_ts IS NOT NULL AND l.status IS NOT NULL
),
per_job AS (
    SELECT job_id, min(status_ts) AS first_ts,
           min(status_ts) FILTER (WHERE status = 'running') AS running_ts
    FROM h GROUP BY job_id
),
w AS (
    SELECT j.site, CAST(p.first_ts AS DATE) AS status_date,
           epoch_us(p.running_ts) - epoch_us(p.first_ts) AS wait
    FROM per_job p JOIN archived_jobs j USING (job_id)
)
SELECT site, status_date, count(*) AS jobs, count(wait) AS jobs_running,
       CAST(sum(wait) AS DOUBLE) / 3600000000.0 AS total_wait_hours,
       CAST(sum(wait) AS DOUBLE) / 3600000000.0 / count(wait) AS mean_wait_hours,
       CAST(max(wait) AS DOUBLE) / 3600000000.0 AS max_wait_hours
FROM w GROUP BY site, status_date
"""

STATUS_COVERAGE_BY_TASK_SQL = over_timeline(
    """
, iv AS (
    SELECT task_id, status, start_ts AS s, end_ts AS e FROM timeline WHERE end_ts > start_ts
),
reach AS (
    SELECT *, max(e) OVER (PARTITION BY task_id, status ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
    FROM iv
),
seg AS (
    SELECT *, sum(CASE WHEN r IS NULL OR s > r THEN 1 ELSE 0 END)
              OVER (PARTITION BY task_id, status ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
    FROM reach
),
merged AS (
    SELECT task_id, status, epoch_us(max(e)) - epoch_us(min(s)) AS len FROM seg GROUP BY task_id, status, g
),
covered AS (SELECT task_id, status, sum(len) AS covered FROM merged GROUP BY task_id, status),
span AS (SELECT task_id, epoch_us(max(status_ts)) - epoch_us(min(status_ts)) AS span FROM timeline GROUP BY task_id),
statuses AS (SELECT DISTINCT task_id, status FROM timeline)
SELECT st.task_id, st.status,
       CAST(coalesce(c.covered, 0) AS DOUBLE) / 3600000000.0 AS covered_hours,
       CAST(sp.span AS DOUBLE) / 3600000000.0 AS span_hours,
       CASE WHEN sp.span = 0 THEN NULL
            ELSE CAST(coalesce(c.covered, 0) AS DOUBLE) / CAST(sp.span AS DOUBLE) END AS coverage_share
FROM statuses st JOIN span sp USING (task_id) LEFT JOIN covered c USING (task_id, status)
"""
).replace(")\n, iv AS", "), iv AS", 1)

HOST_FAILURE_HOTSPOTS_SQL = over_timeline(
    f"""
, firsts AS (
    SELECT job_id, host, status_ts,
           row_number() OVER (PARTITION BY job_id ORDER BY {TIMELINE_ORDER_SQL}, end_ts) AS k
    FROM timeline WHERE final_status = 'failed' AND status = 'failed'
)
SELECT host, CAST(status_ts AS DATE) AS status_date, count(*) AS failed_jobs
FROM firsts WHERE k = 1 GROUP BY ALL
"""
).replace(")\n, firsts AS", "), firsts AS", 1)
