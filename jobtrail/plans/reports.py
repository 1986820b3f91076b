"""End-to-end reports built from the operators.

* ``failure_report`` is the command-line report: the timeline of failed jobs, their
  pre-failure rows, the slowest rows per task and one folder per status path.  The
  failed timeline is computed once, cut from its lineage in the shared checkpoint
  folder, and every output is written from that copy.
* ``task_exploration`` is the web report: every timeline row with error signature and
  site efficiency, in the cohorts scouts, finished, failed and pre_failed, returned as
  one table with a ``cohort`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from jobtrail.functions.columns import micros_between
from jobtrail.operators.history import TaskIds
from jobtrail.operators.sites import site_efficiency, with_site_efficiency
from jobtrail.operators.tasks import (
    DEFAULT_PERIOD_END,
    DEFAULT_PERIOD_START,
    SLOWEST_TASKS_LIMIT,
    completed_user_tasks,
    slowest_user_tasks,
)
from jobtrail.operators.timeline import (
    REPORT_COLUMNS,
    TIMELINE_COLUMNS,
    exact_hours,
    rows_and_jobs_per_group,
    failed_timeline,
    job_timeline,
    job_timeline_full,
    log_partitions,
    last_status_before_failure,
    slowest_statuses,
    status_durations,
    time_in_status_by_task,
)
from jobtrail.session import cut_lineage
from jobtrail.sources import sinks

REPORT_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("task_id", LongType()),
        StructField("status_ts", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("site", StringType()),
        StructField("host", StringType()),
        StructField("attempt", IntegerType()),
        StructField("final_status", StringType()),
        StructField("start_ts", TimestampNTZType()),
        StructField("end_ts", TimestampNTZType()),
        StructField("duration_hours", DoubleType()),
        StructField("status_level", IntegerType()),
        StructField("sequence", StringType()),
    ]
)

# The typed record of one timeline row, as served to clients (no task id).
RECORD_SCHEMA = StructType([f for f in REPORT_SCHEMA.fields if f.name != "task_id"])

EFFICIENCY_COLUMNS = ["jobs_finished", "jobs_failed", "site_efficiency"]
EXPLORATION_COLUMNS = ["cohort", *TIMELINE_COLUMNS, *EFFICIENCY_COLUMNS]


def failure_report(
    status_log: DataFrame,
    jobs: DataFrame,
    out_dir: str,
    task_ids: TaskIds = None,
    limit: int = 400,
) -> DataFrame:
    """Write the failure report of the given tasks under ``out_dir``; return its rows.

    Outputs, all CSV with a header (header-only when nothing was selected):
    ``all`` (every failed-job timeline row), ``pre_failed`` (each job's last status
    before failing), ``slowest`` (per task the ``limit`` longest rows) and
    ``sequences`` (one folder per task and status path).
    """
    rows = cut_lineage(failed_timeline(status_log, jobs, task_ids, keep_positions=True))
    report = rows.select(*REPORT_COLUMNS)
    sinks.write_csv(report, f"{out_dir}/all")
    sinks.write_csv(last_status_before_failure(rows), f"{out_dir}/pre_failed")
    sinks.write_csv(slowest_statuses(report, limit), f"{out_dir}/slowest")
    sinks.write_by_sequence(report, f"{out_dir}/sequences")
    return report


def sequence_files_export(
    status_log: DataFrame, jobs: DataFrame, out_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Write failed jobs' rows into one folder per task and status path; list the folders.

    The listing is computed from the files read back, so it also checks the write:
    task_id, sequence, jobs (distinct job ids) and rows.
    """
    report = cut_lineage(failed_timeline(status_log, jobs, task_ids).select(*REPORT_COLUMNS))
    path = f"{out_dir}/sequences"
    sinks.write_by_sequence(report, path)
    back = sinks.read_by_sequence(report.sparkSession, path, REPORT_SCHEMA)
    listed = rows_and_jobs_per_group(back, ["task_id", "sequence"], False)
    return listed.select("task_id", "sequence", "jobs", "rows")


def timeline_records_export(
    status_log: DataFrame, jobs: DataFrame, out_dir: str, task_ids: TaskIds = None
) -> DataFrame:
    """Write failed jobs' timeline rows as typed JSON records and read them back."""
    rows = failed_timeline(status_log, jobs, task_ids).select(*RECORD_SCHEMA.fieldNames())
    path = sinks.export_records(rows, f"{out_dir}/records")
    return sinks.read_records(rows.sparkSession, path, RECORD_SCHEMA)


def cohort_of(include_closed: bool = False) -> F.Column:
    """'scouts' for scouts, else 'finished' or 'failed' by exact outcome, else NULL.

    With ``include_closed`` non-scout 'closed' jobs form a 'closed' cohort too.
    """
    cohort = (
        F.when(F.col("is_scout") == F.lit("SCOUT"), F.lit("scouts"))
        .when(F.col("final_status") == F.lit("finished"), F.lit("finished"))
        .when(F.col("final_status") == F.lit("failed"), F.lit("failed"))
    )
    if include_closed:
        cohort = cohort.when(F.col("final_status") == F.lit("closed"), F.lit("closed"))
    return cohort


def assign_cohorts(timeline: DataFrame, include_closed: bool = False) -> DataFrame:
    """Timeline rows with their cohort in front; rows of no cohort are dropped."""
    cohort = cohort_of(include_closed)
    return timeline.withColumn("cohort", cohort).where(F.col("cohort").isNotNull()).select(
        "cohort", *[c for c in timeline.columns if not c.startswith("_")]
    )


def task_exploration(status_log: DataFrame, jobs: DataFrame, task_ids: TaskIds = None) -> DataFrame:
    """Timeline rows with error signature and site efficiency, one row per cohort membership.

    A failed-cohort job with two or more rows also contributes its second-to-last row
    to 'pre_failed' (the status column keeps its name).  That row is recognised from
    its place in the job, computed with the timeline, so the cohorts come from one
    pass: each row is emitted once per cohort it belongs to.
    """
    parts = log_partitions(status_log) if task_ids is None else None
    timeline = job_timeline_full(status_log, jobs, task_ids, partitions=parts).select(*TIMELINE_COLUMNS, "_rn", "_cnt")
    annotated = with_site_efficiency(timeline, site_efficiency(jobs, task_ids), parts)
    cohort = cohort_of()
    penultimate = (cohort == F.lit("failed")) & (F.col("_rn") == F.col("_cnt") - 1)
    memberships = F.when(penultimate, F.array(cohort, F.lit("pre_failed"))).otherwise(F.array(cohort))
    return (
        annotated.where(cohort.isNotNull())
        .withColumn("cohort", F.explode(memberships))
        .select(*EXPLORATION_COLUMNS)
    )


def cohort_string_export(exploration: DataFrame, out_dir: str) -> DataFrame:
    """Write the cohort rows as arrays of strings with the names once; read the rows back."""
    path = f"{out_dir}/cohorts"
    sinks.export_string_rows(exploration, path, key="cohort")
    _, rows = sinks.read_string_rows(exploration.sparkSession, path, key="cohort")
    return rows


def slowest_tasks_failure_drilldown(
    status_log: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    start: str = DEFAULT_PERIOD_START,
    end: str = DEFAULT_PERIOD_END,
    limit: int = SLOWEST_TASKS_LIMIT,
) -> DataFrame:
    """For the slowest completed user tasks, each failed job's last status before failing.

    The ranking has at most ``limit`` rows, so Spark can broadcast it to keep only
    those tasks' jobs before the log is joined and the timeline is built.
    """
    top = slowest_user_tasks(tasks, start, end, limit)
    rows = failed_timeline(status_log, jobs, top, keep_positions=True)
    pre = last_status_before_failure(rows)
    return pre.join(top, "task_id", "inner").select(
        "rank", "task_id", "duration_days", "job_id", "pre_failed", "status_ts", "site", "duration_hours"
    )


def slowest_tasks_time_in_status(
    status_log: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    start: str = DEFAULT_PERIOD_START,
    end: str = DEFAULT_PERIOD_END,
    limit: int = SLOWEST_TASKS_LIMIT,
) -> DataFrame:
    """For the slowest completed user tasks, the hours their jobs spent in each status.

    Answers where a slow task lost its time: rows, jobs, total, mean and longest hours
    per status, next to the task's rank and duration.  The ranking (at most ``limit``
    rows) restricts the jobs before the log is joined.
    """
    top = slowest_user_tasks(tasks, start, end, limit)
    per_status = time_in_status_by_task(job_timeline(status_log, jobs, top))
    return per_status.join(top, "task_id", "inner").select(
        "rank", "task_id", "duration_days", "status", "rows", "jobs", "total_hours", "mean_hours", "max_hours"
    )


def slow_task_diagnosis(
    status_log: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    start: str = DEFAULT_PERIOD_START,
    end: str = DEFAULT_PERIOD_END,
    limit: int = SLOWEST_TASKS_LIMIT,
) -> DataFrame:
    """Where the jobs of the slowest user tasks stayed longer than those of the period's other tasks.

    Per task and status, hours per job next to the same over all jobs of the other completed user
    tasks.  The log is summed once per task and status; the others' figures are the totals less the task's own.
    """
    period = completed_user_tasks(tasks, start, end).select("task_id")
    per_job = status_durations(status_log, jobs, period).groupBy("job_id", "task_id", "status").agg(
        F.sum(micros_between("start_ts", "end_ts")).alias("micros")
    )
    # One of a job's rows counts the job.
    first = F.row_number().over(Window.partitionBy("job_id").orderBy("status")) == 1
    sums = per_job.withColumn("job", first.cast("long")).groupBy("task_id", "status").agg(
        F.sum("micros").alias("micros"), F.sum("job").alias("jobs")
    )
    sums = cut_lineage(sums)
    per_status = sums.groupBy("status").agg(F.sum("micros").alias("all_micros"))
    all_jobs = sums.agg(F.sum("jobs").alias("all_jobs"))
    per_task = sums.groupBy("task_id").agg(F.sum("jobs").alias("jobs"))
    top = slowest_user_tasks(tasks, start, end, limit)
    rows = top.join(per_task, "task_id").join(sums.drop("jobs"), "task_id").join(per_status, "status").crossJoin(all_jobs)
    own = exact_hours(F.col("micros")) / F.col("jobs")
    others = F.try_divide(exact_hours(F.col("all_micros") - F.col("micros")), (F.col("all_jobs") - F.col("jobs")).cast("double"))
    return rows.select(
        "rank", "task_id", "duration_days", "status", "jobs",
        own.alias("hours_per_job"), others.alias("peer_hours_per_job"), (own - others).alias("excess_hours"),
    )
