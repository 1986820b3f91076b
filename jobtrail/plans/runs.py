"""Ready-to-run jobs over a folder holding the three tables as Parquet.

Each function takes a session and the folder (``job_status_log.parquet``,
``archived_jobs.parquet``, ``production_tasks.parquet``), applies the report's standard
parameters and returns a DataFrame without collecting it.  Jobs that write files put
them in a new folder under the session's shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators import (
    audit,
    cells,
    clustering,
    competition,
    critical_chain,
    early_warning,
    errors,
    failure_patterns as patterns,
    history,
    ordering,
    overview,
    pages,
    profile,
    retries,
    selection,
    sites,
    stays,
    tasks,
    timeline,
)
from jobtrail.plans import reports
from jobtrail.session import fresh_output_dir
from jobtrail.sources import readers, sinks

# The large user task examined by the reports, and standard parameters of the explorer.
LARGE_TASK_ID = 20999999
EXPLORER_RANGES = {
    "duration_hours": (1, 24),
    "status_ts": ("2026-04-01 00:00:00", "2026-04-30 23:59:59.999999"),
}
EXPLORER_PATTERNS = {"site": "userq", "status": "^(failed|holding)$"}
EXPLORER_SEARCH = "northbridge failed"
EXPLORER_SEARCH_PATTERNS = "north.*ge exe:(65|68)"
STALLED_AT = "2026-04-15 12:00:00"
SITE_SPAN = (0, 9)
PAGE = 3
KMODES_SEED = 7


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.status_log_from_dir(spark, data_dir)


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.jobs_from_dir(spark, data_dir)


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.tasks_from_dir(spark, data_dir)


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.job_timeline(_log(spark, data_dir), _jobs(spark, data_dir))


def _exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.task_exploration(_log(spark, data_dir), _jobs(spark, data_dir))


def _large_and_smallest_tasks(jobs: DataFrame, others: int) -> DataFrame:
    """The large task and the ``others`` smallest other task ids of the archive."""
    rest = (
        jobs.where(F.col("task_id") != F.lit(LARGE_TASK_ID))
        .select("task_id")
        .distinct()
        .orderBy("task_id")
        .limit(others)
    )
    large = jobs.sparkSession.createDataFrame([(LARGE_TASK_ID,)], "task_id bigint")
    return large.unionByName(rest)


# Sources


def load_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir)


def load_archived_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs(spark, data_dir)


def load_production_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tasks(spark, data_dir)


# Jobs and their histories


def task_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _jobs(spark, data_dir)
    return history.task_jobs(jobs, _large_and_smallest_tasks(jobs, 1), "failed")


def flag_scouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.flag_scouts(_jobs(spark, data_dir))


def error_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.job_error_signatures(_jobs(spark, data_dir))


def error_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.error_signature_counts(_jobs(spark, data_dir))


def task_failure_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.task_failure_overview(_jobs(spark, data_dir))


def job_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.job_retry_outcomes(_jobs(spark, data_dir))


def site_queue_wait_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _jobs(spark, data_dir)
    return timeline.site_queue_wait_daily(history.job_history(_log(spark, data_dir), jobs), jobs)


def failed_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.failed_job_history(_log(spark, data_dir), _jobs(spark, data_dir))


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.job_history(_log(spark, data_dir), _jobs(spark, data_dir))


# Timelines


def job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timeline(spark, data_dir)


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_durations(_log(spark, data_dir), _jobs(spark, data_dir))


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_paths(_log(spark, data_dir), _jobs(spark, data_dir))


def status_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_levels(_log(spark, data_dir), _jobs(spark, data_dir))


def _failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.failed_timeline(_log(spark, data_dir), _jobs(spark, data_dir), keep_positions=True)


def last_status_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.last_status_before_failure(_failed_rows(spark, data_dir))


def penultimate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.penultimate_status(_failed_rows(spark, data_dir))


def host_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.host_failure_hotspots(_failed_rows(spark, data_dir))


def pre_failure_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.pre_failure_status_counts(last_status_before_failure(spark, data_dir))


def time_in_status_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.time_in_status_by_task(_timeline(spark, data_dir))


def status_coverage_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_coverage_by_task(_timeline(spark, data_dir))


def site_status_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.site_status_hours(_timeline(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_transition_counts(_timeline(spark, data_dir))


def job_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.job_lifetimes(_timeline(spark, data_dir))


def sequence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.sequence_groups(_timeline(spark, data_dir))


def status_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.status_duration_quantiles_approx(_timeline(spark, data_dir))


def slowest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = timeline.failed_timeline(_log(spark, data_dir), _jobs(spark, data_dir))
    return timeline.slowest_statuses(rows)


def slowest_statuses_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = timeline.failed_timeline(_log(spark, data_dir), _jobs(spark, data_dir))
    return timeline.slowest_statuses_overall(rows)


def ordered_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.ordered_timeline(_timeline(spark, data_dir))


def last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page of the timeline, longest durations first, read from a stored order."""
    folder = fresh_output_dir(spark, "order")
    pages.save_order(_timeline(spark, data_dir), [F.col("duration_hours").desc_nulls_last(), *ordering.timeline_row_order()], folder)
    return pages.stored_page(spark, folder, -1)


def sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.sorted_page(_timeline(spark, data_dir), page=PAGE)


# Tasks


def completed_user_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.completed_user_tasks(_tasks(spark, data_dir))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_durations(_tasks(spark, data_dir))


def slowest_user_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly ranking, written as CSV and returned as read back from the file."""
    ranking = tasks.slowest_user_tasks(_tasks(spark, data_dir))
    path = sinks.write_csv(ranking, fresh_output_dir(spark, "slowest-user-tasks"))
    return sinks.read_csv(spark, path, ranking.schema)


def slowest_tasks_failure_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slowest_tasks_failure_drilldown(
        _log(spark, data_dir), _jobs(spark, data_dir), _tasks(spark, data_dir)
    )


def slowest_tasks_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slowest_tasks_time_in_status(
        _log(spark, data_dir), _jobs(spark, data_dir), _tasks(spark, data_dir)
    )


def slow_task_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_task_diagnosis(_log(spark, data_dir), _jobs(spark, data_dir), _tasks(spark, data_dir))


# Retries, errors and jobs in progress


def attempt_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return retries.attempt_chains(_jobs(spark, data_dir), readers.retries_from_dir(spark, data_dir))


def failure_cost_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return retries.failure_cost_by_error(_jobs(spark, data_dir), readers.retries_from_dir(spark, data_dir))


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_message_groups(_jobs(spark, data_dir))


def site_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.site_failure_streaks(_jobs(spark, data_dir))


def stalled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.stalled_jobs(_log(spark, data_dir), _jobs(spark, data_dir), STALLED_AT)


def site_running_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.site_running_load(timeline.status_durations(_log(spark, data_dir), _jobs(spark, data_dir)))


# Sites


def task_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.task_time_range(_jobs(spark, data_dir))


def task_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.task_sites(_jobs(spark, data_dir))


def site_jobs_in_task_window(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _jobs(spark, data_dir)
    return sites.site_jobs_in_task_window(jobs, _large_and_smallest_tasks(jobs, 2))


def site_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.site_daily_outcomes(_jobs(spark, data_dir))


def site_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.site_efficiency(_jobs(spark, data_dir))


def site_efficiency_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.site_efficiency(_jobs(spark, data_dir), require_both=False)


def timeline_with_site_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    log, jobs = _log(spark, data_dir), _jobs(spark, data_dir)
    parts = timeline.log_partitions(log)
    return sites.with_site_efficiency(timeline.job_timeline(log, jobs, partitions=parts), sites.site_efficiency(jobs), parts)


def site_daily_outcomes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.site_daily_outcomes_global(_jobs(spark, data_dir))


# Reports and exports


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_output_dir(spark, "failure-report")
    return reports.failure_report(_log(spark, data_dir), _jobs(spark, data_dir), out)


def task_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exploration(spark, data_dir)


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assign_cohorts(_timeline(spark, data_dir))


def sequence_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_output_dir(spark, "sequence-files")
    return reports.sequence_files_export(_log(spark, data_dir), _jobs(spark, data_dir), out)


def cohort_string_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_output_dir(spark, "cohort-strings")
    return reports.cohort_string_export(_exploration(spark, data_dir), out)


def timeline_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_output_dir(spark, "timeline-records")
    return reports.timeline_records_export(_log(spark, data_dir), _jobs(spark, data_dir), out)


# Causes


def task_critical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_chain.task_critical_chain(_log(spark, data_dir), _jobs(spark, data_dir), readers.retries_from_dir(spark, data_dir))


def queue_slot_holders(
    spark: SparkSession,
    data_dir: str,
    start: str = tasks.DEFAULT_PERIOD_START,
    end: str = tasks.DEFAULT_PERIOD_END,
    limit: int = tasks.SLOWEST_TASKS_LIMIT,
    waiting: str = "activated",
) -> DataFrame:
    slow = tasks.slowest_user_tasks(_tasks(spark, data_dir), start, end, limit)
    return competition.queue_slot_holders(_timeline(spark, data_dir), slow, waiting)


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.failure_patterns(_log(spark, data_dir), _jobs(spark, data_dir))


def failure_early_warning(spark: SparkSession, data_dir: str, cutoff: str = early_warning.CUTOFF) -> DataFrame:
    return early_warning.failure_early_warning(_log(spark, data_dir), _jobs(spark, data_dir), cutoff)


def job_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    log = readers.read_source(spark, readers.table_path(data_dir, readers.STATUS_LOG_TABLE), readers.STATUS_LOG_SCHEMA)
    return audit.job_record_audit(log, _jobs(spark, data_dir), _tasks(spark, data_dir), readers.retries_from_dir(spark, data_dir))


# Profiles


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_sizes(_timeline(spark, data_dir), "status")


def group_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_numeric_stats(_timeline(spark, data_dir), "status")


def group_numeric_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_numeric_stats(_timeline(spark, data_dir), "status", approximate_median=True)


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_value_counts(_timeline(spark, data_dir), "status")


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.infer_column_kinds(_jobs(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_cardinality(_timeline(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_cardinality_approx(_timeline(spark, data_dir))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_ranges(_timeline(spark, data_dir))


def category_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_domain(_timeline(spark, data_dir))


def cohort_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_numeric_stats(
        _exploration(spark, data_dir),
        "cohort",
        ["duration_hours", "status_level", "attempt", "site_efficiency"],
    )


def cohort_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_sizes(_exploration(spark, data_dir), "status", within="cohort")


# Selections


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_features(_timeline(spark, data_dir), "hide", ["status"])


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.range_filter(_timeline(spark, data_dir), EXPLORER_RANGES)


def category_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.category_range_filter(_timeline(spark, data_dir), "site", *SITE_SPAN)


def search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.search_columns(_timeline(spark, data_dir), EXPLORER_PATTERNS)


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.search_rows(_timeline(spark, data_dir), EXPLORER_SEARCH)


def pattern_row_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.search_patterns(_exploration(spark, data_dir), EXPLORER_SEARCH_PATTERNS)


def stored_row_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pattern_row_search`` on rows stored for many searches, with a dictionary of their cells."""
    folder = fresh_output_dir(spark, "cells")
    cells.save_cells(_exploration(spark, data_dir), folder)
    return cells.search_cells(spark, folder, EXPLORER_SEARCH_PATTERNS)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.scale_features(_timeline(spark, data_dir))


def intersect_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.intersect_selections(_timeline(spark, data_dir), EXPLORER_RANGES, EXPLORER_PATTERNS)


# Clustering


def kmodes_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmodes_clusters(_timeline(spark, data_dir), seed=KMODES_SEED).assignments


def kmodes_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centres that a clustering of the timeline may start from, with the values drawn for them."""
    return clustering.start_centres(_timeline(spark, data_dir), seed=KMODES_SEED)


def representative_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    tl = _timeline(spark, data_dir)
    result = clustering.kmodes_clusters(tl, seed=KMODES_SEED)
    return clustering.representative_jobs(tl, result.centres)
