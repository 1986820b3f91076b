"""Every ready-to-run job against its reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from jobtrail.operators import overview, tasks, timeline
from jobtrail.plans import runs, runs_sql
from oracle import assert_same_rows

SQL_HOMES = [runs_sql, timeline, tasks, overview]

# Jobs whose statement in the homes above has a different name.
RENAMED = {"failure_report": "FAILED_TIMELINE_SQL", "stored_row_search": "PATTERN_ROW_SEARCH_SQL"}

JOBS = [
    "load_status_log", "load_archived_jobs", "load_production_tasks", "task_jobs", "flag_scouts",
    "error_signature", "error_signature_counts", "task_failure_overview", "job_retry_outcomes",
    "site_queue_wait_daily", "failed_job_history",
    "job_history", "job_timeline", "status_durations", "status_paths", "status_levels",
    "last_status_before_failure", "penultimate_status", "pre_failure_status_counts",
    "time_in_status_by_task", "site_status_hours", "status_coverage_by_task", "host_failure_hotspots", "status_transition_counts", "job_lifetimes",
    "sequence_groups", "slowest_statuses", "slowest_statuses_overall", "ordered_timeline",
    "sorted_page", "last_page", "completed_user_tasks", "task_durations", "slowest_user_tasks",
    "slowest_tasks_failure_drilldown", "slowest_tasks_time_in_status", "task_time_range", "task_sites", "site_jobs_in_task_window",
    "site_daily_outcomes", "site_efficiency", "site_efficiency_lenient",
    "timeline_with_site_efficiency", "site_daily_outcomes_global", "failure_report",
    "task_exploration", "assign_cohorts", "sequence_files_export", "timeline_records_export",
    "group_sizes", "group_numeric_stats", "group_value_counts", "infer_column_kinds",
    "column_cardinality", "column_ranges", "category_domain", "cohort_numeric_profile",
    "cohort_group_sizes", "select_features", "range_filter", "category_range_filter",
    "search_columns", "search_rows", "scale_features", "intersect_selections",
    "attempt_chains", "failure_cost_by_error", "error_message_groups", "site_failure_streaks", "stalled_jobs",
    "site_running_load", "pattern_row_search", "stored_row_search", "slow_task_diagnosis",
    "task_critical_chain", "queue_slot_holders", "failure_patterns", "job_record_audit",
]


def statement(name: str) -> str:
    wanted = RENAMED.get(name, f"{name.upper()}_SQL")
    for home in SQL_HOMES:
        if hasattr(home, wanted):
            return getattr(home, wanted)
    raise KeyError(wanted)


@pytest.mark.parametrize("name", ["ordered_timeline", "group_sizes", "category_domain"])
def test_with_many_mostly_empty_partitions(spark, small_dir, name):
    """Global positions add offsets over partitions, empty ones included."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    try:
        assert_same_rows(getattr(runs, name)(spark, small_dir), statement(name), small_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
