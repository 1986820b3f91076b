"""Task-level selections and rankings: completed user tasks, durations and the slowest ones.

Durations are counted between the hours a task's start and end fall in, so they are
whole multiples of 1/24 day.  The ranking is a top-k: Spark keeps only ``limit`` rows
per partition before anything moves, whatever the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.columns import hour_index

# Default reporting period: tasks started in April 2026 (end excluded).
DEFAULT_PERIOD_START = "2026-04-01 00:00:00"
DEFAULT_PERIOD_END = "2026-04-30 00:00:00"
COMPLETED_STATUSES = ["done", "finished"]
USER_LABEL = "user"
SLOWEST_TASKS_LIMIT = 100


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def completed_user_tasks(
    tasks: DataFrame, start: str = DEFAULT_PERIOD_START, end: str = DEFAULT_PERIOD_END
) -> DataFrame:
    """User tasks that ended 'done' or 'finished' and started in ``[start, end)``.

    Both times must be present.  Every predicate is on a plain column, so all of them
    reach the Parquet scan as pushed filters.
    """
    return tasks.where(
        (F.col("start_time") >= _ts(start))
        & (F.col("start_time") < _ts(end))
        & F.col("status").isin(COMPLETED_STATUSES)
        & (F.col("source_label") == F.lit(USER_LABEL))
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
    )


def duration_days() -> F.Column:
    """Whole hours from the start's hour to the end's hour, in days (negative if reversed)."""
    return (hour_index("end_time") - hour_index("start_time")) / F.lit(24.0)


def task_durations(tasks: DataFrame) -> DataFrame:
    """task_id, start_time, end_time and duration_days for tasks with both times."""
    return tasks.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        "task_id", "start_time", "end_time", duration_days().alias("duration_days")
    )


def slowest_user_tasks(
    tasks: DataFrame,
    start: str = DEFAULT_PERIOD_START,
    end: str = DEFAULT_PERIOD_END,
    limit: int = SLOWEST_TASKS_LIMIT,
) -> DataFrame:
    """The ``limit`` completed user tasks of the period with the longest durations.

    Ties go to the smaller task id.  ``orderBy(...).limit(n)`` plans as a top-k
    (TakeOrderedAndProject); the rank is then numbered over those ``limit`` rows only.
    """
    order = [F.col("duration_days").desc(), F.col("task_id").asc()]
    top = (
        task_durations(completed_user_tasks(tasks, start, end))
        .select("task_id", "duration_days")
        .orderBy(*order)
        .limit(limit)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "task_id", "duration_days")


def _period_predicate_sql(start: str, end: str) -> str:
    return (
        f"start_time >= TIMESTAMP '{start}' AND start_time < TIMESTAMP '{end}' "
        "AND status IN ('done', 'finished') AND source_label = 'user' "
        "AND start_time IS NOT NULL AND end_time IS NOT NULL"
    )


# Reference SQL (DuckDB dialect) over production_tasks.

COMPLETED_USER_TASKS_SQL = f"""
SELECT task_id, start_time, end_time, status, source_label FROM production_tasks
WHERE {_period_predicate_sql(DEFAULT_PERIOD_START, DEFAULT_PERIOD_END)}
"""

_DURATION_DAYS_SQL = (
    "CAST(date_diff('hour', date_trunc('hour', start_time), date_trunc('hour', end_time)) "
    "AS DOUBLE) / 24.0"
)

TASK_DURATIONS_SQL = f"""
SELECT task_id, start_time, end_time, {_DURATION_DAYS_SQL} AS duration_days
FROM production_tasks WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""

SLOWEST_USER_TASKS_SQL = f"""
WITH c AS (
    SELECT task_id, {_DURATION_DAYS_SQL} AS duration_days FROM production_tasks
    WHERE {_period_predicate_sql(DEFAULT_PERIOD_START, DEFAULT_PERIOD_END)}
)
SELECT CAST(row_number() OVER (ORDER BY duration_days DESC, task_id) AS INTEGER) AS rank,
       task_id, duration_days
FROM c ORDER BY duration_days DESC, task_id LIMIT {SLOWEST_TASKS_LIMIT}
"""
