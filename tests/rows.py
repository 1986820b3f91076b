"""Small tables built by the tests: log rows, archived jobs and tasks with defaults."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from jobtrail.sources.schemas import JOBS_SCHEMA, STATUS_LOG_SCHEMA, TASKS_SCHEMA

T0 = datetime(2026, 3, 2, 0, 0, 0)


def at(hours: float, start: datetime = T0) -> datetime:
    return start + timedelta(hours=hours)


def log_frame(spark, rows: list[tuple], shuffle_seed: int | None = 3):
    """Rows of (job_id, status_ts, status, site, host), shuffled to test order independence."""
    rows = list(rows)
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, STATUS_LOG_SCHEMA)


def job_row(job_id: int, **values) -> tuple:
    defaults = {"task_id": 1, "final_status": "failed", "attempt": 1}
    defaults.update(values)
    return tuple(defaults.get(f.name, job_id if f.name == "job_id" else None) for f in JOBS_SCHEMA.fields)


def jobs_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, JOBS_SCHEMA)


def tasks_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TASKS_SCHEMA)
