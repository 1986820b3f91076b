"""Declared schemas of the three input tables.

A *task* is a request split into many *jobs*; each job runs at a computing site and
leaves a log of status changes.  All times are zone-less timestamps with microsecond
precision, so they are read as ``TIMESTAMP_NTZ`` and never shift with the session zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATUS_LOG_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("status_ts", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("site", StringType()),
        StructField("host", StringType()),
    ]
)

ERROR_FAMILIES = ["exe", "sup", "pilot", "ddm", "taskbuffer"]
ERROR_CODE_COLUMNS = [f"{f}_error_code" for f in ERROR_FAMILIES]
ERROR_DIAG_COLUMNS = [f"{f}_error_diag" for f in ERROR_FAMILIES]

JOBS_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("task_id", LongType()),
        StructField("final_status", StringType()),
        StructField("site", StringType()),
        StructField("attempt", IntegerType()),
        StructField("special_handling", StringType()),
        StructField("start_time", TimestampNTZType()),
        StructField("end_time", TimestampNTZType()),
        StructField("state_change_time", TimestampNTZType()),
    ]
    + [StructField(c, IntegerType()) for c in ERROR_CODE_COLUMNS]
    + [StructField(c, StringType()) for c in ERROR_DIAG_COLUMNS]
)

TASKS_SCHEMA = StructType(
    [
        StructField("task_id", LongType()),
        StructField("start_time", TimestampNTZType()),
        StructField("end_time", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("source_label", StringType()),
    ]
)

RETRIES_SCHEMA = StructType([StructField("job_id", LongType()), StructField("retried_job_id", LongType())])

# File names of the tables inside a data folder.
STATUS_LOG_TABLE = "job_status_log"
JOBS_TABLE = "archived_jobs"
TASKS_TABLE = "production_tasks"
RETRIES_TABLE = "job_retries"
