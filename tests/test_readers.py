"""Readers apply the declared schemas and stop on input they cannot read as declared."""

from __future__ import annotations

import os
import tempfile

import pytest

from jobtrail.operators import timeline
from jobtrail.sources import readers
from jobtrail.sources.schemas import JOBS_SCHEMA, STATUS_LOG_SCHEMA, TASKS_SCHEMA
from rows import at, log_frame


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="jobtrail-read-"), "t")


def test_declared_types_are_applied(spark, small_dir):
    assert readers.status_log_from_dir(spark, small_dir).schema == STATUS_LOG_SCHEMA
    assert readers.jobs_from_dir(spark, small_dir).schema == JOBS_SCHEMA
    assert readers.tasks_from_dir(spark, small_dir).schema == TASKS_SCHEMA


def test_parquet_with_a_wrong_column_type_stops_the_job(spark):
    path = _folder()
    # A made-up log whose job ids were written as text.
    spark.createDataFrame([("12", None, "running", "X", "h")], "job_id string, status_ts timestamp_ntz, status string, site string, host string").write.parquet(path)
    with pytest.raises(readers.SchemaMismatchError):
        readers.load_status_log(spark, path)


def test_parquet_missing_a_column_stops_the_job(spark):
    path = _folder()
    spark.createDataFrame([(1, "done")], "task_id bigint, status string").write.parquet(path)
    with pytest.raises(readers.SchemaMismatchError):
        readers.load_production_tasks(spark, path)


def test_narrower_integers_widen(spark):
    path = _folder()
    spark.createDataFrame([(7, None, None, "done", "user")], "task_id int, start_time timestamp_ntz, end_time timestamp_ntz, status string, source_label string").write.parquet(path)
    assert readers.load_production_tasks(spark, path).first()["task_id"] == 7


def test_unreadable_csv_stops_the_job(spark):
    path = _folder()
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("job_id,status_ts,status,site,host\nnot-a-number,2026-04-01 10:00:00,running,X,h\n")
    with pytest.raises(Exception):
        readers.load_status_log(spark, path, fmt="csv").collect()


def test_csv_with_columns_in_another_order_stops_the_job(spark):
    path = _folder()
    # A made-up log whose host stands where the site is expected.
    rows = spark.createDataFrame([(12, None, "running", "node1", "NORTH")], "job_id long, status_ts string, status string, host string, site string")
    rows.write.option("header", "true").csv(path)
    with pytest.raises(Exception, match="header"):
        readers.read_source(spark, path, STATUS_LOG_SCHEMA, "csv").collect()


JOB_COLUMNS = {f.name: f"x_{f.name}" for f in JOBS_SCHEMA.fields}


def _job_export(spark, **values: str) -> str:
    """One archived job as another system might export it, all values being text."""
    job = {f.name: None for f in JOBS_SCHEMA.fields} | {"job_id": "12", "task_id": "1", "final_status": "failed", "attempt": "1"} | values
    path = _folder()
    spark.createDataFrame([tuple(job.values())], ", ".join(f"x_{name} string" for name in job)).write.parquet(path)
    return path


@pytest.mark.parametrize("column", ["start_time", "end_time", "state_change_time", "exe_error_code", "attempt"])
def test_bad_values_stop_the_timeline_of_an_export_even_in_unused_columns(spark, column):
    log = log_frame(spark, [(12, at(1), "running", "X", "h"), (12, at(2), "failed", "X", "h")])
    good = readers.read_export(spark, _job_export(spark, start_time="2026-03-02 01:00:00"), JOBS_SCHEMA, JOB_COLUMNS)
    assert timeline.job_timeline(log, good).count() == 2
    bad = readers.read_export(spark, _job_export(spark, **{column: "soon"}), JOBS_SCHEMA, JOB_COLUMNS)
    with pytest.raises(Exception, match=f"x_{column}"):
        timeline.job_timeline(log, bad).collect()
    with pytest.raises(Exception, match=f"x_{column}"):
        bad.select("job_id").where("final_status = 'finished'").collect()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_unreadable_text_stops_the_job_even_in_unused_columns(spark, fmt):
    path = _folder()
    os.makedirs(path)
    with open(os.path.join(path, f"part.{fmt}"), "w") as f:
        if fmt == "csv":
            f.write("job_id,status_ts,status,site,host\n12,yesterday,running,X,h\n")
        else:
            f.write('{"job_id": 12, "status_ts": "yesterday", "status": "running", "site": "X", "host": "h"}\n')
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        readers.read_source(spark, path, STATUS_LOG_SCHEMA, fmt).select("job_id").collect()
