"""Round trips through the writers, and the small stacking and casting helpers."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import profile
from jobtrail.operators.combine import combine_results
from jobtrail.plans import reports

REPORT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reports.REPORT_SCHEMA.fields)


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="jobtrail-sink-"), "out")


def _report_rows(spark, rows):
    return spark.createDataFrame(rows, REPORT_DDL)


def _row(job_id, task_id, sequence, status="running", diag_site="X"):
    t = datetime(2026, 4, 1, 10, 0, 0, 123456)
    return (job_id, task_id, t, status, diag_site, "h", 1, "failed", t, t, 0.1 + 0.2, 0, sequence)


def test_combine_results_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert combine_results(a, b, a).count() == 3


def test_apply_column_kinds(spark):
    df = spark.createDataFrame([("1.5", "2024-01-01 10:00:00", "a")], "a string, b string, c string")
    kinds = {r["column_name"]: r["kind"] for r in profile.infer_column_kinds(df).collect()}
    typed = profile.apply_column_kinds(df, kinds)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["double", "timestamp_ntz", "string"]


def test_closed_cohort_is_optional(spark):
    df = spark.createDataFrame(
        [("NOT_SCOUT", "closed"), ("NOT_SCOUT", "failed"), ("SCOUT", "closed")], "is_scout string, final_status string"
    )
    assert sorted(r["cohort"] for r in reports.assign_cohorts(df).collect()) == ["failed", "scouts"]
    with_closed = reports.assign_cohorts(df, include_closed=True)
    assert sorted(r["cohort"] for r in with_closed.collect()) == ["closed", "failed", "scouts"]


def test_failure_report_with_nothing_selected_writes_headers_only(spark, small_dir):
    from jobtrail.sources import readers

    out = _folder()
    rows = reports.failure_report(
        readers.status_log_from_dir(spark, small_dir), readers.jobs_from_dir(spark, small_dir), out, task_ids=[-1]
    )
    assert rows.count() == 0
    for part in ["all", "pre_failed", "slowest"]:
        files = glob.glob(f"{out}/{part}/*.csv")
        text = "".join(open(f).read() for f in files)
        lines = text.splitlines()
        assert len(lines) == 1 and "job_id,task_id,status_ts" in lines[0]
