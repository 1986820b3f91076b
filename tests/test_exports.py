"""Tables of other systems, read by a column mapping, and searches with patterns."""

from __future__ import annotations

import pytest

from jobtrail.operators import retries, selection
from jobtrail.sources.readers import SchemaMismatchError, read_export
from jobtrail.sources.schemas import RETRIES_SCHEMA
from rows import job_row, jobs_frame

COLUMNS = {"job_id": "Job", "retried_job_id": "earlier"}


def exported(spark, tmp_path, text: str):
    (tmp_path / "links.csv").write_text(text)
    return read_export(spark, str(tmp_path / "links.csv"), RETRIES_SCHEMA, COLUMNS, "csv")


def test_columns_are_found_by_name(spark, tmp_path):
    df = exported(spark, tmp_path, "note,EARLIER,job\nx,1,2\ny,,3\n")
    assert df.schema == RETRIES_SCHEMA
    assert sorted(tuple(r) for r in df.collect()) == [(2, 1), (3, None)]


def test_missing_columns_and_unreadable_values_are_errors(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="retried_job_id"):
        exported(spark, tmp_path, "job,other\n1,2\n")
    with pytest.raises(Exception, match="column job is no bigint: two"):
        exported(spark, tmp_path, "job,earlier\ntwo,1\n").collect()


def test_patterns_match_within_single_cells(spark):
    df = spark.createDataFrame([(1, "NorthBridge", "EXE:65"), (2, "north", "bridge exe:65"), (3, None, "exe:68")], "id int, a string, b string")
    assert [r["id"] for r in selection.search_patterns(df, " exe:(65|68)  north.*ge").collect()] == [1]
    assert selection.search_patterns(df, "").count() == 3


def test_long_chain_with_a_branch(spark):
    """Job 1 is retried by 2, that by 3, and so on to 9; 20 retries job 1 too, and only 9 finishes."""
    jobs = jobs_frame(spark, [job_row(n, final_status="finished" if n == 9 else "failed") for n in [*range(1, 10), 20, 30]])
    links = spark.createDataFrame([*[(n, n - 1) for n in range(2, 10)], (20, 1), (30, None)], RETRIES_SCHEMA)
    rows = {r["job_id"]: r for r in retries.attempt_chains(jobs, links).collect()}
    assert [rows[n]["step"] for n in range(1, 10)] == list(range(9))
    assert {rows[n]["item_id"] for n in [*range(1, 10), 20]} == {1} and rows[30]["item_id"] == 30
    assert rows[1]["retries"] == 2 and rows[5]["item_jobs"] == 10 and rows[20]["item_finished"] and not rows[30]["item_finished"]
    cost = retries.failure_cost_by_error(jobs, links).first()
    assert (cost["failed_jobs"], cost["retried_jobs"], cost["recovered_jobs"]) == (10, 8, 8)
