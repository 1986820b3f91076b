"""Why tasks were slow and jobs failed: small cases worked out by hand, and the early warning's quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import audit, competition, critical_chain, early_warning, timeline
from jobtrail.plans import runs
from rows import at, job_row, jobs_frame, log_frame, tasks_frame


def links_frame(spark, links):
    return spark.createDataFrame(links, "job_id long, retried_job_id long")


def test_chain_of_a_last_job_leads_through_all_its_retries(spark):
    """Jobs 1 to 6 retry one another; 4 left no log, and 9 ended before them."""
    log = log_frame(spark, [(j, at(10 * j + h), s, "X", "h") for j in (1, 2, 3, 5, 6, 9) for s, h in (("activated", 0), ("running", 1), ("failed", 4))])
    jobs = jobs_frame(spark, [job_row(j, site=f"S{j}", end_time=at(10 * j + 4)) for j in range(1, 7)] + [job_row(9, end_time=at(50))])
    rows = critical_chain.task_critical_chain(log, jobs, links_frame(spark, [(j, j - 1) for j in range(2, 7)] + [(9, 9)])).orderBy("step").collect()
    assert [(r.step, r.job_id, r.site, r.hours, r.wait_hours) for r in rows] == [
        (1, 1, "S1", 4, None), (2, 2, "S2", 4, 6), (3, 3, "S3", 4, 6), (4, 5, "S5", 4, 16), (5, 6, "S6", 4, 6)
    ]
    assert {(r.main_status, r.main_hours, r.lead_hours) for r in rows} == {("running", 3, 14)}


def test_waiting_time_counts_once_and_idle_sites_have_no_holder(spark):
    """Two jobs of task 1 wait at A from 0 to 3; one of task 2 runs there from 2 to 9.  Nobody runs at B."""
    steps = {
        1: [("activated", 0, "A"), ("sent", 2, "A")],
        2: [("activated", 1, "A"), ("sent", 3, "A")],
        3: [("running", 2, "A"), ("finished", 9, "A")],
        4: [("activated", 5, "B"), ("sent", 5.5, "B")],
    }
    log = log_frame(spark, [(j, at(h), s, site, "h") for j, rows in steps.items() for s, h, site in rows])
    jobs = jobs_frame(spark, [job_row(1), job_row(2), job_row(3, task_id=2), job_row(4)])
    slow = spark.createDataFrame([(1, 1)], "rank int, task_id long")
    got = competition.queue_slot_holders(timeline.job_timeline(log, jobs), slow).orderBy("site").collect()
    assert [tuple(r) for r in got] == [(1, 1, "A", 3, 2, 1, 1, 1), (1, 1, "B", 0.5, None, 0, 0, None)]


def test_every_problem_of_a_jobs_records_is_named(spark):
    log = log_frame(spark, [
        (1, at(0), "running", "A", "h"), (1, at(0), "running", "A", "h"), (1, None, "x", "A", "h"), (1, at(1), "failed", "A", "h"),
        (2, at(0), "running", "A", "h"), (3, at(0), "running", None, None), (3, at(0), None, None, None),
    ])
    jobs = jobs_frame(spark, [job_row(1, exe_error_code=5), job_row(2, start_time=at(2), end_time=at(1)), job_row(4, task_id=7, final_status="closed")])
    tasks = tasks_frame(spark, [(1, None, None, "done", "user")])
    rows = audit.job_record_audit(log, jobs, tasks, links_frame(spark, [(4, 3), (3, 2), (2, 0)])).collect()
    assert sorted((r.job_id, r.problem, r.task_id, r.log_rows) for r in rows) == [
        (1, "repeated_rows", 1, 1), (1, "unusable_rows", 1, 1),
        (2, "lost_retry", 1, None), (2, "negative_run", 1, None), (2, "no_error", 1, None), (2, "other_end", 1, None),
        (3, "not_archived", None, 2), (3, "unusable_rows", None, 1),
        (4, "no_history", 7, None), (4, "unknown_task", 7, None),
    ]


def test_risks_say_more_than_the_status_alone(spark, data_root):
    """Squared errors are lower than with each status's share of failures among the jobs learned from."""
    folder, moment = f"{data_root}/sf0.1", F.lit(early_warning.CUTOFF).cast("timestamp_ntz")
    jobs = runs.load_archived_jobs(spark, folder)
    outcome = jobs.select("job_id", (F.col("final_status") == "failed").cast("double").alias("y"), "state_change_time")
    learned = runs.load_status_log(spark, folder).where(F.col("status_ts") < moment).join(outcome.where(F.col("state_change_time") < moment), "job_id")
    scored = runs.failure_early_warning(spark, folder).join(outcome, "job_id").join(learned.groupBy("status").agg(F.avg("y").alias("p")), "status")
    error, plain, n = scored.agg(F.avg((F.col("risk") - F.col("y")) ** 2), F.avg((F.col("p") - F.col("y")) ** 2), F.count("*")).first()
    assert n > 10_000
    assert error < 0.95 * plain


def test_later_rows_and_outcomes_change_no_risk(spark):
    """Jobs 1 to 4 are learned from; 5 is scored, with and without what came later."""
    start = 24 * 60
    past = [(j, at(h), s, "A", "h") for j in range(1, 5) for s, h in (("pending", 0), ("holding" if j < 3 else "running", 1))]
    new = [(5, at(start), "pending", "A", "h"), (5, at(start + 1), "holding", "A", "h"), (5, at(start + 2), "running", "A", "h"), (5, at(start + 3), "Failed", "A", "h")]
    archive = [job_row(j, final_status="failed" if j < 3 else "finished", state_change_time=at(2)) for j in range(1, 5)]

    def risks(rows, outcome):
        jobs = jobs_frame(spark, [*archive, job_row(5, final_status=outcome, state_change_time=at(start + 3))])
        return [r.risk for r in early_warning.failure_early_warning(log_frame(spark, past + rows), jobs).orderBy("status_ts").collect()]

    whole = risks(new, "failed")
    assert len(whole) == 3 and whole[1] > whole[0] == pytest.approx(0.5)
    assert risks(new[:2], "finished") == whole[:2]
