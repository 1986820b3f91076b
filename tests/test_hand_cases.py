"""Edge cases with expected values worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobtrail.functions.columns import error_signature
from jobtrail.operators import history, profile, selection, tasks, timeline
from jobtrail.plans import reports
from rows import at, job_row, jobs_frame, log_frame, tasks_frame

# Each job's log as (status, hours after its start); every job ended 'failed'.
TIMELINE_CASES = {
    1: [("pending", 0), ("running", 1), ("failed", 3.5)],
    2: [("defined", 0), ("defined", 1), ("failed", 2)],
    3: [("running", 0), ("holding", 1), ("running", 2), ("failed", 4)],
    4: [("running", 0), ("failed", 2), ("failed", 2.5)],
    5: [("running", 0), ("failed", 1), ("holding", 2)],
    6: [("activated", 0), ("sent", 0), ("failed", 1)],
    7: [("failed", 0)],
}
EXPECTED = {
    1: ([1, 2.5, 0], "['pending', 'running', 'failed']", [0, 1, 2], "running", "running"),
    2: ([1, 1, 0], "['defined', 'failed']", [0, 0, 1], "defined", "defined"),
    3: ([1, 1, 2, 0], "['running', 'holding', 'failed']", [0, 1, 0, 2], "running", "running"),
    4: ([2, 0.5, 0], "['running', 'failed']", [0, 1, 1], "running", "failed"),
    5: ([1, 1, 0], "['running', 'failed', 'holding']", [0, 1, 2], "holding", "failed"),
    6: ([0, 1, 0], "['activated', 'sent', 'failed']", [0, 1, 2], "sent", "sent"),
    7: ([0], "['failed']", [0], None, None),
}


@pytest.fixture(scope="module")
def hand_timeline(spark):
    log_rows = [
        (job, at(h), status, "X", f"host{i}")
        for job, steps in TIMELINE_CASES.items()
        for i, (status, h) in enumerate(steps)
    ]
    log = log_frame(spark, log_rows)
    jobs = jobs_frame(spark, [job_row(j) for j in TIMELINE_CASES])
    return log, jobs


def test_durations_paths_and_levels(hand_timeline):
    log, jobs = hand_timeline
    rows = timeline.job_timeline(log, jobs).orderBy("job_id", "status_ts", "status").collect()
    for job, (hours, path, levels, _, _) in EXPECTED.items():
        mine = [r for r in rows if r["job_id"] == job]
        assert [r["duration_hours"] for r in mine] == pytest.approx(hours)
        assert {r["sequence"] for r in mine} == {path}
        assert [r["status_level"] for r in mine] == levels


def test_last_status_before_failure_and_penultimate(hand_timeline):
    log, jobs = hand_timeline
    rows = timeline.failed_timeline(log, jobs, keep_positions=True)
    plain = timeline.failed_timeline(log, jobs)
    for frame in (rows, plain):
        last = {r["job_id"]: r["pre_failed"] for r in timeline.last_status_before_failure(frame).collect()}
        second = {r["job_id"]: r["pre_failed"] for r in timeline.penultimate_status(frame).collect()}
        for job, (*_, w4, w5) in EXPECTED.items():
            assert last.get(job) == w4
            assert second.get(job) == w5


def test_repeated_log_rows_stay_separate(spark):
    log = log_frame(
        spark,
        [(1, at(0), "running", "X", "h"), (1, at(0), "running", "X", "h"), (1, at(2), "failed", "X", "h")],
    )
    rows = timeline.job_timeline(log, jobs_frame(spark, [job_row(1)])).collect()
    assert len(rows) == 3
    assert sorted(r["duration_hours"] for r in rows) == [0, 0, 2]


def test_rows_without_time_or_status_are_dropped(spark):
    log = log_frame(
        spark,
        [(1, at(0), "running", "X", "h"), (1, None, "holding", "X", "h"), (1, at(1), None, "X", "h")],
    )
    rows = timeline.job_timeline(log, jobs_frame(spark, [job_row(1)])).collect()
    assert [r["status"] for r in rows] == ["running"]


DAY1 = datetime(2026, 3, 10)


def _site_jobs(spark):
    def t(day: int, hour: float):
        return at(hour, DAY1.replace(day=DAY1.day + day - 1))

    rows = [
        # The task's own two jobs fix its window to [day 1 12:00, day 3 12:00).
        job_row(1, task_id=1, final_status="finished", site="X", start_time=t(1, 12), end_time=t(1, 12), state_change_time=t(1, 12)),
        job_row(2, task_id=1, final_status="failed", site="X", start_time=t(3, 11), end_time=t(3, 12), state_change_time=t(3, 12)),
    ]
    others = [
        ("failed", "X", t(1, 11 + 59 / 60)),
        ("finished", "X", t(1, 12)),
        ("finished", "X", t(1, 12)),
        ("failed", "X", t(1, 18)),
        ("closed", "X", t(1, 19)),
        ("failed", "X", t(2, 3)),
        ("failed", "X", t(2, 4)),
        ("finished", "X", t(3, 9)),
        ("finished", "Y", t(2, 5)),
        ("failed", "Y", t(2, 6)),
    ]
    for i, (status, site, when) in enumerate(others):
        rows.append(job_row(10 + i, task_id=2, final_status=status, site=site, state_change_time=when, end_time=when))
    return jobs_frame(spark, rows)


def _by_day(df):
    return {(r["site"], r["status_date"].day - DAY1.day + 1): r["site_efficiency"] for r in df.collect()}


def test_scout_flags(spark):
    # Made-up flag lists for the test.
    flags = ["sj", "express,SJ", "misjudged", "express", None]
    jobs = jobs_frame(spark, [job_row(i, special_handling=f) for i, f in enumerate(flags)])
    got = {r["job_id"]: r["is_scout"] for r in history.flag_scouts(jobs).collect()}
    assert got == {0: "SCOUT", 1: "SCOUT", 2: "SCOUT", 3: "NOT_SCOUT", 4: "NOT_SCOUT"}


def test_error_signature(spark):
    jobs = jobs_frame(
        spark,
        [
            job_row(1, exe_error_code=7, ddm_error_code=8, pilot_error_code=9, sup_error_code=0),
            job_row(2, exe_error_code=0, sup_error_code=0, pilot_error_code=0, ddm_error_code=0, taskbuffer_error_code=0),
        ],
    )
    got = {r["job_id"]: r["sig"] for r in jobs.select("job_id", error_signature().alias("sig")).collect()}
    assert got == {1: "EXE:7,PILOT:9,DDM:8", 2: ""}


def test_completed_user_tasks_period_edges(spark):
    start, end = "2026-04-01 00:00:00", "2026-04-30 00:00:00"
    t = tasks_frame(
        spark,
        [
            (1, datetime(2026, 4, 1), datetime(2026, 4, 2), "done", "user"),
            (2, datetime(2026, 4, 30), datetime(2026, 5, 2), "done", "user"),
            (3, datetime(2026, 4, 3), None, "done", "user"),
            (4, datetime(2026, 4, 3), datetime(2026, 4, 4), "done", "managed"),
        ],
    )
    assert [r["task_id"] for r in tasks.completed_user_tasks(t, start, end).collect()] == [1]


def test_task_durations_count_whole_hours(spark):
    t = tasks_frame(
        spark,
        [
            (1, datetime(2026, 4, 1, 10, 59), datetime(2026, 4, 1, 11, 1), "done", "user"),
            (2, datetime(2026, 4, 1, 10, 1), datetime(2026, 4, 1, 10, 59), "done", "user"),
            (3, datetime(2026, 4, 2, 10, 0), datetime(2026, 4, 1, 10, 0), "done", "user"),
        ],
    )
    got = {r["task_id"]: r["duration_days"] for r in tasks.task_durations(t).collect()}
    assert got == {1: pytest.approx(1 / 24), 2: 0.0, 3: -1.0}


def test_select_features_hide(spark):
    df = spark.createDataFrame([("a", "b", "c")], "status string, final_status string, site string")
    assert selection.select_features(df, "hide", ["status"]).columns == ["site"]
    assert selection.select_features(df, "show", ["site", "status"]).columns == ["status", "site"]


def test_range_filter_ends_included_and_null_never_matches(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    assert sorted(r["x"] for r in selection.range_filter(df, {"x": (2, 3)}).collect()) == [2, 3]
    assert selection.range_filter(df).count() == 5


def test_scaling(spark):
    df = spark.createDataFrame([(10.0, 5, "c"), (15.0, 5, "a"), (30.0, 5, None)], "v double, k int, site string")
    df = df.withColumn("job_id", F.monotonically_increasing_id())
    out = selection.scale_features(df, ["v", "k"], "site", keep=["v"], order=["v"]).orderBy("v").collect()
    assert [r["v_scaled"] for r in out] == [0.0, 0.25, 1.0]
    assert {r["k_scaled"] for r in out} == {0.5}
    assert [r["site_scaled"] for r in out] == [0.0, 1.0, None]


def test_group_sizes(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "status string")
    got = [tuple(r) for r in profile.group_sizes(df).orderBy("rank").collect()]
    assert got == [("a", 3, 1, 1, 3), ("b", 1, 2, 1, 3)]


def test_group_numeric_stats(spark):
    df = spark.createDataFrame([("g", 2.0), ("g", 4.0), ("g", None), ("h", 5.0)], "status string, v double")
    for approximate in (False, True):
        rows = {
            r["status"]: r
            for r in profile.group_numeric_stats(df, "status", ["v"], approximate_median=approximate).collect()
        }
        g = rows["g"]
        assert (g["rows"], g["min_value"], g["mean_value"], g["max_value"], g["median_value"]) == (3, 0, 2, 4, 2)
        assert g["stddev_value"] == pytest.approx(2.0)
        assert rows["h"]["stddev_value"] is None


def test_even_group_median_is_the_mean_of_the_middle_values(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 10.0), ("g", 20.0)], "status string, v double")
    assert profile.group_numeric_stats(df, "status", ["v"]).first()["median_value"] == 6.0


def test_infer_column_kinds(spark):
    df = spark.createDataFrame(
        [("1", "2024-01-01 10:00:00", "1"), ("2.5", None, "x"), (None, None, None)], "a string, b string, c string"
    )
    got = {r["column_name"]: r["kind"] for r in profile.infer_column_kinds(df).collect()}
    assert got == {"a": "number", "b": "date", "c": "string"}
    odd = spark.createDataFrame([("nan",), ("1d",), ("",)], "v string")
    assert profile.infer_column_kinds(odd).first()["kind"] == "string"


def test_cardinality_flag(spark):
    df = spark.createDataFrame([(f"v{i % 25}", f"w{i % 26}") for i in range(60)], "a string, b string")
    got = {r["feature"]: (r["distinct_values"], r["crowded"]) for r in profile.column_cardinality(df, ["a", "b"]).collect()}
    assert got == {"a": (25, False), "b": (26, True)}


def test_category_domain_and_span(spark):
    df = spark.createDataFrame([(1, "c"), (2, "a"), (3, "c"), (4, "b")], "job_id long, site string")
    dom = {r["value"]: r["ordinal"] for r in profile.category_domain(df, ["site"], ["job_id"]).collect()}
    assert dom == {"c": 0, "a": 1, "b": 2}
    kept = selection.category_range_filter(df, "site", 0, 1, ["job_id"])
    assert sorted(r["job_id"] for r in kept.collect()) == [1, 2, 3]


def test_status_coverage_merges_overlaps_across_midnight(spark):
    evening = datetime(2026, 3, 10, 22, 0)
    log = log_frame(
        spark,
        [
            (1, evening, "running", "X", "h"),
            (1, at(4, evening), "failed", "X", "h"),
            (2, at(3, evening), "running", "X", "h"),
            (2, at(5, evening), "failed", "X", "h"),
        ],
    )
    jobs = jobs_frame(spark, [job_row(1), job_row(2)])
    got = {r["status"]: r for r in timeline.status_coverage_by_task(timeline.job_timeline(log, jobs)).collect()}
    assert got["running"]["covered_hours"] == 5.0 and got["running"]["coverage_share"] == 1.0
    assert got["failed"]["covered_hours"] == 0.0 and got["failed"]["span_hours"] == 5.0


def test_timeline_of_all_jobs_keeps_small_partitions(spark):
    """Joined by a shuffle, as large tables are."""
    log = log_frame(spark, [(j, at(h), s, "X", "h") for j in range(1, 9) for s, h in (("running", 0), ("failed", 1))])
    rows = timeline.job_timeline(log, jobs_frame(spark, [job_row(j) for j in range(1, 9)]).hint("merge"))
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_timeline_of_a_longer_log_has_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_PARTITION", 2)
    log = log_frame(spark, [(j, at(h), s, "X", "h") for j in range(1, 9) for s, h in (("running", 0), ("failed", 1))])
    rows = timeline.job_timeline(log, jobs_frame(spark, [job_row(j) for j in range(1, 9)]).hint("merge"))
    assert rows.rdd.getNumPartitions() == 8 and rows.count() == 16


def test_rates_are_joined_to_a_longer_log_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_PARTITION", 2)
    log = log_frame(spark, [(j, at(h), s, "X", "h") for j in range(1, 9) for s, h in (("running", 0), ("failed", 1))])
    jobs, threshold = jobs_frame(spark, [job_row(j) for j in range(1, 9)]), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = reports.task_exploration(log, jobs)
        assert rows.rdd.getNumPartitions() == 8 and rows.count() == reports.task_exploration(log, jobs, [job_row(1)[1]]).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_category_domain_places_null_keys_first(spark):
    df = spark.createDataFrame([(1, 5, "a"), (2, 9, "b"), (None, 7, "c"), (None, 6, "b"), (1, 4, "d")], "k int, n int, site string")
    found = {r["value"]: r["ordinal"] for r in profile.category_domain(df, ["site"], ["k", "n"]).collect()}
    assert found == {"b": 0, "c": 1, "d": 2, "a": 3}
