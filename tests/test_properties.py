"""Laws the results must obey, tolerance checks for sketches, resumable streams and plan shape."""

from __future__ import annotations

import math
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobtrail.operators import  timeline
from jobtrail.plans import runs
from jobtrail.sources import readers
from jobtrail.sources.schemas import  STATUS_LOG_SCHEMA, STATUS_LOG_TABLE
from rows import at


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_durations_sum_to_lifetime(spark, small_dir):
    tl = runs.job_timeline(spark, small_dir)
    sums = tl.groupBy("job_id").agg(F.sum("duration_hours").alias("s"))
    life = timeline.job_lifetimes(tl).join(sums, "job_id")
    bad = life.where(F.abs(F.col("s") - F.col("lifetime_hours")) > 1e-9).count()
    assert bad == 0


def test_level_points_at_status(spark, small_dir):
    paths = runs.status_paths(spark, small_dir).select("job_id", "path")
    levels = runs.status_levels(spark, small_dir).join(paths, "job_id")
    assert levels.where(F.element_at("path", F.col("status_level") + 1) != F.col("status")).count() == 0


def test_site_join_keeps_row_count(spark, small_dir):
    assert runs.timeline_with_site_efficiency(spark, small_dir).count() == runs.job_timeline(spark, small_dir).count()


def test_shuffled_and_repartitioned_input_changes_nothing(spark, small_dir):
    log = readers.status_log_from_dir(spark, small_dir)
    jobs = readers.jobs_from_dir(spark, small_dir)
    a = timeline.job_timeline(log, jobs)
    b = timeline.job_timeline(log.repartition(7, "host").orderBy(F.rand(5)), jobs.repartition(3))
    assert _rows(a) == _rows(b)


def _within_rank(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_quantile_sketches_within_tolerance(spark, small_dir):
    tl = runs.job_timeline(spark, small_dir).select("task_id", "status", "duration_hours").toPandas()
    got = runs.status_duration_quantiles_approx(spark, small_dir).toPandas()
    groups = {k: list(g["duration_hours"]) for k, g in tl.groupby(["task_id", "status"])}
    for r in got.itertuples():
        values = groups[(r.task_id, r.status)]
        assert r.rows == len(values)
        assert _within_rank(values, r.p50_hours, 0.5)
        assert _within_rank(values, r.p90_hours, 0.9)


def test_approximate_median_and_distinct_counts(spark, small_dir):
    exact = runs.group_numeric_stats(spark, small_dir).toPandas().set_index(["status", "feature"])
    approx = runs.group_numeric_stats_approx(spark, small_dir).toPandas().set_index(["status", "feature"])
    tl = runs.job_timeline(spark, small_dir).toPandas()
    for (status, feature), r in approx.iterrows():
        values = tl.loc[tl["status"] == status, feature].fillna(0).astype(float).tolist()
        assert _within_rank(values, r["median_value"], 0.5)
        for c in ["rows", "min_value", "max_value"]:
            assert r[c] == exact.loc[(status, feature), c]
    card = runs.column_cardinality(spark, small_dir).toPandas().set_index("feature")
    for r in runs.column_cardinality_approx(spark, small_dir).collect():
        want = card.loc[r["feature"], "distinct_values"]
        assert abs(r["approx_distinct"] - want) <= 0.05 * want


def _modes_of(assigned: pd.DataFrame, features: list[str]) -> dict[int, tuple]:
    def key(v):
        return (0, 0) if v is None or (isinstance(v, float) and math.isnan(v)) else (1, v)

    centres = {}
    for cluster, g in assigned.groupby("cluster"):
        centre = []
        for f in features:
            weights: dict = {}
            for v, w in zip(g[f], g["weight"]):
                v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
                weights[v] = weights.get(v, 0) + w
            centre.append(min(weights, key=lambda v: (-weights[v], key(v))))
        centres[cluster] = tuple(centre)
    return centres


def _split(df, folder: str, parts: int, first: int, last: int) -> None:
    placed = df.withColumn("_p", F.pmod(F.xxhash64("job_id", "status_ts", "host"), F.lit(parts)))
    for p in range(first, last):
        placed.where(F.col("_p") == p).drop("_p").write.mode("append").parquet(folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_plans_no_python_and_one_shuffle_per_side(spark, small_dir):
    plan = _plan(runs.job_timeline(spark, small_dir))
    assert "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(job_id") <= 2
    assert plan.count("Exchange") <= 2


def test_site_counts_never_pair_every_task_with_every_job(spark, small_dir):
    plan = _plan(runs.site_efficiency(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_cohort_strings_round_trip_to_the_exploration_rows(spark, small_dir):
    exploration = runs.task_exploration(spark, small_dir)
    strings = runs.cohort_string_export(spark, small_dir)
    names = [c for c in exploration.columns if c != "cohort"]
    typed = strings.select(
        "cohort",
        *[F.col("data")[i].cast(exploration.schema[n].dataType).alias(n) for i, n in enumerate(names)],
    )
    assert _rows(typed) == _rows(exploration)


def _split_jobs(df, folder: str, parts: int, first: int, last: int) -> None:
    placed = df.withColumn("_p", F.pmod(F.xxhash64("job_id"), F.lit(parts)))
    for p in range(first, last):
        placed.where(F.col("_p") == p).drop("_p").write.mode("append").parquet(folder)


def test_large_archive_joins_by_sort_merge_and_windows_reuse_its_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(runs.job_timeline(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert plan.count("Exchange") == 2
