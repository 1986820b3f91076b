"""Exact medians where one value makes up most rows."""

from __future__ import annotations

import random
import statistics

import pytest

from jobtrail.operators import profile
from jobtrail.operators.ordering import with_running_total
from jobtrail.operators.profile import group_numeric_stats


def test_common_values_and_nulls(spark):
    values = {"a": [5.0] * 900 + [float(n) for n in range(100)], "b": [1.0, 4.0, None], "c": [None], "d": [3.0]}
    df = spark.createDataFrame([(g, v) for g, some in values.items() for v in some], "g string, v double")
    rows = {r["g"]: r for r in group_numeric_stats(df, "g", ["v"], nulls_as_zero=False).collect()}
    for group, some in values.items():
        known = [v for v in some if v is not None]
        assert rows[group]["rows"] == len(some)
        assert rows[group]["median_value"] == (statistics.median(known) if known else None)
        assert rows[group]["stddev_value"] == (pytest.approx(statistics.stdev(known)) if len(known) > 1 else None)


@pytest.mark.parametrize("accuracy, margin", [(100, 3.0), (10, 0.0), (10_000, 3.0)])
def test_medians_inside_and_outside_the_bracket(spark, accuracy, margin):
    # A coarse sketch without a margin misses the middle of some groups, whose values are then all counted.
    draw = random.Random(4)
    values = {g: [round(draw.gauss(g, 50), 1) for _ in range(300 + g)] for g in range(12)}
    df = spark.createDataFrame([(g, v) for g, some in values.items() for v in some], "g int, value double")
    rows = profile._stats_with_exact_median(df.repartition(5), ["g"], accuracy, margin).collect()
    assert {r["g"]: r["median_value"] for r in rows} == {g: pytest.approx(statistics.median(some)) for g, some in values.items()}


def test_only_values_near_the_middle_are_sorted(spark, monkeypatch):
    counted = []

    def noted(df, *args):
        counted.append(df.count())
        return with_running_total(df, *args)

    monkeypatch.setattr(profile, "with_running_total", noted)
    df = spark.range(50_001).selectExpr("'a' AS g", "cast(id * 7919 % 50001 AS double) AS v")
    assert group_numeric_stats(df, "g", ["v"]).first()["median_value"] == 25_000
    assert len(counted) == 1 and counted[0] < 100


def test_running_total(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS n")
    rows = with_running_total(df, [df["id"]], "n", "before").orderBy("id").collect()
    assert [r["before"] for r in rows] == [sum(k % 7 for k in range(i)) for i in range(1000)]
