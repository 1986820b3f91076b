"""Deep pages from a stored order, and the longest rows of tasks with many."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import pages, timeline
from rows import at, job_row, jobs_frame, log_frame


def test_every_page_equals_the_sorted_table_and_reads_few_ranges(spark, capsys):
    folder = os.path.join(tempfile.mkdtemp(prefix="jobtrail-order-"), "order")
    rows = [(None if k % 97 == 0 else (k * 7919) % 501, k, "x" if k % 3 else None) for k in range(2003)]
    order = [F.col("a").desc_nulls_last(), F.col("b")]
    pages.save_order(spark.createDataFrame(rows, "a int, b int, c string"), order, folder, range_rows=300)
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    for page in (0, 7, 19, 40, -1, -41, 41, -42):
        found = pages.stored_page(spark, folder, page)
        at_page = page if page >= 0 else page + 41
        expected = want[at_page * 50 : at_page * 50 + 50] if at_page >= 0 else []
        assert [tuple(r) for r in found.orderBy("position").collect()] == [(at_page * 50 + k + 1, *r) for k, r in enumerate(expected)]
        if expected:
            capsys.readouterr()
            found.explain()
            filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
            assert 1 <= filters.count("_range#") <= 2
    empty = f"{folder}-empty"
    pages.save_order(spark.createDataFrame([], "a int, b int"), order, empty)
    assert pages.stored_page(spark, empty, 0).collect() == pages.stored_page(spark, empty, -1).collect() == []
    with pytest.raises(Exception, match="(?i)exists"):
        pages.save_order(spark.createDataFrame(rows, "a int, b int, c string"), order, folder)


def test_large_limits_never_bring_all_rows_of_a_task_together(spark):
    # One made-up task whose 60 jobs log 3,000 changes.
    log = log_frame(spark, [(job, at(step + job * step / 997), f"s{step}", "X", "h") for job in range(60) for step in range(50)])
    rows = timeline.job_timeline(log, jobs_frame(spark, [job_row(job) for job in range(60)]))
    best = timeline.slowest_statuses(rows, limit=1500).select("rank", "job_id", "status", "duration_hours").collect()
    ordered = rows.orderBy(F.desc("duration_hours"), "job_id", "status_ts").limit(1500).collect()
    assert [(r["job_id"], r["status"]) for r in sorted(best, key=lambda r: r["rank"])] == [(r["job_id"], r["status"]) for r in ordered]
    survivors = timeline.best_of_parts(rows, 20, 4)
    parts = survivors.groupBy(F.pmod(F.hash("job_id"), F.lit(4))).count().collect()
    assert len(parts) == 4 and all(r["count"] == 20 for r in parts)
