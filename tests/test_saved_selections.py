"""Selections saved earlier, combined and narrowed."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from jobtrail.operators import selection
from jobtrail.plans import runs


@pytest.fixture(scope="module")
def folder() -> str:
    return tempfile.mkdtemp(prefix="jobtrail-selections-")


def counted(df) -> Counter:
    return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


def test_saved_selections_and_a_search_equal_one_combined_filter(spark, odd_dir, folder):
    tl = runs.job_timeline(spark, odd_dir)
    long, failed = "duration_hours >= 0.5", "final_status = 'failed'"
    selection.save_selection(tl.where(long), folder, "long")
    selection.save_selection(tl.where(failed).select(*reversed(tl.columns)), folder, "failed")
    both = selection.narrow_selections(spark, folder, ["long", "failed"], "northbridge")
    want = counted(selection.search_rows(tl.where(f"{long} and {failed}"), "northbridge"))
    assert want and counted(both) == want and both.columns == tl.columns
    assert counted(selection.narrow_selections(spark, folder, ["failed", "long", "failed"], "northbridge")) == want
    assert counted(selection.narrow_selections(spark, folder, ["long"])) == counted(tl.where(long))


def test_rows_come_out_as_often_as_in_the_selection_with_the_fewest(spark, folder):
    schema = "id long, name string"
    for name, rows in {
        "three": [(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")],
        "two": [(1, "a")] * 2 + [(2, None)] * 4 + [(None, None)],
        "one": [(1, "a"), (2, None), (2, None), (2, None)],
    }.items():
        selection.save_selection(spark.createDataFrame(rows, schema), folder, name)
    assert counted(selection.narrow_selections(spark, folder, ["three", "two"])) == {(1, "a"): 2, (2, None): 2}
    assert counted(selection.narrow_selections(spark, folder, ["three", "one", "two"])) == {(1, "a"): 1, (2, None): 2}


def test_unknown_taken_and_unfit_names_are_errors(spark, folder):
    df = spark.createDataFrame([(1,)], "id long")
    selection.save_selection(df, folder, "taken")
    with pytest.raises(Exception, match="(?i)exists"):
        selection.save_selection(df, folder, "taken")
    with pytest.raises(Exception, match="never-saved"):
        selection.narrow_selections(spark, folder, ["taken", "never-saved"])
    for names in ([], ["../taken"], [""]):
        with pytest.raises(ValueError):
            selection.narrow_selections(spark, folder, names)
