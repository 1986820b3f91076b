"""Searches by a dictionary of cells against searches of every row."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pytest

from jobtrail.operators import cells, selection

ROWS = [(k, ["failed", "Finished", None, "a.b"][k % 4], ["north", "NORTH-2", "süd"][k % 3], None, k % 2 == 0) for k in range(120)]
SCHEMA = "matched0 int, value string, column string, empty string, row boolean"  # names that the search uses inside


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_finds_the_rows_that_a_search_of_every_row_finds(spark, monkeypatch, broadcast):
    monkeypatch.setattr(cells, "BROADCAST_VALUES", broadcast)
    folder = os.path.join(tempfile.mkdtemp(prefix="jobtrail-cells-"), "cells")
    df = spark.createDataFrame([*ROWS, ROWS[0]], SCHEMA)
    cells.save_cells(df, folder)
    for search in ("", "fail", "FAIL  north", "^1.$ SÜD", "a.b true", "nothing", "^7$", "failed.*north"):
        want = selection.search_patterns(df, search).collect()
        assert sorted(map(str, cells.search_cells(spark, folder, search).collect())) == sorted(map(str, want)), search


def test_each_repeated_value_is_tried_once(spark, capsys):
    folder = os.path.join(tempfile.mkdtemp(prefix="jobtrail-cells-"), "cells")
    cells.save_cells(spark.createDataFrame(ROWS, SCHEMA).drop("matched0"), folder)
    assert spark.read.parquet(f"{folder}/values").count() == 3 + 3 + 2  # and none for the column without values
    capsys.readouterr()
    cells.search_cells(spark, folder, "fail north").explain()
    assert set(re.findall(r"RLIKE\((?:cast\()?(\w+)#", capsys.readouterr().out)) == {"cell2"}  # the column without values


def test_the_dictionary_is_made_without_copying_rows_for_each_cell(spark, monkeypatch):
    def refuse(*columns):
        raise AssertionError("a row is copied for each of its cells")

    folder = os.path.join(tempfile.mkdtemp(prefix="jobtrail-cells-"), "cells")
    df = spark.createDataFrame([(datetime(2026, 4, 1, 0, 0, k % 3), float(k % 2), k % 4) for k in range(40)], "at timestamp_ntz, part double, n long")
    with monkeypatch.context() as patched:
        patched.setattr(cells.F, "explode", refuse)
        cells.save_cells(df, folder)
    assert spark.read.parquet(f"{folder}/values").count() == 3 + 2 + 4
    for search in ("00:00:0[12]", "0.0 ^3$", "2026 1"):
        assert cells.search_cells(spark, folder, search).count() == selection.search_patterns(df, search).count(), search


def test_empty_tables_have_no_rows(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="jobtrail-cells-"), "cells")
    cells.save_cells(spark.createDataFrame([], SCHEMA), folder)
    assert cells.search_cells(spark, folder, "x y").collect() == []
