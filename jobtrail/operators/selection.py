"""Selections over any table: column choice, ranges, category spans, searches and scaling.

These are the filters of a column explorer expressed as DataFrame predicates.  Each is a
single ``where`` on plain columns, so predicates on stored columns reach the Parquet
scan, and combinations run as one linear pass instead of matching selections row by row.
Every predicate works on the same row; NULL never matches a range or a pattern.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators.profile import as_number, as_text, category_domain

DEFAULT_SHOWN = 5  # Columns shown when no names are chosen.


def select_features(
    df: DataFrame, mode: str = "show", names: list[str] | None = None, strict: bool = True
) -> DataFrame:
    """Keep (``show``) or drop (``hide``) columns by name, in table order; ``none`` keeps all.

    ``show`` matches names exactly, or by substring in either direction when not
    ``strict``; without names it keeps the first five columns.  ``hide`` drops every
    column whose name contains one of the names.
    """
    cols = df.columns
    if mode == "none":
        kept = cols
    elif mode == "show":
        if not names:
            kept = cols[:DEFAULT_SHOWN]
        elif strict:
            kept = [c for c in cols if c in names]
        else:
            kept = [c for c in cols if any(n in c or c in n for n in names)]
    elif mode == "hide":
        kept = [c for c in cols if not any(n in c for n in (names or []))]
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'show', 'hide' or 'none'")
    return df.select(*kept)


def _true() -> Column:
    return F.lit(True)


def range_predicate(df: DataFrame, ranges: dict[str, tuple]) -> Column:
    """Every column inside its inclusive range; bounds are cast to the column's type."""
    preds = []
    for name, (lo, hi) in ranges.items():
        dtype = df.schema[name].dataType
        preds.append(F.col(name).between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype)))
    return reduce(lambda a, b: a & b, preds, _true())


def range_filter(df: DataFrame, ranges: dict[str, tuple] | None = None) -> DataFrame:
    """Rows inside all the ranges, ends included; with no ranges, every row."""
    return df.where(range_predicate(df, ranges or {}))


def category_range_filter(
    df: DataFrame, column: str, lo: int, hi: int, order: list[str] | None = None
) -> DataFrame:
    """Rows whose ``column`` value has a first-appearance ordinal in ``[lo, hi]``.

    The kept values are a span of the column's domain, at most one row per distinct
    value; the rows are kept by a left semi join on it, which Spark broadcasts when the
    domain is measured small.
    """
    domain = category_domain(df, [column], order).where(F.col("ordinal").between(lo, hi))
    kept = domain.select(F.col("value").alias(column))
    return df.join(kept, column, "left_semi").select(*df.columns)


def search_predicate(df: DataFrame, patterns: dict[str, str]) -> Column:
    """Each column's text matches its regular expression somewhere, ignoring case."""
    preds = [as_text(df, c).rlike("(?i)" + p) for c, p in patterns.items()]
    return reduce(lambda a, b: a & b, preds, _true())


def search_columns(df: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Rows where every chosen column matches its own pattern, ignoring case."""
    return df.where(search_predicate(df, patterns or {}))


def search_rows(df: DataFrame, search: str) -> DataFrame:
    """Rows where each space-separated term occurs, ignoring case, in some cell.

    Terms are plain text, not patterns.  All cells are compared as text in one array,
    so each term costs one ``exists`` over the row.
    """
    cells = F.array(*[F.lower(as_text(df, c)) for c in df.columns])

    def contains(term: str):
        return lambda cell: F.instr(cell, term) > 0

    preds = [F.exists(cells, contains(t.lower())) for t in search.split()]
    return df.where(reduce(lambda a, b: a & b, preds, _true()))


def cell_matches(text: Column, pattern: str) -> Column:
    """Whether ``pattern`` matches part of a cell's text, ignoring case; NULL matches nothing."""
    return F.coalesce(text.rlike("(?iu)" + pattern), F.lit(False))


def search_patterns(df: DataFrame, search: str) -> DataFrame:
    """Rows where each of the regular expressions in ``search`` matches part of some cell, ignoring case.

    Spaces separate the expressions.  Different ones may match different cells, but none matches across
    two.  An empty search keeps every row; an invalid expression is an error.
    """

    def matches(pattern: str) -> Column:
        return reduce(lambda a, b: a | b, [cell_matches(as_text(df, c), pattern) for c in df.columns])

    return df.where(reduce(lambda a, b: a & b, [matches(p) for p in search.split(" ") if p], _true()))


def intersect_selections(
    df: DataFrame, ranges: dict[str, tuple] | None = None, patterns: dict[str, str] | None = None
) -> DataFrame:
    """Rows that pass the range filters and the column search on the same row."""
    return df.where(range_predicate(df, ranges or {}) & search_predicate(df, patterns or {}))


def _selection_path(folder: str, name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(f"{name!r} cannot name a selection; use letters, digits, '_' and '-'")
    return f"{folder.rstrip('/')}/{name}"


def save_selection(df: DataFrame, folder: str, name: str) -> None:
    """Keep the rows of ``df`` under ``name`` in ``folder``, as they are now.  A name that is taken is an error."""
    df.write.option("compression", "zstd").parquet(_selection_path(folder, name))


def narrow_selections(spark: SparkSession, folder: str, names: list[str], search: str = "") -> DataFrame:
    """The rows that all the named saved selections hold and that pass ``search`` (see ``search_rows``).

    Rows are the same if all columns are equal, NULL being equal to NULL; columns are matched by name.  A row comes
    out as often as in the selection that holds it least often.  A name that was never saved is an error.

    The search runs while the selections are read.  However many there are, one shuffle brings equal rows
    together, and copies are counted before it.
    """
    names = list(dict.fromkeys(names))
    if not names:
        raise ValueError("name at least one saved selection")
    saved = [spark.read.parquet(_selection_path(folder, n)) for n in names]
    columns = saved[0].columns
    for name, df in zip(names, saved):
        if sorted(df.columns) != sorted(columns):
            raise ValueError(f"selection {name!r} has other columns than {names[0]!r}")
    found = [search_rows(df.select(columns), search) for df in saved]
    if len(found) == 1:
        return found[0]
    held = reduce(lambda a, b: a.union(b), [df.withColumn("_selection", F.lit(i)) for i, df in enumerate(found)])
    times = F.least(*[F.count_if(F.col("_selection") == i) for i in range(len(found))])
    common = held.groupBy(*columns).agg(times.alias("_times")).where("_times > 0")
    return common.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(columns)


def scale_features(
    df: DataFrame,
    numeric: list[str] | None = None,
    category: str = "site",
    keep: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """Put features on a 0 to 1 axis: numbers and times linearly, categories evenly.

    A number is ``(x - min) / (max - min)``, 0.5 when all values are equal; a category
    is ``ordinal / (n - 1)`` over its first-appearance order, 0.5 when it has one
    value.  NULL stays NULL.  Bounds are one aggregate row joined by broadcast.
    """
    numeric = numeric or ["duration_hours", "status_ts", "status_level"]
    keep = keep or ["job_id", "status_ts", "status", "host", "site"]
    bounds = df.agg(
        *[e for i, c in enumerate(numeric) for e in (F.min(as_number(df, c)).alias(f"_lo{i}"), F.max(as_number(df, c)).alias(f"_hi{i}"))]
    )
    domain = category_domain(df, [category], order).select(
        F.col("value").alias("_cat"), "ordinal"
    )
    size = domain.agg(F.count(F.lit(1)).alias("_n"))
    rows = (
        df.crossJoin(F.broadcast(bounds))
        .crossJoin(F.broadcast(size))
        .join(domain, F.col(category) == F.col("_cat"), "left")
    )

    def scaled(i: int, c: str) -> Column:
        x, lo, hi = as_number(df, c), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return (
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.5))
            .otherwise((x - lo) / (hi - lo))
        )

    cat = (
        F.when(F.col("ordinal").isNull(), F.lit(None).cast("double"))
        .when(F.col("_n") == 1, F.lit(0.5))
        .otherwise(F.col("ordinal") / (F.col("_n") - 1))
    )
    return rows.select(
        *keep,
        *[scaled(i, c).alias(f"{c}_scaled") for i, c in enumerate(numeric)],
        cat.alias(f"{category}_scaled"),
    )
