"""Repeated searches in a stored table, by a dictionary of its cells.

Whoever explores a table searches it again and again, and most of its cells repeat: states, sites, hosts,
messages.  So each different value of such columns is stored once beside the rows.  A search tries its patterns
on these values, and rows are then found by comparing cells with the values that matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from jobtrail.operators.profile import as_text
from jobtrail.operators.selection import cell_matches
from jobtrail.session import cut_lineage

REPEATS = 4  # a column whose values occur less often on average gets no dictionary
BROADCAST_VALUES = 100_000
BROADCAST_CHARACTERS = 20_000_000


def _told_apart(df: DataFrame, name: str) -> Column:
    """A column's values, as text only where different values may have the same text or equal ones different texts."""
    return F.col(name) if isinstance(df.schema[name].dataType, (IntegralType, TimestampNTZType, DateType)) else as_text(df, name)


def save_cells(df: DataFrame, folder: str) -> None:
    """Write the rows of ``df`` and the dictionary of their cells to ``folder``, which must not hold any yet.

    The dictionary is made column by column, so that only one is read at a time and each different value is
    turned into text once.
    """
    df.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = df.sparkSession.read.parquet(f"{folder}/rows")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), *[F.approx_count_distinct(_told_apart(rows, c)).alias(f"d{i}") for i, c in enumerate(rows.columns)]).first()
    repeated = [c for i, c in enumerate(rows.columns) if sizes[f"d{i}"] * REPEATS <= sizes["n"]]
    values = rows.sparkSession.createDataFrame([], "column string, value string")
    for c in repeated:
        found = rows.select(_told_apart(rows, c).alias("cell")).where("cell is not null").distinct()
        values = values.union(found.select(F.lit(c), as_text(found, "cell")))
    values.write.parquet(f"{folder}/values")


def search_cells(spark: SparkSession, folder: str, search: str) -> DataFrame:
    """The stored rows that ``search`` finds, the same as ``selection.search_patterns`` does.

    Cells of columns without a dictionary are searched one by one.  The values that match are sent to all tasks if they
    are few and short, and joined by a shuffle otherwise.
    """
    rows, values = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/values")
    patterns = [p for p in search.split(" ") if p]
    if not patterns:
        return rows
    tried = values.select("column", "value", F.array(*[cell_matches(F.col("value"), p) for p in patterns]).alias("matched"))
    hits = cut_lineage(tried.where(F.array_contains("matched", True)))
    size = hits.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("characters")).first()
    small = size["n"] <= BROADCAST_VALUES and size["characters"] <= BROADCAST_CHARACTERS
    known = {r["column"] for r in values.select("column").distinct().collect()}  # at most one row per column
    hit = {r["column"] for r in hits.select("column").distinct().collect()}

    found, tests = rows.select(F.struct("*").alias("row"), *[as_text(rows, c).alias(f"cell{i}") for i, c in enumerate(rows.columns)]), []
    for i, column in enumerate(rows.columns):
        if column in hit:
            matched = hits.where(F.col("column") == column).select(F.col("value").alias(f"cell{i}"), F.col("matched").alias(f"matched{i}"))
            found = found.join(F.broadcast(matched) if small else matched, f"cell{i}", "left")
            tests.append([F.coalesce(F.col(f"matched{i}")[k], F.lit(False)) for k in range(len(patterns))])
        elif column not in known:
            tests.append([cell_matches(F.col(f"cell{i}"), p) for p in patterns])
    every = [reduce(lambda a, b: a | b, [t[k] for t in tests], F.lit(False)) for k in range(len(patterns))]
    return found.where(reduce(lambda a, b: a & b, every)).select("row.*")
