"""Pages of a sorted table of any depth, from an order that is stored once.

Sorting for one page costs as much as the rows before it.  So the sorted rows are written in ranges, each in
a folder of its own, together with an index of how many rows every range holds.  A page then reads the index and
the one or two ranges in which it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.session import cut_lineage

RANGE_ROWS = 1_000_000  # a range has about so many


def save_order(df: DataFrame, order: list[Column], folder: str, range_rows: int = RANGE_ROWS) -> None:
    """Write the rows of ``df``, sorted by ``order``, to ``folder``, which must not hold an order yet.

    Rows that tie on ``order`` keep the places that they get here.
    """
    rows = cut_lineage(df)  # counted, sampled and written
    total = rows.count()
    ranges = max(1, -(-total // range_rows))
    placed = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    number = F.shiftright("_id", 33)
    placed = placed.select(*df.columns, number.alias("_range"), (F.col("_id") - F.shiftleft(number, 33) + 1).alias("_place"))
    # Without rows there are no folders to tell the columns from, so one plain file does.
    (placed.write.partitionBy("_range") if total else placed.write).parquet(f"{folder}/rows")
    stored = df.sparkSession.read.parquet(f"{folder}/rows")
    stored.groupBy("_range").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/index")


def stored_page(spark: SparkSession, folder: str, page: int, page_size: int = 50) -> DataFrame:
    """Rows ``page * page_size + 1`` to ``(page + 1) * page_size`` of a stored order, with their ``position``.

    Negative pages count from the end: -1 is the last one, which may not be full.  A page beyond the end has no rows.
    """
    index = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/index").collect())  # a row per range
    total = sum(n for _, n in index)
    if page < 0:
        page += -(-total // page_size)
    first, last = page * page_size, (page + 1) * page_size
    inside, position, before = F.lit(False), F.lit(None).cast("long"), 0
    for number, n in index:
        if page >= 0 and before < last and before + n > first:
            here = F.col("_range") == number
            inside |= here & F.col("_place").between(first - before + 1, last - before)
            position = F.when(here, F.col("_place") + before).otherwise(position)
        before += n
    rows = spark.read.parquet(f"{folder}/rows")
    columns = [c for c in rows.columns if c not in ("_range", "_place")]
    return rows.where(inside).select(position.alias("position"), *columns)
