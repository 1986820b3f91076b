"""Ordered views of a table: global positions, the ordered timeline and report pages.

A position over a whole table must not be computed by a window without partitions,
which would move every row into one task.  ``with_global_position`` instead
range-partitions the rows on the order, sorts each partition, numbers rows inside
their partition, and adds the row count of all earlier partitions.  Only one row per
partition (a few hundred, a proven bound) is combined on one side of a broadcast join.
The numbered rows are written once to the shared checkpoint folder, so a lost
executor cannot make the per-partition counts and the rows disagree.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.timeline import timeline_order
from jobtrail.session import cut_lineage, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` with a 1-based BIGINT ``name`` giving each row's place in ``order``.

    Rows that tie on every order key take adjacent positions in an arbitrary order.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    # Range partitioning samples its input before shuffling it; holding the input
    # keeps that from computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered = cut_lineage(
            source.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
        )
    finally:
        source.unpersist()
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(pid, _LOCAL_BITS)
    sizes = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = numbered.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid", "inner")
    return joined.select(
        (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS) + 1).alias(name),
        *[F.col(c) for c in df.columns],
    )


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows before it in ``order``, which has no ties.

    Totals run within range partitions; those of the partitions before are added, one row each.
    """
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = source.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
        placed = cut_lineage(ranges.withColumn("_pid", F.spark_partition_id()))
    finally:
        source.unpersist()
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    offsets = offsets.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return placed.withColumn("_inside", total).join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_offset") + F.col("_inside")).alias(name)
    )


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based INT ``name`` ranking rows in ``order`` inside each ``keys`` group.

    Rows are numbered globally in (keys, order); a row's rank is its position minus the
    first position of its group.  A group with many rows is spread over many tasks
    instead of filling one window partition.
    """
    group_order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = with_global_position(df, [*group_order, *order], name="_rank_pos")
    firsts = numbered.groupBy(*keys).agg(F.min("_rank_pos").alias("_rank_first"))
    renamed = firsts.select(*[F.col(k).alias(f"_rank_key{i}") for i, k in enumerate(keys)], "_rank_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_rank_key{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(renamed, cond, "inner")
    rank = (F.col("_rank_pos") - F.col("_rank_first") + 1).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(name))


def timeline_row_order() -> list[Column]:
    """job_id, then the job's own row order; the end breaks ties of repeated rows."""
    return [F.col("job_id").asc(), *timeline_order(), F.col("end_ts").asc_nulls_first()]


def ordered_timeline(timeline: DataFrame) -> DataFrame:
    """Every timeline row with its 1-based position in job, time and status order."""
    return with_global_position(timeline, timeline_row_order())


def sorted_page(
    df: DataFrame,
    order: list[Column] | None = None,
    page: int = 0,
    page_size: int = 50,
) -> DataFrame:
    """Rows ``page * page_size + 1`` to ``(page + 1) * page_size`` of ``df`` in ``order``.

    ``order`` defaults to the longest duration first; the timeline order breaks ties.
    Only the first ``(page + 1) * page_size`` rows are kept on each partition (a top-k),
    so the numbering window sees a number of rows fixed by the page, not by the data.
    """
    order = order if order is not None else [F.col("duration_hours").desc_nulls_last()]
    full = [*order, *timeline_row_order()]
    top = df.orderBy(*full).limit((page + 1) * page_size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*full)).cast("long"))
    return numbered.where(F.col("position") > page * page_size).select("position", *df.columns)


# Reference SQL (DuckDB dialect); the timeline statement is in the timeline module.

ORDER_SQL = (
    "job_id ASC, status_ts ASC NULLS FIRST, status ASC NULLS FIRST, host ASC NULLS FIRST, "
    "site ASC NULLS FIRST, end_ts ASC NULLS FIRST"
)

SORTED_PAGE_PAGE = 3
SORTED_PAGE_SIZE = 50


def sorted_page_sql(timeline_sql: str, page: int = SORTED_PAGE_PAGE, page_size: int = SORTED_PAGE_SIZE) -> str:
    return f"""
WITH timeline AS ({timeline_sql}),
numbered AS (
    SELECT row_number() OVER (ORDER BY duration_hours DESC NULLS LAST, {ORDER_SQL}) AS position, *
    FROM timeline
)
SELECT * FROM numbered
WHERE position > {page * page_size} AND position <= {(page + 1) * page_size}
"""
