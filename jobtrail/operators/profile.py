"""Profiles of any table: group sizes, numeric statistics, value counts, kinds and domains.

These are the statistics a column explorer shows before drawing its axes.  They are
generic: every operator takes the table and the names of its group and feature columns.
Features are brought into one long (group, feature, value) table with ``unpivot``, so
each statistic is a single grouped aggregation that Spark computes partially on every
partition.  For the exact median a sketch finds out between which values it lies, and running
counts over these (see ``ordering``) lead to it, so neither a group nor a value that holds most
rows fills one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from jobtrail.functions.columns import epoch_micros, ts_text
from jobtrail.operators.ordering import rank_within, with_global_position, with_running_total
from jobtrail.session import cut_lineage

BROADCAST_GROUPS = 100_000  # a group's bracket takes some tens of bytes and its key
CROWDED_AT = 26  # A text axis with this many distinct values or more is too crowded to label.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?$"


def as_text(df: DataFrame, name: str) -> Column:
    """A column's values as text: integers plain, timestamps to the microsecond, dates ISO."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return ts_text(c)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def as_number(df: DataFrame, name: str) -> Column:
    """A numeric or time column as a double (times as microseconds since 1970)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return epoch_micros(F.col(name)).cast("double")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(name).cast("double")
    return F.col(name).cast("double")


def _long_values(df: DataFrame, group_col: str | None, cols: list[str], value: callable) -> DataFrame:
    """Rows of (group, feature, value), one per input row and feature."""
    ids = [F.col(group_col)] if group_col else []
    pairs = F.array(*[F.struct(F.lit(c).alias("f"), value(c).alias("v")) for c in cols])
    return df.select(*ids, F.explode(pairs).alias("_p")).select(
        *([group_col] if group_col else []), F.col("_p.f").alias("feature"), F.col("_p.v").alias("value")
    )


def group_sizes(df: DataFrame, group_col: str = "status", within: str | None = None) -> DataFrame:
    """Rows per group, ranked (1 = most rows, ties to the smaller group value).

    min_rows and max_rows, the smallest and largest group, repeat on every row.  With
    ``within`` (for instance a cohort column) groups are ranked and compared inside
    each value of that column.  Without it the rank runs over all groups through
    global positions, so no window without partitions is planned.
    """
    if within is not None:
        counts = df.groupBy(within, group_col).agg(F.count(F.lit(1)).alias("rows"))
        w = Window.partitionBy(within).orderBy(F.col("rows").desc(), F.col(group_col).asc_nulls_last())
        whole = Window.partitionBy(within)
        return counts.select(
            within,
            group_col,
            "rows",
            F.row_number().over(w).cast("int").alias("rank"),
            F.min("rows").over(whole).alias("min_rows"),
            F.max("rows").over(whole).alias("max_rows"),
        )
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_global_position(
        counts, [F.col("rows").desc(), F.col(group_col).asc_nulls_last()], name="rank"
    )
    extremes = counts.agg(F.min("rows").alias("min_rows"), F.max("rows").alias("max_rows"))
    return ranked.crossJoin(F.broadcast(extremes)).select(
        group_col, "rows", F.col("rank").cast("int").alias("rank"), "min_rows", "max_rows"
    )


def _bracketed_medians(long: DataFrame, keys: list[str], brackets: DataFrame) -> DataFrame:
    """``brackets`` with ``median_value``, which is null where the middle lies outside ``_low`` to ``_high``.

    Values in the bracket are counted one by one, those below it together; only these counts are sorted.
    """
    few = brackets.count() <= BROADCAST_GROUPS
    named = brackets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_valid", "_low", "_high")
    same_group = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = long.join(F.broadcast(named) if few else named, same_group).where(F.col("value") <= F.col("_high"))
    value = F.when(F.col("value") >= F.col("_low"), F.col("value"))
    counts = inside.groupBy(*keys, "_valid", value.alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    order = [*[F.col(k).asc_nulls_first() for k in keys], F.col("value").asc_nulls_first()]
    placed = with_running_total(counts, order, "_n", "_before")
    starts = placed.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min("_before").alias("_start"))
    start = F.col("_before") - F.col("_start")

    def value_at(place: Column) -> Column:
        return F.max(F.when((start <= place) & (place < start + F.col("_n")), F.col("value")))

    middle = value_at(F.floor((F.col("_valid") - 1) / 2)) + value_at(F.floor(F.col("_valid") / 2))
    medians = placed.join(starts, same_group).groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    return brackets.join(medians.agg((middle / 2).alias("median_value")), same_group, "left").select(*brackets.columns, "median_value")


def _stats_with_exact_median(long: DataFrame, keys: list[str], accuracy: int = 10_000, margin: float = 3.0) -> DataFrame:
    """Rows, bounds, mean, sample deviation and exact median (the middle value, or the mean of two) per ``keys``.

    A quantile sketch of each group, made with the other statistics, brackets the middle by ``margin`` times its
    rank error of ``1 / accuracy``.  Then only the few values in the bracket are counted and sorted.  Should a middle lie outside,
    that group's values are all counted.  Nulls count as rows only.
    """
    ends = [max(0.0, 0.5 - margin / accuracy), min(1.0, 0.5 + margin / accuracy)]
    held = long.persist(StorageLevel.MEMORY_AND_DISK)  # read for the sketches and for the counts
    try:
        stats = held.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("_valid"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.percentile_approx("value", F.array(*[F.lit(e) for e in ends]), accuracy).alias("_ends"),
        )
        # In a group of few rows the two middle values may lie further apart than the sketch's ranks.
        small = F.col("_valid") <= accuracy
        low, high = F.when(small, F.col("min_value")).otherwise(F.col("_ends")[0]), F.when(small, F.col("max_value")).otherwise(F.col("_ends")[1])
        stats = cut_lineage(stats.select("*", low.alias("_low"), high.alias("_high")))
        found = _bracketed_medians(held, keys, stats)
        missed = F.col("median_value").isNull() & (F.col("_valid") > 0)
        if found.where(missed).head(1):
            whole = found.where(missed).drop("median_value").withColumn("_low", F.col("min_value")).withColumn("_high", F.col("max_value"))
            found = found.where(~missed).union(_bracketed_medians(held, keys, cut_lineage(whole)))
    finally:
        held.unpersist()
    return found


def group_numeric_stats(
    df: DataFrame,
    group_col: str = "status",
    cols: list[str] | None = None,
    nulls_as_zero: bool = True,
    approximate_median: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group and numeric feature: rows, min, mean, max, median and sample deviation.

    NULL counts as 0 (``nulls_as_zero``); a one-row group has a NULL deviation.  With
    ``approximate_median`` the median comes from a mergeable quantile sketch alone:
    one pass, rank error about ``rows / accuracy``.
    """
    cols = cols or ["duration_hours", "status_level", "attempt"]

    def value(c: str) -> Column:
        v = as_number(df, c)
        return F.coalesce(v, F.lit(0.0)) if nulls_as_zero else v

    long = _long_values(df, group_col, cols, value)
    keys = [group_col, "feature"]
    if approximate_median:
        stats = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.percentile_approx("value", 0.5, accuracy).alias("median_value"),
        )
    else:
        stats = _stats_with_exact_median(long, keys)
    return stats.select(
        *keys, "rows", "min_value", "mean_value", "max_value", "median_value", "stddev_value"
    )


def group_value_counts(df: DataFrame, group_col: str = "status", cols: list[str] | None = None) -> DataFrame:
    """Per group, feature and value (NULL is a value): rows and rank, most frequent first.

    Ties go to the smaller value, NULL last.  Counts are two-phase aggregates; the rank
    comes from global positions, so a feature with very many distinct values (host
    names, say) is ranked across many tasks.
    """
    cols = cols or ["site", "host", "final_status", "is_scout", "sequence", "error_signature"]
    long = _long_values(df, group_col, cols, lambda c: as_text(df, c))
    counts = long.groupBy(group_col, "feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    return rank_within(
        counts, [group_col, "feature"], [F.col("rows").desc(), F.col("value").asc_nulls_last()]
    )


def infer_column_kinds(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Classify each column's text as 'number', 'date' or 'string'.

    A column is a number when every non-NULL value is a plain decimal number, else a
    date when every non-NULL value is a date or timestamp in ISO form, else a string;
    an all-NULL column is a string.  One aggregate row of three counts per column.
    """
    cols = cols or df.columns
    aggs = []
    for i, c in enumerate(cols):
        text = as_text(df, c)
        is_date = text.rlike(DATE_PATTERN) & F.try_to_timestamp(text).isNotNull()
        aggs += [
            F.count(text).alias(f"_n{i}"),
            F.count(F.when(text.rlike(NUMBER_PATTERN), 1)).alias(f"_num{i}"),
            F.count(F.when(is_date, 1)).alias(f"_date{i}"),
        ]
    counts = df.agg(*aggs)

    def kind(i: int) -> Column:
        n = F.col(f"_n{i}")
        return (
            F.when((n > 0) & (F.col(f"_num{i}") == n), F.lit("number"))
            .when((n > 0) & (F.col(f"_date{i}") == n), F.lit("date"))
            .otherwise(F.lit("string"))
        )

    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), kind(i).alias("kind")) for i, c in enumerate(cols)])
    return counts.select(F.explode(rows).alias("_r")).select("_r.column_name", "_r.kind")


def apply_column_kinds(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Cast text columns by their inferred kind: numbers to double, dates to timestamps.

    ``kinds`` maps column names to 'number', 'date' or 'string', for instance the
    collected result of ``infer_column_kinds`` (one row per column, so it is small).
    """
    def typed(c: str) -> Column:
        kind = kinds.get(c, "string")
        if kind == "number":
            return F.col(c).try_cast("double").alias(c)
        if kind == "date":
            return F.try_to_timestamp(F.col(c).cast("string")).cast("timestamp_ntz").alias(c)
        return F.col(c)

    return df.select(*[typed(c) for c in df.columns])


TEXT_FEATURES = ["status", "site", "host", "final_status", "is_scout", "sequence", "error_signature"]


def _feature_list(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")


def column_cardinality(df: DataFrame, cols: list[str] | None = None, max_values: int = CROWDED_AT - 1) -> DataFrame:
    """Exact distinct non-NULL values per text column, and whether the axis is crowded.

    A column is crowded when it has more than ``max_values`` distinct values.

    Distinct (feature, value) pairs are found first, partially on every partition, and
    then counted per feature, so no single feature's values meet in one task.
    """
    cols = cols or TEXT_FEATURES
    long = _long_values(df, None, cols, lambda c: as_text(df, c)).where(F.col("value").isNotNull())
    counts = long.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = _feature_list(df, cols).join(counts, "feature", "left").select(
        "feature", F.coalesce(F.col("distinct_values"), F.lit(0).cast("long")).alias("distinct_values")
    )
    return out.withColumn("crowded", F.col("distinct_values") > max_values)


def column_cardinality_approx(
    df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01, max_values: int = CROWDED_AT - 1
) -> DataFrame:
    """Distinct values per text column from HyperLogLog++ sketches, in one pass.

    Values are unpivoted and sketched per feature, so each aggregation row holds one
    sketch; partial sketches merge across partitions and no value list is ever built.
    """
    cols = cols or TEXT_FEATURES
    long = _long_values(df, None, cols, lambda c: as_text(df, c))
    sketched = long.groupBy("feature").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    out = _feature_list(df, cols).join(sketched, "feature", "left").select(
        "feature", F.coalesce(F.col("approx_distinct"), F.lit(0).cast("long")).alias("approx_distinct")
    )
    return out.withColumn("crowded", F.col("approx_distinct") > max_values)


def column_ranges(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with ``<col>_min`` and ``<col>_max`` for each numeric or time column."""
    cols = cols or ["status_ts", "duration_hours", "status_level", "attempt"]
    return df.agg(*[e for c in cols for e in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))])


def category_domain(df: DataFrame, cols: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values of each text column, numbered 0.. by first appearance.

    The first appearance is the smallest ``order`` key among the value's rows.  The key's first column is
    compared alone at first, so that whole keys are only built for the few rows that start with its smallest
    value.  Values are then numbered inside each feature through global positions, so no feature's values have to
    meet in one task.
    """
    cols = cols or ["status", "site", "final_status"]
    order = order or ["job_id", "status_ts", "status", "host", "site", "end_ts"]
    key = F.struct(*[F.col(c) for c in order])
    pairs = F.array(*[F.struct(F.lit(c).alias("f"), as_text(df, c).alias("v")) for c in cols])
    long = df.select(key.alias("_k"), F.explode(pairs).alias("_p")).select(
        F.col("_p.f").alias("feature"), F.col("_p.v").alias("value"), "_k"
    )
    long = long.where(F.col("value").isNotNull())
    lead = F.col(f"_k.{order[0]}")
    # Nulls come first in the order, but a minimum passes over them.
    least = F.when(~F.bool_or(lead.isNull()), F.min(lead))
    leads = cut_lineage(long.groupBy(F.col("feature").alias("_f"), F.col("value").alias("_v")).agg(least.alias("_lead")))
    few = leads.count() <= BROADCAST_GROUPS
    starts = (F.col("feature") == F.col("_f")) & (F.col("value") == F.col("_v")) & lead.eqNullSafe(F.col("_lead"))
    firsts = long.join(F.broadcast(leads) if few else leads, starts).groupBy("feature", "value").agg(F.min("_k").alias("_first"))
    ranked = rank_within(firsts, ["feature"], [F.col("_first").asc()], name="_rank")
    return ranked.select("feature", "value", (F.col("_rank") - 1).cast("int").alias("ordinal"))
