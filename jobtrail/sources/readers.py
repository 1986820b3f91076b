"""Readers for the status log, the job archive and the task catalogue.

Every reader applies the declared schema.  For Parquet the file's own schema is
checked against the declared one first, so a column that cannot be read as the
declared type stops the job with an error instead of being silently cast or
nulled.  Text formats are read in ``FAILFAST`` mode for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from jobtrail.sources.schemas import (
    JOBS_SCHEMA,
    JOBS_TABLE,
    RETRIES_SCHEMA,
    RETRIES_TABLE,
    STATUS_LOG_SCHEMA,
    STATUS_LOG_TABLE,
    TASKS_SCHEMA,
    TASKS_TABLE,
)

# Physical integer types that widen losslessly into the declared type.
_WIDENS_TO = {
    LongType(): {ByteType(), ShortType(), IntegerType(), LongType()},
    IntegerType(): {ByteType(), ShortType(), IntegerType()},
}


class SchemaMismatchError(ValueError):
    """Raised when an input cannot be read with the declared column types."""


def _check_compatible(found: StructType, declared: StructType, what: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual: DataType | None = by_name.get(field.name)
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif actual != field.dataType and actual not in _WIDENS_TO.get(field.dataType, ()):
            problems.append(
                f"column {field.name} is {actual.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def reading_every_value(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df``, whose ``columns`` are read in every row, whatever is used of them later.

    Spark neither parses nor converts what a query has no use for, so a bad value there would pass
    unnoticed.  The condition holds for every row, but needs all the values; Spark moves no
    other filter below it, since it depends on the partition's number.
    """
    if not columns:
        return df
    used = F.xxhash64(*[F.col(f"`{c}`") for c in columns]) >= F.lit(-(2**63))
    return df.where((F.spark_partition_id() >= 0) & used)


def with_declared_columns(df: DataFrame, schema: StructType, columns: dict[str, str]) -> DataFrame:
    """``df`` with the columns of ``schema``, taken from those that ``columns`` names for them.

    ``columns`` leads from declared names to those of ``df``; case and position do not matter, and what
    it does not name is ignored.  A missing column is an error at once.  A value that cannot be read as
    the declared type, or only with a loss, stops the job, even if its column is not used; it never becomes null.
    """
    found = {c.lower(): c for c in df.columns}
    missing = [f"{f.name} (as {columns.get(f.name)})" for f in schema.fields if columns.get(f.name, "").lower() not in found]
    if missing:
        raise SchemaMismatchError("missing columns: " + ", ".join(missing))

    def read(name: str, declared: DataType) -> F.Column:
        source = found[columns[name].lower()]
        value, kind = F.col(f"`{source}`"), df.schema[source].dataType
        if kind == declared:
            return value.alias(name)
        typed = value.try_cast(declared)
        good = typed.isNotNull()
        if isinstance(kind, NumericType) and not isinstance(declared, StringType):
            good &= typed.try_cast(kind).eqNullSafe(value)
        fault = F.raise_error(F.concat(F.lit(f"column {source} is no {declared.simpleString()}: "), value.cast("string")))
        return F.when(value.isNull() | good, typed).otherwise(fault.cast(declared)).alias(name)

    converted = [f.name for f in schema.fields if df.schema[found[columns[f.name].lower()]].dataType != f.dataType]
    return reading_every_value(df.select([read(f.name, f.dataType) for f in schema.fields]), converted)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: dict[str, str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of another system, whose columns have other names, order or types.

    See ``with_declared_columns``.  CSV files need a header; their values are kept as written.
    """
    opts = dict(options or {})
    if fmt == "csv":
        texts = {"header": "true", "mode": "FAILFAST", "multiLine": "true", "escape": '"'}
        spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        opts = texts | spaces | opts
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**{"dbtable": path, "preferTimestampNTZ": "true"} | opts)
        return with_declared_columns(reader.load(), schema, columns)
    return with_declared_columns(spark.read.options(**opts).format(fmt).load(path), schema, columns)


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` is any Spark source: ``parquet``, ``orc``, ``csv``, ``json`` or ``jdbc``
    (for ``jdbc``, ``path`` is the table name and ``options`` carry the url and the
    partitioning column, bounds and partition count, so the read is split across
    executors).  The result has exactly the declared columns, in declared order.  A value
    that cannot be read stops the job, even if its column is not used.
    """
    opts = dict(options or {})
    if fmt in ("parquet", "orc"):
        df = spark.read.options(**opts).format(fmt).load(path)
        _check_compatible(df.schema, schema, path)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=path, **opts).load()
        lowered = {c.lower(): c for c in df.columns}
        typed = df.select(
            [F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        changed = [f.name for f in schema.fields if df.schema[lowered[f.name.lower()]].dataType != f.dataType]
        return reading_every_value(typed, changed)
    opts.setdefault("mode", "FAILFAST")
    if fmt == "csv":
        opts.setdefault("header", "true")
        # Columns that the header names otherwise, or in another order, are an error, not mixed up.
        opts.setdefault("enforceSchema", "false")
        opts.setdefault("ignoreLeadingWhiteSpace", "false")
        opts.setdefault("ignoreTrailingWhiteSpace", "false")
    texts = spark.read.options(**opts).schema(schema).format(fmt).load(path)
    return reading_every_value(texts, texts.columns)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_status_log(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Status-change rows usable for timelines: rows without a time or a status are dropped.

    Values are kept as they are: no trimming, no case change, and repeated rows stay.
    The filter is on plain columns, so it is pushed into the Parquet scan.
    """
    df = read_source(spark, path, STATUS_LOG_SCHEMA, fmt, options)
    return df.where(F.col("status_ts").isNotNull() & F.col("status").isNotNull())


def load_archived_jobs(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The job archive, one row per ended job, all 19 columns with declared types."""
    return read_source(spark, path, JOBS_SCHEMA, fmt, options)


def load_production_tasks(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The task catalogue with declared types."""
    return read_source(spark, path, TASKS_SCHEMA, fmt, options)


def status_log_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_status_log(spark, table_path(data_dir, STATUS_LOG_TABLE))


def jobs_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_archived_jobs(spark, table_path(data_dir, JOBS_TABLE))


def tasks_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_production_tasks(spark, table_path(data_dir, TASKS_TABLE))


def retries_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which job retries which, with declared types."""
    return read_source(spark, table_path(data_dir, RETRIES_TABLE), RETRIES_SCHEMA)
