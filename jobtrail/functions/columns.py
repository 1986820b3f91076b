"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside generated code on the
executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error families in the order their codes appear in a signature label.
SIGNATURE_FAMILIES = [
    ("EXE", "exe_error_code"),
    ("SUP", "sup_error_code"),
    ("PILOT", "pilot_error_code"),
    ("DDM", "ddm_error_code"),
    ("TASKBUFFER", "taskbuffer_error_code"),
]

MICROS_PER_HOUR = 3_600_000_000
EPOCH_NTZ = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scout_flag(special_handling: str | Column = "special_handling") -> Column:
    """'SCOUT' when the flags contain the letters s, j next to each other in any case.

    Any flag list containing them counts, including longer words; NULL flags are
    'NOT_SCOUT'.
    """
    found = F.instr(F.lower(col_of(special_handling)), "sj") > 0
    return F.when(found, F.lit("SCOUT")).otherwise(F.lit("NOT_SCOUT"))


def error_signature() -> Column:
    """The job's non-zero error codes as 'FAMILY:code' joined by commas, '' when none.

    NULL codes mean no error.  ``concat_ws`` skips the NULLs produced for families
    without an error, so a job with no errors gets the empty string.
    """
    parts = [
        F.when(F.col(code) != 0, F.concat(F.lit(f"{family}:"), F.col(code).cast("string")))
        for family, code in SIGNATURE_FAMILIES
    ]
    return F.concat_ws(",", *parts)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from start to end, exact for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end as a double: microseconds / 3,600,000,000."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 for a zone-less timestamp."""
    return micros_between(F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ts)


def hour_index(ts: str | Column) -> Column:
    """Whole hours since the epoch, i.e. the timestamp truncated to its hour."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR))


def path_label(path: str | Column) -> Column:
    """A status path written as ['pending', 'running']."""
    return F.concat(F.lit("['"), F.array_join(col_of(path), "', '"), F.lit("']"))


def ts_text(ts: str | Column) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss.ffffff."""
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")
