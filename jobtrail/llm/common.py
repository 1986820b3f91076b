"""Shared steps of the corpus operators: reading tables, storing intermediate results, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.session import fresh_output_dir

HELD_WORDS = 200_000  # as bytes, a word takes many times its hash


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: a lost executor never repeats the work behind the table, and
    several later steps can read it.
    """
    spark = df.sparkSession
    folder = fresh_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, rows: int = 300_000, array: str | None = None, items: int = 2_000_000) -> DataFrame:
    """``df``, marked for a broadcast join if it has at most ``rows`` rows; beyond that, Spark shuffles.

    For tables of short keys that were stored, so that counting them costs nothing.  Whole texts on
    the other side of the join then stay where they are.  If rows also carry a column ``array``, all of its
    values together must not exceed ``items``.
    """
    if df.limit(rows + 1).count() > rows:
        return df
    if array and (df.agg(F.sum(F.size(array))).first()[0] or 0) > items:
        return df
    return F.broadcast(df)


def hashed(words: list[bytes], ends: list[int]) -> list[np.ndarray]:
    """Hashes of words, cut into as many arrays as there are ``ends``."""
    if not words:
        return [np.empty(0, np.uint64) for _ in ends]
    return np.split(pd.util.hash_array(np.array(words, dtype=object), categorize=False), ends[:-1])


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """64-bit hashes of each text's words, in order.

    A-Z is lower-cased, and words are what lies between spaces, tabs and line ends
    (``[^\\x20\\x09-\\x0D]+``).  The UTF-8 form makes both steps plain byte operations.
    The words of a few texts are held at a time, not those of a whole batch.
    """
    words: list[bytes] = []
    ends: list[int] = []
    for text in texts:
        if text:
            words += text.encode("utf-8", "surrogatepass").lower().split()
        ends.append(len(words))
        if len(words) >= HELD_WORDS:
            yield from hashed(words, ends)
            words, ends = [], []
    if ends:
        yield from hashed(words, ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is random but the same everywhere."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; with fewer words, of the whole sequence as one."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    run = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(run)])
    return run
