"""Stacking results that share their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def combine_results(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates; a column missing on one side is an error.

    A plain union adds no shuffle: the partitions of the inputs are listed one after
    another.
    """
    if not frames:
        raise ValueError("combine_results needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)
