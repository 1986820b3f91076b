"""Exact search for the vectors with the highest inner products, sped up by segment statistics.

A vector is cut into segments, and of each only the mean and the deviation from it are looked at first.
They bound how close two vectors can be: with segments of length m, the inner product is at most the sum of
``m * mean * mean + deviation * deviation``, which is the same as a lower bound of the distance.  Few long segments
sort out most candidates, more and shorter ones most of the rest, and only the survivors'
inner products are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtrail.llm.common import read_table

SCALE = 256
SEGMENTS = (4, 16)  # coarse to fine
BLOCK = 1024  # vectors that are compared at once
EXACT = 2.0**52  # up to here, sums of whole numbers in floating point are exact


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each row's segments; two rows' inner product bounds the vectors'."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    rest = [np.linalg.norm(p - m[:, None], axis=1) for p, m in zip(parts, means)]
    return np.stack([*(m * p.shape[1] ** 0.5 for m, p in zip(means, parts)), *rest], axis=1)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; what exceeds a long is cut to the nearest one."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).max() * len(query) >= EXACT:
        limits = np.iinfo(np.int64)
        whole = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in vectors]
        return np.array([min(max(x, limits.min), limits.max) for x in whole], np.int64)
    return (vectors @ query).astype(np.int64)


def best_in_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best vectors of a block, other than itself."""
    rows = []
    statistics = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    coarse = statistics[0][0] @ statistics[0][1].T
    for n, (name, query) in enumerate(zip(query_ids, queries)):
        others = np.flatnonzero(ids != name)
        bound = coarse[n, others]
        likely = others[np.argsort(-bound, kind="stable")[:k]]
        # The k-th best of some candidates is a floor for all; rounding is allowed for.
        floor = inner_products(vectors[likely], query).min() if len(likely) == k else -np.inf
        slack = 1 + 1e-9 * abs(floor) if np.isfinite(floor) else 0
        left = others[bound >= floor - slack]
        for of_queries, of_vectors in statistics[1:]:
            left = left[of_vectors[left] @ of_queries[n] >= floor - slack]
        scores = inner_products(vectors[left], query)
        for at in np.lexsort((ids[left], -scores))[:k]:
            rows.append((int(name), int(ids[left[at]]), int(scores[at])))
    return rows


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack rows of (vec_id, vector) into rows of up to ``size`` vectors of one length, as bytes."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(some), size):
                    part = some.iloc[at : at + size]
                    data = np.stack(list(part["vector"])).astype("<f8").tobytes()
                    yield pd.DataFrame({"length": [length], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "data": [data]})

    return vectors.mapInPandas(packed, "length int, ids binary, data binary")


def nearest_vectors(table: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query, over whole numbers.

    Each component x of ``embedding`` counts as ``floor(256 * x)``.  ``is_query`` is an SQL condition on ``vec_id``; all
    rows but the query's own are candidates.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of
    equal scores the smaller ``vec_id`` comes first.  Vectors that are null or hold null or non-finite
    components take no part, nor do rows without a ``vec_id``; vectors of another length than the query's are
    not compared with it.  Rows that share a ``vec_id`` are each other's own row.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    # Candidates are dealt over cells, and every block of queries visits every cell.
    cells = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks(vectors, BLOCK).withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)))
    queries = blocks(vectors.where(is_query), BLOCK).select(
        "length", F.col("ids").alias("query_ids"), F.col("data").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("cell")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sides = [np.frombuffer(x, "<i8") for x in (row.query_ids, row.ids)]
                data = [np.frombuffer(x, "<f8").reshape(-1, row.length) for x in (row.queries, row.data)]
                found = best_in_block(sides[0], data[0], sides[1], data[1], k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = dealt.join(queries, ["cell", "length"]).mapInPandas(compared, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector of the table ``embeddings``, the five best others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
