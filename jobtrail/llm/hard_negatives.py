"""Hard negatives for training embeddings: vectors of other labels that score nearly as high as a positive.

Scores are inner products of whole numbers, worked out for several candidates at once.  The candidates'
components are shifted to be positive and packed into separate fields of one wide number; one multiplication by an
anchor's component then serves all of them, and the fields of the sum hold the exact scores.  Numbers below 2**53 are exact
in floating point, whose matrix products are the fastest; wider ones use Python's integers.

Two passes are made over blocks of vectors.  The first compares anchors with vectors of their own label and
finds their positives.  These set the scores that the second one looks for among all other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtrail.llm.common import stored

SCALE = 256
BLOCK = 2048  # candidates that are compared at once
EXACT_BITS = 53
WIDE_FIELDS = 8  # per number, where Python's integers are needed
LONGEST = np.iinfo(np.int64)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every candidate; what exceeds a long is cut to the nearest one."""
    largest = max(float(np.abs(x).max()) for x in (anchors, candidates))
    kind = np.int64 if 4 * largest * largest * anchors.shape[1] < 2.0**62 else object
    if kind is object:
        anchors, candidates = (np.array([[int(v) for v in row] for row in x], object) for x in (anchors, candidates))
    else:
        anchors, candidates = anchors.astype(np.int64), candidates.astype(np.int64)
    bias = -candidates.min()
    raised = candidates + bias
    # No field's sum lies outside of +-reach; adding it to every field keeps them from borrowing from each other.
    reach = int(np.abs(anchors).sum(axis=1).max() * raised.max())
    width = (2 * reach + 1).bit_length()
    exact = width < EXACT_BITS
    fields = (EXACT_BITS - 1) // width if exact else WIDE_FIELDS
    kind = np.float64 if exact else object

    n = len(candidates)
    rows = np.zeros((-(-n // fields) * fields, candidates.shape[1]), candidates.dtype)
    rows[:n] = raised
    places = [1 << width * f for f in range(fields)]
    packed = sum(rows[f::fields].astype(kind) * place for f, place in enumerate(places))
    sums = anchors.astype(kind) @ packed.T + reach * sum(places)
    sums = sums.astype(np.int64) if exact else sums

    scores = np.empty((len(anchors), len(rows)), sums.dtype)
    for f in range(fields):
        scores[:, f::fields] = (sums >> width * f) & (1 << width) - 1
    scores = scores[:, :n] - reach - (bias * anchors.sum(axis=1))[:, None]
    return scores if exact else np.clip(scores, LONGEST.min, LONGEST.max).astype(np.int64)


def in_blocks(vectors: DataFrame, *more: str) -> DataFrame:
    """Rows of (vec_id, label, vector) and ``more`` long-array columns in blocks of one label and length, as bytes."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, length), some in batch.groupby(["label", batch["vector"].map(len)]):
                for at in range(0, len(some), BLOCK):
                    part = some.iloc[at : at + BLOCK].sort_values("vec_id")
                    block = {"label": label, "length": length, "ids": part["vec_id"].to_numpy("<i8").tobytes()}
                    block["data"] = np.stack(list(part["vector"])).astype("<f8").tobytes()
                    yield pd.DataFrame([block | {name: [list(x) for x in part[name]] for name in more}])

    schema = "label long, length int, ids binary, data binary"
    return vectors.mapInPandas(packed, ", ".join([schema, *(f"{name} array<array<long>>" for name in more)]))


def unpacked(ids: bytes, data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(data, "<f8").reshape(-1, length)


def beside_candidates(anchors: DataFrame, candidates: DataFrame, same_label: bool) -> DataFrame:
    """Every block of anchors beside every block of candidates that has the same label, or that has another.

    Anchors visit every cell, so together the visits take far more than their table and must not be broadcast.
    """
    cells = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = candidates.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int")).alias("c")
    visits = anchors.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))).alias("a")
    labels = F.col("a.label") == F.col("c.label")
    fits = (F.col("a.cell") == F.col("c.cell")) & (F.col("a.length") == F.col("c.length")) & (labels if same_label else ~labels)
    renamed = F.col("a.ids").alias("anchor_ids"), F.col("a.data").alias("anchors")
    more = [f"a.{name}" for name in anchors.columns if name not in ("label", "length", "ids", "data")]
    return visits.join(dealt.hint("merge"), fits).select("a.length", *renamed, *more, "c.ids", "c.data")


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole components, one row per id, of the rows that can take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    rows = table.where(given & finite).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(
    table: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Triplets of an anchor, a similar vector of its label and a nearly as similar one of another label.

    ``table`` has ``vec_id``, ``label`` and ``embedding``; each component x counts as ``floor(256 * x)``.  ``is_anchor`` is an SQL condition on
    ``vec_id``.  An anchor's positives are the ``positives`` other vectors of its label with the highest inner products.  For each, the
    ``negatives`` highest-scoring vectors of other labels are returned whose score is from ``least`` to ``most`` percent of the
    positive's.  Of equal scores the smaller ``vec_id`` comes first; where there are fewer, all are taken.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.  Rows without an id, a label or
    a vector take no part, nor do vectors that are empty or hold null or non-finite components; vectors of another length than
    the anchor's are not compared with it.  Of rows that share an id, the one with the smallest label and components counts.
    """
    vectors = stored(usable_vectors(table), "vectors")
    # Neighbours by label share a block, and a label with many vectors has many blocks.
    candidates = stored(in_blocks(vectors.repartitionByRange("label", "vec_id")), "candidates")
    anchors = stored(vectors.where(is_anchor).repartitionByRange("label", "vec_id"), "anchors")

    def best_of_label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                (names, of_anchors), (ids, of_ids) = unpacked(row.anchor_ids, row.anchors, row.length), unpacked(row.ids, row.data, row.length)
                found = []
                for name, scores in zip(names, packed_scores(of_anchors, of_ids)):
                    best = np.argsort(-scores, kind="stable")[: positives + 1]  # ids ascend in a block
                    found += [(name, ids[k], scores[k]) for k in best if ids[k] != name][:positives]
                yield pd.DataFrame(found, columns=["vec_id", "positive_id", "score"])

    pairs = beside_candidates(in_blocks(anchors), candidates, same_label=True)
    pairs = pairs.mapInPandas(best_of_label, "vec_id long, positive_id long, score long")
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = pairs.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "score"))).alias("found"))
    chosen = chosen.select("vec_id", F.col("found.positive_id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    chosen = stored(anchors.join(chosen, "vec_id"), "anchors-with-positives")

    def best_in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                (names, of_anchors), (ids, of_ids) = unpacked(row.anchor_ids, row.anchors, row.length), unpacked(row.ids, row.data, row.length)
                found = []
                for at, scores in enumerate(packed_scores(of_anchors, of_ids)):
                    order = np.argsort(-scores, kind="stable")
                    falling = -scores[order]
                    for positive, score in zip(row.positive_ids[at], row.positive_scores[at]):
                        score = int(score)
                        low, high = -(-least * score // 100), most * score // 100
                        first, last = np.searchsorted(falling, [-high, -low + 1]) if low <= high else (0, 0)
                        some = order[first : min(last, first + negatives)]
                        found += [(names[at], positive, ids[k], score, scores[k]) for k in some]
                yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    triplets = beside_candidates(in_blocks(chosen, "positive_ids", "positive_scores"), candidates, same_label=False).mapInPandas(
        best_in_range, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = triplets.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
