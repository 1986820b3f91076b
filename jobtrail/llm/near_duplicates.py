"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document's set of word shingles is hashed with one function, and the ``SKETCH`` smallest
values are its sketch.  The sketch of the union of two sets follows from their sketches, and
the share of it that both retain estimates the Jaccard similarity; where a sketch holds the
whole set it is exact.

Documents with equal sets form one class, and only classes are compared.  Inverted lists lead from one to
others.  All values are put in one order, the rarest in the corpus first, and a class enters the lists of its first ones:
``MEETINGS`` more than a similar set may lack.  So two similar sets always meet in that many lists, and seldom two strangers.  How
rare a value is need not be known exactly, only alike everywhere, so counts in ``SLOTS`` places serve.

Comparing all members of a list would take the square of a group's size.  So members are first
compared with the list's most typical one, which joins a group of copies with few
comparisons.  After that, only classes that ended up in different components are compared, and of the values
they share only those count that come early enough in both for similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import broadcast_if_small, mixed, read_table, shingles, stored, word_hashes
from jobtrail.llm.components import connected_components

SKETCH = 256
MEETINGS = 3  # fewer for sets of fewer values
SLOTS = 1 << 22  # whatever the size of the corpus
BLOCK = 1 << 16  # of slots, whose counts are added up together
COUNTED_AT_ONCE = 1 << 20
DEVIATIONS = 7  # an estimate may be off by so many standard deviations; more happens once in 10**11 pairs


def text_key(text: str = "text") -> Column:
    return F.md5(F.encode(text, "UTF-8"))


def slots(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(SLOTS)).astype(np.int64)


def value_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many texts the values of each slot occur, up to the largest 32-bit number."""
    largest = np.iinfo(np.uint32).max

    def as_bytes(counts: np.ndarray) -> bytes:
        return np.minimum(counts, largest).astype("<u4").tobytes()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held, size = np.zeros(SLOTS, np.int64), [np.empty(0, np.int64)], 0
        for batch in batches:
            for text in word_hashes(batch["text"]):
                held.append(slots(np.unique(shingles(text, words))))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    np.add.at(counts, np.concatenate(held), 1)
                    held, size = [], 0
        np.add.at(counts, np.concatenate([*held, np.empty(0, np.int64)]), 1)
        group = TaskContext.get().partitionId() % 64
        for at in range(0, SLOTS, BLOCK):
            yield pd.DataFrame({"block": [at // BLOCK], "part": [group], "counts": [as_bytes(counts[at : at + BLOCK])]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, "<u4")
        return rows.head(1).assign(counts=[as_bytes(total)])

    # Two steps, so that no task adds up the counts of all others.
    schema = "block int, part int, counts binary"
    found = docs.select("text").mapInPandas(counted, schema).groupBy("block", "part").applyInPandas(added, schema)
    blocks = {r["block"]: r["counts"] for r in found.groupBy("block").applyInPandas(added, schema).collect()}
    return np.frombuffer(b"".join(blocks[k] for k in sorted(blocks)), "<u4") if blocks else np.zeros(SLOTS, "<u4")


def meetings(n: Column | int) -> Column | int:
    """In how many lists a set of ``n`` values meets every similar one at least."""
    return F.when(n >= 2 * MEETINGS, MEETINGS).otherwise(1) if isinstance(n, Column) else MEETINGS if n >= 2 * MEETINGS else 1


def sketch_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_md5, n_shingles, set_key, sketch, lists, typical) of every row; two sets with one key are equal.

    The sketch only serves for estimates, so the upper halves of its values do.  ``lists`` holds the values whose
    lists the set enters, and ``typical`` tells how common these are.
    """
    counts = docs.sparkSession.sparkContext.broadcast(value_counts(docs, words))  # SLOTS numbers

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in word_hashes(batch["text"]):
                values = np.unique(shingles(text, words))
                total, odd = mixed(values).sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(~values), initial=0)
                sketch = (values[:SKETCH] >> np.uint64(33)).astype(np.int32)
                n = len(values)
                often = counts.value[slots(values)]
                first = np.lexsort((values, often))[: n - -(-percent * n // 100) + meetings(n)]
                typical = int(often[first].mean()) if n else 0
                rows.append((n, f"{int(total):016x}{int(odd):016x}", sketch, values[first].view(np.int64), typical))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch", "lists", "typical"])
            yield out.assign(doc_id=batch["doc_id"], text_md5=batch["text_md5"])

    return docs.select("doc_id", "text", text_key().alias("text_md5")).mapInPandas(
        sketched,
        "doc_id long, text_md5 string, n_shingles long, set_key string, sketch array<int>, lists array<long>, typical long",
    )


def similar_sizes(a: str, b: str, percent: int) -> Column:
    """Whether the numbers of shingles alone allow the similarity."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return F.greatest(*sizes) * percent <= F.least(*sizes) * 100


def may_be_similar(a: str, b: str, percent: int, size: int) -> Column:
    """Whether sketches of ``size`` values leave it possible that two classes' sets are similar enough.

    ``a`` and ``b`` are the aliases of rows with n_shingles and sketch.  Of the ``size`` smallest values of the
    union, a random sample of it, both sketches retain those that both sets have.  Sketches that hold
    whole sets show the intersection itself.
    """
    wanted, larger = percent / 100, F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    sampled = wanted * size - DEVIATIONS * (wanted * (1 - wanted) * size) ** 0.5
    whole = wanted / (1 + wanted) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) - 0.5
    common = F.size(F.array_intersect(f"{a}.sketch", f"{b}.sketch"))
    return similar_sizes(a, b, percent) & (common >= F.when(larger <= size, whole).otherwise(sampled))


def early_enough(a: str, b: str, percent: int) -> Column:
    """Whether a value that two sets share can be one of the first that similar sets of their sizes have in common.

    ``a`` and ``b`` are the aliases of rows with n_shingles and place, the value's position in the set's own order.  Similar
    sets share so many values that the last of them must follow the first ones.  Sets that only share a
    passage share its values too late.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    after = F.ceil(percent * (sizes[0] + sizes[1]) / (100 + percent)) - meetings(F.least(*sizes))
    return (F.col(f"{a}.place") < sizes[0] - after) & (F.col(f"{b}.place") < sizes[1] - after)


def named_in(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``classes`` that occur in ``pairs``, a stored table."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return classes.join(broadcast_if_small(nodes), "node", "left_semi")


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: nodes) that their sketches leave possible."""
    known = classes.select("node", "n_shingles", "sketch")
    both = pairs.join(known.alias("l"), F.col("a") == F.col("l.node")).join(known.alias("r"), F.col("b") == F.col("r.node"))
    return both.where(may_be_similar("l", "r", percent, SKETCH)).select("a", "b")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: nodes) for which 100 * intersection >= ``percent`` * union holds for the whole sets."""
    pairs = stored(pairs, "candidate-pairs")
    pairs = stored(likely(pairs, named_in(pairs, classes), percent), "likely-pairs")
    wanted = stored(named_in(pairs, classes).select("node", "text_md5"), "compared-texts")

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingles(w, words)).view(np.int64) for w in word_hashes(batch["text"])]
            yield pd.DataFrame({"node": batch["node"], "set": sets})

    texts = docs.select("text", text_key().alias("text_md5")).join(broadcast_if_small(wanted), "text_md5").select("node", "text")
    sets = stored(texts.mapInPandas(full, "node long, set array<long>").dropDuplicates(["node"]), "full-sets")
    a_sets, b_sets = (sets.select(F.col("node").alias(s), F.col("set").alias(f"{s}_set")) for s in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    holds = 100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)
    return stored(pairs.join(a_sets, "a").join(b_sets, "b").where(holds).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more.  A shorter text is one shingle; one without words is linked with
    nothing, not even with others like it.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the document's own), one row per row of ``docs``.
    Every link is found and confirmed on whole sets.
    Rows without an id take part; their component is null only if no row in it has an id, and they are never ``kept``.
    """
    texts = stored(sketch_texts(docs, words, percent).withColumn("row", F.monotonically_increasing_id()), "sketches")
    nodes = texts.where("n_shingles > 0").groupBy("set_key")
    nodes = stored(nodes.agg(F.min("doc_id").alias("least_id"), F.min("row").alias("node")), "classes")
    # One row stands for each class.
    classes = texts.withColumnRenamed("row", "node").join(broadcast_if_small(nodes.select("node")), "node", "left_semi")

    # The lower half only parts equally typical ones.
    rank = F.shiftleft(F.least("typical", F.lit(2**30)), 32) + F.abs(F.hash("node"))
    lists = classes.select(F.posexplode("lists").alias("place", "value"), "node", "n_shingles", rank.alias("rank"))
    typical = lists.groupBy("value").agg(F.max_by("node", "rank").alias("typical"), F.count("*").alias("n")).where("n > 1")
    lists = stored(lists.drop("rank").join(typical.select("value", "typical"), "value"), "lists")

    met = lists.where("node <> typical").groupBy("node", "typical", "n_shingles").agg(F.count("*").alias("n"))
    pairs = met.where(F.col("n") >= meetings(F.col("n_shingles"))).select(F.col("node").alias("a"), F.col("typical").alias("b"))
    links = confirmed(pairs, classes, docs, words, percent)

    # Where a list still has several components, all pairs across them but those within the largest.
    roots = connected_components(links)
    placed = lists.join(roots, "node", "left").select("value", "place", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    parts = placed.groupBy("value", "root").agg(F.count("*").alias("n")).groupBy("value")
    parts = parts.agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    split = stored(placed.join(parts.select("value", F.col("most.root").alias("largest")), "value"), "split-lists")
    across = (F.col("l.value") == F.col("r.value")) & (F.col("l.root") != F.col("r.root"))
    across &= (F.col("l.node") < F.col("r.node")) | (F.col("r.root") == F.col("r.largest"))
    pairs = split.where("root <> largest").alias("l").join(split.alias("r"), across & similar_sizes("l", "r", percent) & early_enough("l", "r", percent))
    met = pairs.groupBy(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least("l.n_shingles", "r.n_shingles")).alias("smaller")
    )
    pairs = met.where(F.col("n") >= meetings(F.col("smaller"))).select("a", "b")
    roots = connected_components(links.union(confirmed(pairs, classes, docs, words, percent)))

    groups = nodes.join(roots, "node", "left").select("set_key", "least_id", F.coalesce("root", "node").alias("root"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "root").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    return texts.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(alone | (F.col("doc_id") == F.col("component_id")), F.lit(False)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicates`` of the table ``documents``, by pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows that share an id, one stays.  Rows without an id cannot be named as copies and all stay.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("kept_id"))
    chosen = rows.join(kept, "kept_id", "left_semi").groupBy("kept_id").agg(F.first("row").alias("row"))
    return chosen.select("row.*").union(docs.where("doc_id is null"))
