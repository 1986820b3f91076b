"""Find benchmark items that have leaked into training text, word for word or edited.

Seeds are word trigrams.  The commonest quarter of an item's trigrams, such as "which of the", are left out,
as they would join every passage to every item.  A copy that keeps more than that many trigrams always
holds a seed, whatever was edited and however many other copies stand in the corpus.  Passages of documents
around a seed are joined to the seed's items, and a Smith-Waterman alignment of the words scores how much
of the item the passage holds, in order, despite replaced, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import broadcast_if_small, read_table, shingles, stored, word_hashes

SEED_WORDS = 3
COMMON_SHARE = 4  # one of so many trigrams of an item may be too common for a seed
MIN_SCORE = 0.5
FILTER_BITS = 24  # the filter of seeds takes 2 MB, however many seeds there are
MATCH, OTHER = 2, -1  # score of an equal word, and of a replaced, missing or added one


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit map of 2 ** FILTER_BITS bits in which the bit of every value of ``seed`` is set."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = seeds.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for word, value in words.groupBy("word").agg(F.bit_or("bit")).collect():
        bits[word] = value
    return bits


def passes(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which seeds have their bit set; all that are in the filter do, and few others."""
    place = seeds >> np.uint64(64 - FILTER_BITS)
    return (bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def rare_seeds(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``seeds`` (item, seed) without those that most of ``passages`` (column seeds) hold.

    Of an item's trigrams, the commonest go, one in ``COMMON_SHARE`` less one.
    """
    counts = passages.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("n"))
    item = Window.partitionBy("item")
    place = F.row_number().over(item.orderBy(F.desc("n"), "seed"))
    ranked = seeds.join(counts, "seed").withColumn("place", place)
    # Trigrams in no passage find nothing; they count as the rarest.
    sizes = seeds.groupBy("item").agg(F.floor(F.count("*") / COMMON_SHARE).alias("common"))
    return ranked.join(sizes, "item").where("place >= common").select("item", "seed")


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: the score, and the passage's words up to its end.

    One row of the score matrix per item word is worked out for all pairs at once.
    """
    height, width = max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((len(items), height), np.uint64), np.ones((len(items), width), np.uint64)
    for k, (a, b) in enumerate(zip(items, passages)):
        item[k, : len(a)], passage[k, : len(b)] = a, b
    ramp = np.arange(width + 1) * -OTHER
    row, best = np.zeros((len(items), width + 1), np.int64), np.zeros(len(items), np.int64)
    end = np.zeros(len(items), np.int64)
    for k in range(height):
        equal = item[:, k : k + 1] == passage
        new = np.maximum(row + OTHER, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(equal, MATCH, OTHER))
        row = np.maximum.accumulate(new + ramp, axis=1) - ramp
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        end, best = np.where(top > best, at, end), np.maximum(top, best)
    return best, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a copy.

    Returns ``key``, ``item_id``, ``score`` (1 for an exact copy; each changed word costs one
    and a half words' worth) and ``last_word`` (where in the document the copy ends, counting
    words from 0), one row per pair.  Null and empty texts hold nothing.  Items of fewer than three words
    cannot be told from ordinary text and are left out.  Rows that share a key count as one document, and so do
    those without one.
    """

    def item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = list(word_hashes(batch["text"]))
            seeds = [shingles(w, SEED_WORDS).view(np.int64) if len(w) >= SEED_WORDS else [] for w in words]
            yield pd.DataFrame({"item_id": batch["item_id"], "item_words": [w.view(np.int64) for w in words], "seeds": seeds})

    items = benchmark.select("item_id", "text").mapInPandas(item_words, "item_id long, item_words array<long>, seeds array<long>")
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "*"), "benchmark-items")
    seeds = stored(items.select("item", F.explode("seeds").alias("seed")).distinct(), "benchmark-seeds")
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0

    wanted = seed_filter(seeds)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, words in zip(batch["key"], word_hashes(batch["text"])):
                grams = shingles(words, SEED_WORDS)
                at = np.flatnonzero(passes(wanted, grams))
                # Seeds whose surroundings overlap share a passage.
                for group in np.split(at, np.flatnonzero(np.diff(at) > 2 * longest) + 1) if len(at) else []:
                    start = max(0, group[0] - longest)
                    text = words[start : group[-1] + SEED_WORDS + longest]
                    rows.append((name, start, text.view(np.int64), np.unique(grams[group]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["key", "start", "words", "seeds"])

    kind = dict(docs.dtypes)[key]
    found = docs.select(F.col(key).alias("key"), "text").mapInPandas(
        passages, f"key {kind}, start long, words array<long>, seeds array<long>"
    )
    found = stored(found.select(F.monotonically_increasing_id().alias("passage"), "*"), "seeded-passages")
    seeds = stored(rare_seeds(seeds, found), "rare-seeds")
    pairs = found.select("passage", F.explode("seeds").alias("seed")).join(broadcast_if_small(seeds), "seed").select("passage", "item").distinct()
    pairs = pairs.join(items.select("item", "item_id", "item_words"), "item").join(found.drop("seeds"), "passage")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["words"].map(len)
            batch = batch.iloc[np.argsort(lengths.to_numpy(), kind="stable")]
            at = 0
            while at < len(batch):  # similar lengths together, in matrices of bounded size
                some = batch.iloc[at : at + max(1, 500_000 // max(1, len(batch["words"].iloc[min(at + 999, len(batch) - 1)])))].iloc[:1000]
                items = [np.asarray(w).view(np.uint64) for w in some["item_words"]]
                best, end = align(items, [np.asarray(w).view(np.uint64) for w in some["words"]])
                score = best / (MATCH * np.array([len(w) for w in items]))
                out = pd.DataFrame({"key": some["key"], "item_id": some["item_id"], "score": score, "last_word": some["start"] + end - 1})
                yield out[out["score"] >= min_score]
                at += len(some)

    hits = pairs.select("key", "item_id", "item_words", "start", "words").mapInPandas(
        scored, f"key {kind}, item_id long, score double, last_word long"
    )
    best = F.max(F.struct("score", (-F.col("last_word")).alias("before"))).alias("best")
    return hits.groupBy(F.col("key").alias(key), "item_id").agg(best).select(
        key, "item_id", "best.score", (-F.col("best.before")).alias("last_word")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``find_leaks`` of the table ``benchmark`` in the table ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item.

    Texts are looked up by their MD5, so rows with null or repeated ids are treated like all
    others, and rows without text stay.
    """
    md5 = F.md5(F.encode("text", "UTF-8"))
    leaked = find_leaks(docs.select(md5.alias("text_md5"), "text"), benchmark, "text_md5").select("text_md5").distinct()
    leaked = broadcast_if_small(stored(leaked, "leaked-texts"))
    rows = docs.select(F.struct("*").alias("row"), md5.alias("text_md5"))
    return rows.join(leaked, "text_md5", "left_anti").select("row.*")
