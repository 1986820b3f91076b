"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Documents are linked if their fingerprints differ in at most two bits.  A fingerprint is cut into two
segments, so one of them differs in at most one bit between linked documents.  The index therefore holds every
segment 32 times, each time with another bit left out: linked fingerprints have an entry in common.
An equality join finds those that share one, and counting the differing bits confirms them.

Many versions of one text fill an entry with fingerprints that are all alike, and comparing each with each
would take the square of their number.  Fingerprints in entries of more than ``CROWD`` are linked through the values that
differ from them in at most one bit: two fingerprints are linked exactly if they have such a value in common.
At most 65 fingerprints share one, and all of these are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import read_table, stored
from jobtrail.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
DIFFERING_BITS = 2
CROWD = 16  # from here on, neighbouring values take fewer steps than pairs
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words.

    A-Z is lower-cased, and words are what lies between spaces, tabs and line ends.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        some = words[at : at + HASHED_AT_ONCE + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(some[k:] for k in range(size)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > n))


def signed(value: int) -> int:
    """The long with the same 64 bits."""
    return value - (1 << 64) if value >> 63 else value


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [signed(fingerprint(t)) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the different values in ``fingerprint`` with two or fewer differing bits.

    Each link is one of them.  In crowds, those that follow from others are left out.
    """
    halves = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    variants = [halves[bit // 32].bitwiseAND(0xFFFFFFFF ^ 1 << bit % 32) + F.lit(bit << 32) for bit in range(64)]
    index = prints.select("fingerprint", F.explode(F.array(*variants)).alias("entry"))
    shared = stored(index.groupBy("entry").agg(F.count("*").alias("members")).where("members > 1"), "shared-entries")
    index = stored(index.join(shared, "entry"), "shared-index")

    few = index.where(F.col("members") <= CROWD).select("entry", "fingerprint")
    pairs = few.select("entry", F.col("fingerprint").alias("a")).join(few.withColumnRenamed("fingerprint", "b"), "entry")
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DIFFERING_BITS))

    crowded = index.where(F.col("members") > CROWD).select("fingerprint").distinct()
    values = [F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(signed(1 << bit))) for bit in range(64))]
    near = crowded.select("fingerprint", F.explode(F.array(*values)).alias("value")).groupBy("value")
    near = near.agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    near = near.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    return pairs.select("a", "b").union(near.where("a <> b")).distinct()


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to, by its fingerprint.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the smallest id reachable over links),
    one row per row of ``docs``.  Texts that are null or have no words share the fingerprint zero and are linked like others.
    Rows without an id take part; a component without any id has none.  Other columns are not read.  An empty table gives no rows.
    """
    texts = stored(fingerprinted(docs), "fingerprints")
    prints = stored(texts.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "different-fingerprints")
    roots = connected_components(close_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    groups = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return texts.join(groups, "fingerprint").select("doc_id", digits, "component_id")


def simhash_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``simhash_duplicates`` of the table ``documents``."""
    return simhash_duplicates(read_table(spark, folder, "documents"))
