"""Find and remove long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus takes several times its size on disk.  Here only chosen places are
compared.  Of all ``CONTEXT``-byte strings in a window of ``LENGTH`` bytes, the one with the smallest hash is the
window's anchor.  Equal windows have equal anchors, so windows whose anchor occurs once in the corpus are unique.
Neighbouring windows mostly share an anchor and are handled as one run: if the whole run's text occurs again, so
do all its windows.  Only where an anchor recurs in runs that differ are single windows hashed and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import broadcast_if_small, mixed, read_table, stored

LENGTH = 400
CHOICES = 128  # strings per window of which one becomes its anchor; a power of two
CONTEXT = LENGTH - CHOICES + 1
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
HELD_BYTES = 1 << 20  # of texts, whose hashes are returned together
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def text_key() -> Column:
    return F.md5(F.encode("text", "UTF-8"))


def few_at_a_time(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces whose texts have about ``HELD_BYTES`` together, or one longer text."""
    for batch in batches:
        piece = batch["text"].str.len().cumsum() // HELD_BYTES
        for _, rows in batch.groupby(piece, sort=False):
            yield rows


class Hashes:
    """Hashes of any substring of some bytes, from running sums."""

    def __init__(self, data: bytes) -> None:
        n = len(data)
        powers = np.full(n + 1, BASE, np.uint64)
        back = np.full(n + 1, INVERSE, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.multiply.accumulate(back)
        sums = BYTE_VALUES[np.frombuffer(data, np.uint8)] * np.multiply.accumulate(powers)[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.back[starts] + (stops - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Of every substring of this length."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[:-length])


def anchored_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash of the run's text, first window, last window) of each run of windows with one anchor."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    hashes = Hashes(data)
    least = hashes.windows(CONTEXT)
    place = np.arange(len(least), dtype=np.int32)
    step = 1
    while step < CHOICES:  # the leftmost smallest of twice as many strings each time
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        step *= 2
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:] - 1, len(place) - 1)
    return least[first].view(np.int64), hashes.of(first, last + LENGTH).view(np.int64), first, last


def first_of_each_text(table: DataFrame) -> DataFrame:
    """(text_md5, number) of one row per text of a stored table that has both."""
    return stored(table.groupBy("text_md5").agg(F.min("number").alias("number")), "different-texts")


def rows_numbered(table: DataFrame, numbers: DataFrame) -> DataFrame:
    return table.join(broadcast_if_small(numbers.select("number")), "number", "left_semi")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_md5, spans) of each different text with bytes that lie in a string of ``LENGTH`` bytes that also
    starts elsewhere; ``spans`` are (start, stop) in bytes, sorted and apart from each other."""
    keyed = docs.where("text is not null").select(text_key().alias("text_md5"), "text")

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            runs = [anchored_runs(t.encode("utf-8", "surrogatepass")) for t in batch["text"]]
            out = pd.DataFrame(runs, columns=["anchors", "runs", "first", "last"])
            yield out.assign(text_md5=batch["text_md5"].to_numpy())

    marks = keyed.mapInPandas(marked, "text_md5 string, anchors array<long>, runs array<long>, first array<int>, last array<int>")
    # Numbers go through the shuffles in place of the texts' longer keys.
    marks = stored(marks.withColumn("number", F.monotonically_increasing_id()), "anchors")
    texts = first_of_each_text(marks)
    each = marks.select(F.explode(F.arrays_zip("anchors", "runs")).alias("m")).groupBy("m.anchors", "m.runs").agg(F.count("*").alias("n"))
    total = each.groupBy("anchors").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    shared = each.join(total, "anchors").select("anchors", "runs", (F.col("n") > 1).alias("whole"), (F.col("kinds") > 1).alias("varied"))
    places = rows_numbered(marks, texts).select("number", F.explode(F.arrays_zip("anchors", "runs", "first", "last")).alias("m"))
    places = places.select("number", "m.*").join(shared, ["anchors", "runs"])
    found = places.groupBy("number").agg(F.collect_list(F.struct("first", "last", "whole", "varied")).alias("found"))
    found = stored(found.join(texts, "number").drop("number"), "shared-runs")

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            rows = []
            for text, first, last in zip(batch["text"], batch["first"], batch["last"]):
                at = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
                hashes = Hashes(text.encode("utf-8", "surrogatepass")).of(at, at + LENGTH)
                rows.append((at.astype(np.int32), hashes.view(np.int64)))
            yield pd.DataFrame(rows, columns=["at", "hashes"]).assign(text_md5=batch["text_md5"].to_numpy())

    # Plain arrays of numbers take a small part of what structs do.
    varied = found.select("text_md5", F.filter("found", lambda r: r["varied"]).alias("v")).where(F.size("v") > 0)
    varied = varied.select("text_md5", F.col("v.first").alias("first"), F.col("v.last").alias("last"))
    varied = keyed.join(broadcast_if_small(varied, array="first"), "text_md5")
    windows = varied.mapInPandas(opened, "text_md5 string, at array<int>, hashes array<long>")
    windows = stored(windows.withColumn("number", F.monotonically_increasing_id()), "single-windows")
    texts = first_of_each_text(windows)
    twice = windows.select(F.explode("hashes").alias("hashes")).groupBy("hashes").agg(F.count("*").alias("n")).where("n > 1")
    single = rows_numbered(windows, texts).select("number", F.explode(F.arrays_zip("at", "hashes")).alias("w"))
    single = single.select("number", "w.*").join(twice.select("hashes"), "hashes").groupBy("number").agg(F.collect_list("at").alias("at"))
    single = single.join(texts, "number").drop("number")

    @F.pandas_udf("array<struct<start:int,stop:int>>")
    def merged(whole: pd.Series, single: pd.Series) -> pd.Series:
        rows = []
        for runs, at in zip(whole, single):
            spans = [(r["first"], r["last"] + LENGTH) for r in runs if r["whole"]]
            spans += [] if at is None else [(int(a), int(a) + LENGTH) for a in at]
            out: list[list[int]] = []
            for start, stop in sorted(spans):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(stop, out[-1][1])
                else:
                    out.append([start, stop])
            rows.append([{"start": a, "stop": b} for a, b in out])
        return pd.Series(rows)

    spans = found.join(single, "text_md5", "left").select("text_md5", merged("found", "at").alias("spans"))
    return stored(spans.where(F.size("spans") > 0), "repeated-spans")


def repeat_report(docs: DataFrame) -> DataFrame:
    """What is left of every document without repeated strings.

    Each byte of a text's UTF-8 form that lies in a string of 400 bytes that also starts anywhere else, in the same
    document or another, is removed, first copies included.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed runs) and ``kept_sha256`` (of the bytes that stay), one row per row of ``docs``.  A null text counts
    as empty; ids may be null or repeat; other columns are not read.
    """
    spans = broadcast_if_small(repeated_spans(docs), array="spans")
    rows = docs.select("doc_id", "text", text_key().alias("text_md5")).join(spans, "text_md5", "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            out = []
            for text, spans in zip(texts, removed):
                data, at, kept = (text or "").encode("utf-8", "surrogatepass"), 0, hashlib.sha256()
                gone = 0
                for span in [] if spans is None else spans:
                    kept.update(data[at : span["start"]])
                    at = span["stop"]
                    gone += at - span["start"]
                kept.update(data[at:])
                out.append((len(data), gone, 0 if spans is None else len(spans), kept.hexdigest()))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.select("doc_id", cut("text", "spans").alias("left")).select("doc_id", "left.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``repeat_report`` over the table ``documents``."""
    return repeat_report(read_table(spark, folder, "documents"))
