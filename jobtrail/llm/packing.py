"""Pack documents into training sequences along a space-filling curve.

Documents that resemble each other should share a sequence.  Each text becomes a vector of
hashed character trigrams, a fixed random projection keeps a few dimensions, and a
Hilbert curve through them gives every document one number.  Sorting by it places
neighbours side by side, and the sequences are cut from that order without gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import read_table
from jobtrail.llm.tokens import read_tokens, store_tokens

FEATURES = 1024
DIMENSIONS = 4
LEVEL_BITS = 10
SEQUENCE_TOKENS = 2048


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    Walks from the largest cubes to the smallest: each level's corner is noted and the
    finer coordinates are mirrored or swapped into that corner's orientation.  The noted
    bits, read as a Gray code, are the position.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            change = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = np.where(upper, axes[0] ^ finer, axes[0] ^ change)
            if k:
                axes[k] = axis ^ change
    gray = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    shift = 1
    while shift < bits * len(axes):
        gray ^= gray >> shift
        shift *= 2
    return gray


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """How often each text has trigrams of each of ``FEATURES`` hashes.  A few texts at a time fit the processor's cache."""
    some = [(t or "").encode("utf-8", "surrogatepass") + b"\0\0\0" for t in texts]
    data = np.frombuffer(b"".join(some), np.uint8).astype(np.uint32)
    gram = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    slot = (gram * np.uint32(0x9E3779B1) >> np.uint32(22)).astype(np.int64)
    slot += np.repeat(np.arange(0, len(some) * FEATURES, FEATURES), [len(x) for x in some])[:-2]
    inside = (data[:-2] != 0) & (data[1:-1] != 0) & (data[2:] != 0)
    return np.bincount(slot[inside], minlength=len(some) * FEATURES).reshape(len(some), FEATURES)


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """The curve position of each text; an empty or null one lies where the zero vector does."""
    direction = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))
    keys = []
    for at in range(0, len(texts), 512):  # bounds the matrix of counts
        some = texts[at : at + 512]
        counts = np.concatenate([trigram_counts(some[k : k + 16]) for k in range(0, len(some), 16)])
        vectors = np.sqrt(counts)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        levels = np.clip((vectors @ direction / 4 + 0.5) * (1 << LEVEL_BITS), 0, (1 << LEVEL_BITS) - 1)
        keys.append(hilbert_keys(levels.astype(np.int64), LEVEL_BITS))
    return np.concatenate(keys) if keys else np.empty(0, np.int64)


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, similar documents together.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (in the
    sequence).  All sequences but the last are full.  A null text counts as empty and
    has its end id only; null and repeated ``doc_id`` values are packed like others; other
    columns are not read.  An empty table gives no rows.
    """

    @F.pandas_udf("long")
    def curve(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(curve_keys(list(texts)))

    def cut(doc_id: int | None, start: int, ids: np.ndarray) -> list[tuple]:
        rows, at = [], 0
        while at < len(ids):
            sequence, offset = divmod(start + at, length)
            piece = ids[at : at + length - offset]
            crc = zlib.crc32(piece.astype("<u4").tobytes())
            rows.append((doc_id, at, len(piece), crc, len(ids), sequence, offset))
            at += len(piece)
        return rows

    placed = docs.select("doc_id", "text").withColumn("curve", curve("text"))
    return read_tokens(
        store_tokens(placed, ["curve", "doc_id"], tokenizer),
        cut,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``packed_pieces`` over the table ``documents``."""
    return packed_pieces(read_table(spark, folder, "documents"))
