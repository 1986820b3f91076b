"""Write a corpus as packed token files and check what they hold."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from jobtrail.llm.common import read_table
from jobtrail.llm.tokens import read_tokens, store_tokens


def token_files(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, write the ids in ascending ``doc_id`` order and list the documents read back.

    Returns one row per row of ``docs``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with its end id) and ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers).  A null text counts as empty and has its end id only.
    Rows without a ``doc_id`` come first; rows that share one follow each other.  Other
    columns are not read.  An empty table gives no rows.
    """

    def listed(doc_id: int | None, start: int, ids: np.ndarray) -> list[tuple]:
        return [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))]

    segments = store_tokens(docs.select("doc_id", "text"), ["doc_id"], tokenizer)
    return read_tokens(segments, listed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``token_files`` over the table ``documents``."""
    return token_files(read_table(spark, folder, "documents"))
