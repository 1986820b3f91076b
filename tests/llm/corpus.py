"""Small document tables for the tests; all words, names and numbers in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, row string, spans int, start double, n_chars long"


def words(seed: int, n: int, stock: str = "bcdfgklmnprst") -> list[str]:
    """Pronounceable invented words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choice(stock) + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n)]


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None, langs: list[str | None] | None = None) -> DataFrame:
    """The texts as a table that also has columns named like some that operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = [None] * len(texts) if langs is None else langs
    rows = [(i, t, lang, None, "x", 1, 0.5, None if t is None else len(t)) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one without letters, one very long word and long repeats."""
    return [None, "", " \n\t ", "123 456 !?", "a" * 30_000, "xy z" * 500, "Ça va ? ẞ́ \U0001f600", "same text here", "same text here"]
