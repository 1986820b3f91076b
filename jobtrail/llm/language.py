"""Language identification from word frequencies, with character n-grams for unseen words.

Every language has a table of how often its words and the character n-grams inside them
occur.  A known word is scored by its log frequency in each language.  An unseen word
falls back to its longest n-grams that the tables know, and from there to shorter ones.
The sums over a text's words give the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import read_table

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # vowel signs and accents of their own belong to the word
MAX_GRAM = 4
SAMPLE_DOCUMENTS = 2000  # about so many labelled documents of each language are learned from
MIN_COUNT = 2  # rarer words and n-grams say nothing reliable about a language


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word with its edges marked; the marks keep them apart from words."""
    marked = f"<{word}>"
    return [marked[k : k + size] for k in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of words and n-grams, as learned by ``learn_languages``."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: list[dict[str, np.ndarray]]  # by size - 1
    unknown: np.ndarray  # for a word of which not even one character is known
    seen: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    HELD_WORDS = 300_000

    def word_score(self, word: str) -> np.ndarray:
        """The word's log frequency per language, or the mean of its longest known n-grams'."""
        if word in self.words:
            return self.words[word]
        for size in range(MAX_GRAM, 0, -1):
            known = [self.grams[size - 1][g] for g in grams(word, size) if g in self.grams[size - 1]]
            if known:
                return np.mean(known, axis=0)
        return self.unknown

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; ``und`` and 0 without letters."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.seen) > self.HELD_WORDS:
            self.seen.clear()
            self.scores.clear()
        for word in words:
            if word not in self.seen:
                self.seen[word] = len(self.scores)
                self.scores.append(self.word_score(word))
        total = np.zeros(len(self.languages))
        for word, n in Counter(words).items():
            total += n * self.scores[self.seen[word]]
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that is kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang) without nulls.

    About ``documents`` documents of each language are used, chosen by a hash of their id,
    or all if there are fewer.  The bound keeps the tables small enough to hand to every
    task, whatever the size of the corpus.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("of_lang"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    # One row per language, as the model itself has; the texts stay where they are.
    sample = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("of_lang") < documents).select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for text in texts for w in LETTERS.findall(text.lower()))
                for word, n in words.items():
                    found[lang, 0, word] += n
                    for size in range(1, MAX_GRAM + 1):
                        for g in grams(word, size):
                            found[lang, size, g] += n
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "size", "item", "n"])

    counts = (
        sample.mapInPandas(counted, "lang string, size int, item string, n long")
        .groupBy("lang", "size", "item")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
    )
    rows = counts.collect()
    languages = sorted({r.lang for r in rows})
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(MAX_GRAM + 1)]
    for r in rows:
        table = tables[r["size"]]
        if r.item not in table:
            table[r.item] = np.full(len(languages), 0.5)  # half a sighting where there was none
        table[r.item][languages.index(r.lang)] = r.n
    for table in tables:
        total = np.sum(list(table.values()), axis=0) if table else 1
        for item in table:
            table[item] = np.log(table[item] / total)
    return LanguageModel(languages, tables[0], tables[1:], np.zeros(len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``language`` (lang, score) predicted from whole texts alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample that it was learned from

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("language", predicted(text))


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` that have an id, a text and a language and aren't held out."""
    usable = docs.select("doc_id", "text", "lang").dropna()
    return learn_languages(usable.where(~held_out()))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document after learning from two thirds of the labelled ones.

    Returns ``doc_id``, ``held_out`` (not learned from, so fit for testing), ``lang_pred``
    and ``score`` (the language's share of the likelihood, 0 to 1), one row per row of
    ``docs``.  Texts that are null or have no letters get ``und`` and 0, and so does
    everything if no row is labelled.  Of languages that score alike, the first in
    alphabetical order wins.  Rows without an id are predicted but never learned from.
    """
    found = identify_languages(docs.select("doc_id", "text"), learn_from_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``predicted_languages`` over the table ``documents``."""
    return predicted_languages(read_table(spark, folder, "documents"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; those without letters or text go.

    This also holds if no language could be learned, for want of labels.
    """

    @F.pandas_udf("boolean")
    def lettered(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t is not None and LETTERS.search(t) is not None).astype(bool)

    model = learn_from_documents(docs)
    if not model.languages:
        return docs.where(lettered("text"))
    named = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    found = identify_languages(named, model)
    return found.where(F.col("language.lang") != UNDETERMINED).select("row.*")
