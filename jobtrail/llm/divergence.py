"""How differently the sources of a language use its words.

Every document belongs to a group, its language and source.  A group's share of a term is smoothed and kept
as a whole number of billionths, so all figures are exact.  Two groups of a language diverge by the sum
of their shares' differences over all terms that the language keeps.

Most terms are absent from most groups.  So a group is stored as sorted arrays of its terms' numbers and
counts, cut into slices of ``SLICE`` terms, and every pair of groups is one task per slice: the shorter
array is looked up in the longer one, which prices the terms that both have, then those that only one has.
Terms that neither has all cost the same, and need only be counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtrail.llm.common import read_table, stored
from jobtrail.operators.ordering import with_global_position

LEAST_DOCUMENTS = 30  # of a language that hold a term, for the term to be kept
SMOOTHING = 5  # is added to every count
UNIT = 1_000_000_000  # shares are whole numbers of this part
TOP_TERMS = 50
SLICE = 1 << 16
HELD_TERMS = 500_000  # that a task counts before it hands them on

# A-Z become a-z; every other character below 128 but a-z parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term by ``lang`` and ``source``; each group also has a row without a term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            found = [(*group, t, n, held[t]) for group, (all_, held) in groups.items() for t, n in all_.items()]
            found += [(*group, None, 0, 0) for group in groups]
            langs, sources, terms, n, held = zip(*found)
            terms = pa.array(terms, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sources, pa.string()), terms, pa.array(n, pa.int64()), pa.array(held, pa.int64())],
                names=["lang", "source", "term", "n", "docs"],
            )

        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                occurrences, holders = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                terms = text.as_py().translate(TERM_BYTES).split()
                size -= len(holders)
                occurrences.update(terms)
                holders.update(set(terms))
                size += len(holders)
                if size >= HELD_TERMS:
                    yield rows()
                    groups.clear()
                    size = 0
        if groups:
            yield rows()

    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    found = texts.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, ``kept`` terms being possible."""
    return F.expr(f"1 + ({UNIT}BD * ({n} + {SMOOTHING})) div ({total} + {SMOOTHING}BD * kept)")


def shares(n: np.ndarray, total: int, kept: int) -> np.ndarray:
    """``share`` for arrays, by long division, since the products can exceed 64 bits."""
    rest, whole, result = n + SMOOTHING, total + SMOOTHING * kept, 0
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // whole, rest % whole
    return 1 + result


def priced(a: tuple, b: tuple, kept: int) -> int:
    """The sum of the shares' differences over the terms that one of two groups has, or both.

    Each side is (sorted term numbers, their counts, the group's occurrences in all slices).
    """
    (few, few_n, few_total), (many, many_n, many_total) = sorted((a, b), key=lambda side: len(side[0]))
    none = np.zeros(1, np.int64)
    # Numbers are looked up in ascending order, and each search starts from the last one's place.
    place = np.searchsorted(many, few)
    both = np.zeros(len(few), bool)
    inside = place < len(many)
    both[inside] = many[place[inside]] == few[inside]
    other_n = np.zeros(len(few), np.int64)
    other_n[both] = many_n[place[both]]
    only_many = np.ones(len(many), bool)
    only_many[place[both]] = False
    first = np.abs(shares(few_n, few_total, kept) - shares(other_n, many_total, kept)).sum()
    second = np.abs(shares(many_n[only_many], many_total, kept) - shares(none, few_total, kept)).sum()
    return int(first + second)


def merged(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """One slice of a pair of groups; a group without terms there has no row."""
    empty = np.empty(0, np.int64)
    known = left if len(left) else right
    kept, totals = int(known["kept"].iloc[0]), [int(known[f"{s}_total"].iloc[0]) for s in "ab"]
    sides = []
    for rows, total in zip((left, right), totals):
        terms = np.array(rows["terms"].iloc[0].tolist(), np.int64).reshape(-1) if len(rows) else empty
        counts = np.array(rows["counts"].iloc[0].tolist(), np.int64).reshape(-1) if len(rows) else empty
        sides.append((terms, counts, total))
    union = len(np.union1d(sides[0][0], sides[1][0]))
    return pd.DataFrame({"lang": [key[0]], "a": [key[1]], "b": [key[2]], "value": [priced(*sides, kept)], "present": [union]})


def pair_divergence(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for both orders of every two groups of a language."""
    a, b = (groups.select("lang", F.col("source").alias(s), F.col("total").alias(f"{s}_total"), "kept") for s in "ab")
    pairs = stored(a.join(b.drop("kept"), "lang").where("a < b"), "pairs")
    cell = F.struct(F.col("term_id").alias("t"), "n")
    slices = used.groupBy("lang", "source", F.shiftright("term_id", SLICE.bit_length() - 1).alias("slice")).agg(
        F.sort_array(F.collect_list(cell)).alias("cells")
    )
    slices = stored(slices.select("lang", "source", "slice", F.col("cells.t").alias("terms"), F.col("cells.n").alias("counts")), "slices")
    columns = ["lang", "a", "b", "slice", "terms", "counts", "a_total", "b_total", "kept"]
    left, right = (
        # Fresh names keep the two sides apart, which come from the same tables.
        slices.withColumnRenamed("source", s).join(pairs, ["lang", s]).select([F.col(c).alias(c) for c in columns])
        for s in "ab"
    )
    keys = columns[:4]
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(merged, "lang string, a string, b string, value long, present long")
    found = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("present").alias("present"))
    absent = (F.col("kept") - F.coalesce("present", F.lit(0))) * F.abs(share("0", "a_total") - share("0", "b_total"))
    value = F.when(F.col("kept") > 0, F.coalesce("value", F.lit(0)) + absent).otherwise(0).cast("long").alias("value")
    orders = [F.struct(F.col(s).alias("source"), F.col(o).alias("item")) for s, o in ("ab", "ba")]
    return pairs.join(found, ["lang", "a", "b"], "left").select("lang", "a", "b", value).select("lang", F.inline(F.array(*orders)), "value")


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from the others, and the terms that it favours.

    Terms are runs of letters a-z, A-Z lower-cased, and of characters beyond ASCII.  A language keeps those that at
    least ``LEAST_DOCUMENTS`` of its documents hold.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 by descending value, then ``item``).  In part ``pair``, ``item`` is another source of the language and ``value`` the sum
    of the shares' differences in billionths; all are listed.  In part ``term``, it is a term and by how much its share exceeds
    the language's, for the ``TOP_TERMS`` most favoured.

    Null texts, languages and sources count as empty.  Repeated rows count each time.  A language that keeps no term has
    pairs at distance 0.  Other columns are not read.  An empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = with_global_position(terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), [F.col("lang"), F.col("term")], "term_id")
    used = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.na.fill(0), "groups")

    excess = share("n", "total") - share("lang_n", "lang_total")
    favoured = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), excess.cast("long").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favoured = favoured.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    pairs = pair_divergence(used, groups).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    parts = pairs.withColumn("part", F.lit("pair")).select(*columns), favoured.withColumn("part", F.lit("term")).select(*columns)
    return parts[0].union(parts[1])


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """``source_divergence`` over the table ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))
