"""Find personal data: fixed patterns first, then contexts that the found data teach.

Addresses, card and phone numbers have forms of their own and are found directly.  Other
identifiers, such as an account name or a password, are only known by what stands before
them: ``login=``, ``token: "`` or, in running text, the last one to three words ("my login is").
Such labels are learned from the corpus.  After plain words, only words that hold letters and digits count.  Every value that
follows a label is a node of a graph, and so is the label.  Values with a known form are
the seeds.  Scores pass from values to their labels and on to the labels' other values for
a few rounds, and the values of labels that end up trusted are personal data too, whatever
their form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import broadcast_if_small, read_table, stored

KINDS = ["email", "ip", "card", "phone", "secret"]  # the order in which spans are listed

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LABELLED = re.compile(r"""([^\W\d_][\w-]{0,30})[ ]?([:=])[ ]?["']?([^\s"'<>,;]{4,})""")
NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")  # a word with a digit
EDGES = "\"'()<>[]{},;.!?"
MIN_LENGTH = 6  # of an identifier after plain words
SECRET = re.compile(r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}")

ROUNDS = 3
MIN_SCORE = 0.5  # of a label that is trusted
MIN_SEEDS = 3  # different seeds that a trusted label has introduced

SPAN = "struct<place:int,start:int,stop:int,kind:string>"


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (place of the kind, start, stop, kind) of data with a form of its own.

    Matches are leftmost and do not overlap within a kind; one that fails its check is
    dropped.  The time grows with the text's length, whatever it holds.
    """
    spans = []
    at = text.find("@")
    free = 0  # where the next address may start
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, free, "email"))
        at = text.find("@", free)
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            spans.append((3, m.start(), m.end(), "phone"))
    return spans


def labelled_values(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple]:
    """Values after a label: (label, value, its kind if it has a known form, start, stop)."""
    if "=" not in text and ":" not in text:
        return []
    found = []
    for m in LABELLED.finditer(text):
        start, stop = m.span(3)
        kind = next((k for _, a, b, k in known if a < stop and b > start), None)
        if not kind and SECRET.fullmatch(m.group(3)):
            kind = "secret"
        found.append((m.group(1).lower() + m.group(2), m.group(3), kind, start, stop))
    return found


def words_before(text: str, end: int) -> list[str]:
    """The last three words before ``end``, or fewer at the text's start, in lower case."""
    size = 64
    while True:
        words = text[max(0, end - size) : end].split()
        if len(words) > 3 or size >= end:
            return [w.lower() for w in words[-3:]]
        size *= 2


def values_after_words(text: str, known: list[tuple[int, int, int, str]], labelled: list[tuple]) -> list[tuple]:
    """Known data and words of letters and digits, once for each run of one to three words before them.

    Has the form of ``labelled_values``; a space ends the label.  Words that touch a labelled value are left out.
    """
    taken = sorted([s[1:3] for s in known] + [v[3:5] for v in labelled])
    values, at, reached = [s[1:] for s in known], 0, 0
    for m in NUMBERED.finditer(text):
        word = m.group().strip(EDGES)
        start = m.start() + m.group().find(word)
        while at < len(taken) and taken[at][0] < start + len(word):
            reached, at = max(reached, taken[at][1]), at + 1
        if reached <= start and len(word) >= MIN_LENGTH and not set(word) & set(":=/") and any(map(str.isalpha, word)):
            values.append((start, start + len(word), "secret" if SECRET.fullmatch(word) else None))
    found = []
    for start, stop, kind in values:
        first = len(text[:start].rstrip(EDGES)) if start and text[start - 1] in EDGES else start
        if first and text[first - 1].isspace():
            words = words_before(text, first)
            found += [(" ".join(words[-k:]) + " ", text[start:stop], kind, start, stop) for k in range(1, len(words) + 1)]
    return found


def trusted_labels(values: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Labels that mostly introduce personal data, and its kind.

    ``values`` has the columns label, value and seed (the kind of a value with a known form, or
    null).  A label's score for a kind is the mean of its different values' scores; a
    value's score is 1 for a seed, and else the chance that not all its labels are
    wrong.  A label is trusted for its best kind.
    """
    edges = values.groupBy("label", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed"))
    edges = stored(edges, "labelled-values")
    sizes = edges.groupBy("label").agg(F.count("*").alias("n_values"))
    seeds = edges.where("seed is not null").groupBy("value", F.col("seed").alias("kind")).agg(F.lit(1.0).alias("score"))
    scores, labels = seeds, None
    for _ in range(rounds):
        support = F.count(F.when(F.col("score") == 1, 1))
        labels = (
            edges.join(scores, "value")
            .groupBy("label", "kind")
            .agg(F.sum("score").alias("total"), support.alias("n_seeds"))
            .join(sizes, "label")
            .select("label", "kind", "n_seeds", (F.col("total") / F.col("n_values")).alias("score"))
        )
        guesses = (
            edges.where("seed is null")
            .join(labels.where("score > 0.05").select("label", "kind", "score"), "label")
            .groupBy("value", "kind")
            .agg((1 - F.exp(F.sum(F.log(1 - 0.9 * F.col("score"))))).alias("score"))
        )
        scores = seeds.unionByName(guesses)
    best = F.max(F.struct("score", "n_seeds", "kind")).alias("best")
    return (
        labels.groupBy("label").agg(best).select("label", "best.*")
        .where((F.col("score") >= MIN_SCORE) & (F.col("n_seeds") >= MIN_SEEDS))
        .select("label", "kind", "score")
    )


def find_identifiers(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """All personal data in the column ``text`` of ``docs``.

    Returns ``key``, ``known`` (spans with a form of their own) and ``learned`` (spans after a
    trusted label that touch no known one), one row per row of ``docs``.  Spans are
    (place of the kind in ``KINDS``, start, stop, kind) in code points.  A null text
    counts as empty.  Null and repeated keys stay as they are.
    """

    @F.pandas_udf(f"known array<{SPAN}>, labelled array<struct<label:string,value:string,seed:string,start:int,stop:int>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                known = known_spans(text or "")
                labelled = labelled_values(text or "", known)
                rows.append((known, labelled + values_after_words(text or "", known, labelled)))
            yield pd.DataFrame(rows, columns=["known", "labelled"])

    # Partition and place in it number the rows; writing the table fixes the numbers.
    rows = docs.select(F.col(key).alias("key"), scanned("text").alias("found")).select(
        F.monotonically_increasing_id().alias("row"), "key", "found.*"
    )
    rows = stored(rows, "scanned-texts")
    values = rows.where(F.size("labelled") > 0).select("row", "known", F.explode("labelled").alias("v")).select("row", "known", "v.*")
    free = ~F.exists("known", lambda k: (k["start"] < F.col("stop")) & (k["stop"] > F.col("start")))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learned = (
        values.where(free)
        .join(trusted_labels(values), "label")
        .groupBy("row", "start", "stop")
        .agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))  # of the most trusted label
        .groupBy("row")
        .agg(F.collect_list(F.struct(place.alias("place"), "start", "stop", "kind")).alias("learned"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(learned, "row", "left").select(
        F.col("key").alias(key), "known", F.coalesce("learned", none).alias("learned")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, by kind and start, joined by commas."""
    one = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
    return F.array_join(one, ",")


def identifier_report(docs: DataFrame) -> DataFrame:
    """Count and list the personal data of every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (data with a form of its
    own), ``base_sha256`` (of the list of these) and ``spans`` (the list with the learned
    ones), one row per row of ``docs``; see ``find_identifiers`` for odd rows.
    """

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return find_identifiers(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "learned")).alias("spans"),
    )


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """``identifier_report`` over the table ``documents``."""
    return identifier_report(read_table(spark, folder, "documents"))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets; where spans overlap, the first counts."""
    parts, at = [], 0
    for start, stop, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, stop)
    return "".join(parts) + text[at:]


def without_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked by its kind, and ``n_chars``, if there, counted anew.

    Every row stays.  Learned spans are looked up by the text's MD5, so rows with null or
    repeated ids are treated like all others.
    """
    found = find_identifiers(docs.select(F.md5(F.encode("text", "UTF-8")).alias("text_md5"), "text"), "text_md5")
    learned = found.where(F.size("learned") > 0).groupBy("text_md5").agg(F.first("learned").alias("learned"))
    learned = broadcast_if_small(stored(learned, "learned-spans"))

    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, extra in batches:
            out = []
            for text, more in zip(texts, extra):
                spans = [] if text is None else [s[1:] for s in known_spans(text)]
                spans += [] if more is None else [(s["start"], s["stop"], s["kind"]) for s in more]
                out.append(masked(text, spans) if spans else text)
            yield pd.Series(out, dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.md5(F.encode("text", "UTF-8")).alias("text_md5"))
    text = clean("row.text", "learned")
    rows = rows.join(learned, "text_md5", "left").select("row", text.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
