"""Rebuild conversations from messages that quote each other.

Lines that begin with ``>`` quote another message, lines with ``> >`` what that one had quoted, and so on.
The lines, neighbouring lines and paragraphs of each passage are normalised and hashed, so a quote of part
of a message is linked too.  For every quoted piece the latest earlier message of the channel that wrote it
is looked up, and the one that shares most with the quote is answered.  Replies then follow what they answer,
without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import stored
from jobtrail.operators.ordering import with_running_total

MARKS = r"^(?:\s?>)+"


def with_passages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``passages``: the unbroken runs of lines of one quote level in ``text``, as (level, body)."""
    lines = F.transform(
        F.split(F.regexp_replace("text", "\r\n?", "\n"), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, MARKS + " ?", "").alias("body"),
        ),
    )
    begins = F.expr("filter(sequence(1, size(lines)), n -> n = 1 OR lines[n - 1].level <> lines[greatest(n - 2, 0)].level)")
    runs = F.expr("""
        transform(begins, (n, k) -> struct(
            lines[n - 1].level AS level,
            array_join(transform(slice(lines, n, coalesce(get(begins, k + 1), size(lines) + 1) - n), x -> x.body), '\n') AS body
        ))""")
    return (
        messages.withColumn("lines", lines).withColumn("begins", begins).withColumn("passages", runs).drop("lines", "begins")
    )


def piece_hashes(body: Column) -> Column:
    """Hashes of a passage's lines, pairs of neighbouring lines and paragraphs, and of the whole.

    They are the same for pieces that differ only in case, spacing or line breaks; blank pieces have none.
    """

    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))

    lines = F.split(body, r"\n(?:\s*\n)*")
    pairs = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), lambda a, b: F.concat(a, F.lit(" "), b))
    pieces = F.concat(lines, F.filter(pairs, lambda p: p.isNotNull()), F.split(body, r"\n\s*\n"), F.array(body))
    pieces = F.filter(F.transform(pieces, plain), lambda p: p != "")
    return F.transform(F.array_distinct(pieces), lambda p: F.xxhash64(p))


def reply_targets(messages: DataFrame) -> DataFrame:
    """(row, parent): for each message that quotes, the row of the message that it answers.

    ``messages`` has row, channel, sent and passages.  The least nested quotes of which an earlier message wrote
    a piece decide.  Of the messages that were the latest to write one of their pieces, the one that wrote
    most of them is answered, and of several such the latest.
    """
    hashes = F.transform("passages", lambda p: F.struct(p["level"].alias("level"), piece_hashes(p["body"]).alias("pieces")))
    dated = stored(messages.where("sent is not null").select("row", "channel", "sent", hashes.alias("hashed")), "hashed-passages")
    parts = dated.select("row", "channel", "sent", F.explode("hashed").alias("p"))
    parts = parts.select("row", "channel", "sent", "p.level", F.explode("p.pieces").alias("piece")).distinct()
    parts = parts.withColumn("own", (F.col("level") == 0).cast("long"))
    # In this order, the number of written pieces before a quoted one is the number of the latest that may match it.
    order = [F.col("channel"), F.col("piece"), F.col("sent"), F.col("own"), -F.col("row"), F.col("level")]
    counted = stored(with_running_total(parts, order, "own", "before"), "counted-pieces")
    written = counted.where("own = 1").select(
        (F.col("before") + 1).alias("before"), "piece", F.col("channel").alias("of"), F.col("row").alias("parent")
    )
    found = counted.where("own = 0").join(written, ["before", "piece"]).where(F.col("channel").eqNullSafe(F.col("of")))

    def pieces(level: Column) -> Column:
        return F.flatten(F.transform(F.filter("hashed", lambda p: p["level"] == level), lambda p: p["pieces"]))

    wrote = dated.select(F.col("row").alias("parent"), F.col("sent").alias("answered"), pieces(F.lit(0)).alias("wrote"))
    rivals = found.select("row", "level", "parent").distinct().join(dated.select("row", "hashed"), "row")
    rivals = rivals.select("row", "level", "parent", pieces(F.col("level")).alias("quoted")).join(wrote, "parent")
    shared = F.size(F.array_intersect("quoted", "wrote"))
    rank = F.struct((-F.col("level")).alias("level"), shared.alias("shared"), "answered", (-F.col("parent")).alias("parent"))
    return rivals.groupBy("row").agg(F.max(rank).alias("best")).select("row", (-F.col("best.parent")).alias("parent"))


def threads(replies: DataFrame) -> DataFrame:
    """(row, root, depth) of every message of ``replies`` (row, parent or null).

    Every round looks twice as far up as the one before, so the longest chain of replies takes few rounds.
    """
    top = F.col("parent").isNull()
    paths = replies.select(
        "row", F.coalesce("parent", "row").alias("up"), F.when(top, 0).otherwise(1).alias("depth"), top.alias("done")
    )
    paths = stored(paths, "reply-paths")
    while not paths.where("not done").isEmpty():
        above = paths.select(F.col("row").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        longer = paths.where("not done").join(above, "up")
        longer = longer.select("row", F.col("higher").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        paths = stored(paths.where("done").union(longer), "reply-paths")
    return paths.select("row", F.col("up").alias("root"), "depth")


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """Order messages as conversations by what they quote, and take the quotes out.

    ``messages`` has ``channel``, ``sent`` (a number that grows with time), ``role`` and ``text``.  Returns ``channel``,
    ``thread`` (``sent`` of the conversation's first message), ``depth`` (replies between the two), ``sent``,
    ``parent`` (``sent`` of the answered message, or null), ``role`` and ``text`` (without quotes), sorted in this order;
    one row per row of ``messages``.

    A message without quotes, or whose quotes no earlier message of the channel wrote, begins a conversation.  So does one without a time; a
    null text gives an empty one.  Of equal messages sent at the same time, the one stored first is answered.  Rows without a
    channel share one.
    """
    numbered = messages.select(F.monotonically_increasing_id().alias("row"), "channel", "sent", "role", F.coalesce("text", F.lit("")).alias("text"))
    parsed = stored(with_passages(numbered).drop("text"), "parsed-messages")
    replies = parsed.select("row").join(reply_targets(parsed), "row", "left")
    replies = stored(replies, "replies")
    times = parsed.select("row", "sent")
    own = F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"])
    found = (
        parsed.join(threads(replies), "row")
        .join(replies, "row")
        .join(times.select(F.col("row").alias("root"), F.col("sent").alias("thread")), "root")
        .join(times.select(F.col("row").alias("parent"), F.col("sent").alias("answered")), "parent", "left")
    )
    return found.select(
        "channel", "thread", "depth", "sent", F.col("answered").alias("parent"), "role", F.trim(F.array_join(own, "\n")).alias("text")
    ).orderBy("channel", "thread", "depth", "sent")
