"""Find licence notices in texts by phrases and by templates with optional and replaceable parts.

A template is the notice's wording with SPDX markup: ``<<beginOptional>>`` and ``<<endOptional>>``
enclose words that may be left out, and ``<<var;words=N>>`` stands for up to N words of any kind, such as
a name.  It is compiled to an automaton over words.  A text matches where it has all other words exactly,
in order, whatever their case, spacing and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import read_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use
        this file except in compliance with the License<<endOptional>>""",
    "gpl-2.0": """<<beginOptional>>licensed under the<<endOptional>> GNU General Public License <<beginOptional>>as
        published by the Free Software Foundation; either<<endOptional>> version 2""",
    "gpl-3.0": """<<beginOptional>>licensed under the<<endOptional>> GNU General Public License <<beginOptional>>as
        published by the Free Software Foundation, either<<endOptional>> version 3""",
    "cc-by-4.0": "<<beginOptional>>licensed under<<endOptional>> CC BY 4.0",
    "cc-by-sa-4.0": "<<beginOptional>>licensed under<<endOptional>> CC BY-SA 4.0",
    "cc-by-nc-4.0": "<<beginOptional>>licensed under<<endOptional>> CC BY-NC 4.0",
    "mit-notice": """<<beginOptional>>Copyright <<var;words=12>><<endOptional>> Released under <<beginOptional>>the terms
        of<<endOptional>> the MIT License""",
    "mit-licensed": """<<beginOptional>>Copyright <<var;words=12>><<endOptional>> Licensed under <<beginOptional>>the terms
        of<<endOptional>> the MIT License""",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files <<beginOptional>>(the "Software")<<endOptional>>, to deal in <<var;words=2>>
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
        IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        <<beginOptional>>(subject to the limitations in the disclaimer below)<<endOptional>> provided that the following
        conditions are met: <<var;words=1>> Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. <<var;words=1>> Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. <<beginOptional>><<var;words=1>> All advertising materials mentioning
        features or use of this software must display the following acknowledgement: This product includes software
        developed by <<var;words=20>><<endOptional>> <<beginOptional>><<var;words=1>> Neither the name of
        <<var;words=20>> may be used to endorse or promote products derived from this software without specific prior
        written permission.<<endOptional>> THIS SOFTWARE IS PROVIDED BY <<var;words=20>> "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
        LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
        CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE""",
}

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8: digits, letters and all beyond ASCII
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>")


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case, as UTF-8."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Template:
    """An automaton that accepts the word sequences a template allows."""

    def __init__(self, markup: str) -> None:
        self.words: list[bytes | None] = []  # what leads from a state to the next one; None: any word
        self.jumps: dict[int, set[int]] = {}  # states reached without a word
        begun, at = [], 0
        for mark in [*MARKUP.finditer(markup), None]:
            self.words += words_of(markup[at : mark.start() if mark else None])
            if mark is None:
                break
            at = mark.end()
            if mark.group(1) == "beginOptional":
                begun.append(len(self.words))
            elif mark.group(1) == "endOptional":
                self.jumps.setdefault(begun.pop(), set()).add(len(self.words))
            else:
                start, n = len(self.words), int(mark.group(2))
                self.words += [None] * n
                for k in range(n):
                    self.jumps.setdefault(start + k, set()).add(start + n)
        self.first = self.reach({0})
        self.starts = {self.words[s] for s in self.first if s < len(self.words)}
        optional = {k for s, ends in self.jumps.items() for e in ends for k in range(s, e)}
        self.mandatory = {w for k, w in enumerate(self.words) if k not in optional and w}

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that jumps lead to from them."""
        found, new = set(states), list(states)
        while new:
            more = self.jumps.get(new.pop(), set()) - found
            found |= more
            new += more
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted sequence that begins at ``start`` ends, or None."""
        states, end = self.first, None
        for at in range(start, len(words) + 1):
            if len(self.words) in states:
                end = at
            if at == len(words):
                break
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[at])})
            if not states:
                break
        return end


def find_notices(words: list[bytes], phrases: dict[str, str], templates: dict[str, Template]) -> list[tuple]:
    """(label, whether by a template, first word, word after the last) of all phrases and notices."""
    present, found = set(words), []
    for phrase, label in phrases.items():
        wanted = words_of(phrase)
        if present.issuperset(wanted):
            for at in range(len(words) - len(wanted) + 1):
                if words[at] == wanted[0] and words[at : at + len(wanted)] == wanted:
                    found.append((label, False, at, at + len(wanted)))
    for label, template in templates.items():
        if present.issuperset(template.mandatory):
            end = 0
            for at, word in enumerate(words):
                if at >= end and word in template.starts and (stop := template.match(words, at)):
                    found.append((label, True, at, stop))
                    end = stop
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` with the columns ``n_words`` and ``notices`` (label, template, start, stop: in words)."""
    compiled = {label: Template(markup) for label, markup in templates.items()}

    @F.pandas_udf("n_words long, notices array<struct<label:string,template:boolean,start:long,stop:long>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(w), find_notices(w, phrases, compiled)) for w in map(words_of, texts)]
            yield pd.DataFrame(rows, columns=["n_words", "notices"])

    return docs.withColumn("found", scanned("text")).select(*docs.columns, "found.*")


def license_report(docs: DataFrame) -> DataFrame:
    """Labels of the licences that each document names.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and ``last_word`` (smallest and
    largest start of one, or null), ``base_labels`` (by phrases), ``labels`` (by templates too) and ``score``: 1 if
    a whole notice was found, 0.5 if only a phrase, 0 if nothing; one row per row of ``docs``.  A null
    text counts as empty.  Ids may be null or repeat; other columns are not read.
    """
    found = scan_licenses(docs.select("doc_id", "text"))
    base = F.filter("notices", lambda n: ~n["template"])
    starts = F.transform(base, lambda n: n["start"])

    def joined(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.when(F.exists("notices", lambda n: n["template"]), 1.0).when(F.size(base) > 0, 0.5).otherwise(0.0).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """``license_report`` over the table ``documents``."""
    return license_report(read_table(spark, folder, "documents"))
