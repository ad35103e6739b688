"""License scans by diagonal voting.

Every run of ``GRAM`` words of a document is looked up among the runs of known
license wordings.  A hit at word p of a document and word t of a wording votes
for the diagonal p - t, where a copy of the wording would start.  Words inserted
into or missing from a copy move its later votes to neighbouring diagonals, so
each diagonal is merged with those that follow it closely.  What is merged is then
verified:

- a phrase needs all its votes on one diagonal;
- for a statement one vote is enough to look closer: its words are compared in
  order with the words around the merged diagonals, and a few may be changed or
  missing;
- of a full license text, most words must stand in runs on the merged diagonals.

All of this is joins, aggregations and comparisons with built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
# Words that may be inserted into a statement, besides those changed or missing.
SLACK = 3
# The same for a full license text.
TEXT_SLACK = 24
# Share of a license text's words that must be found.
TEXT_SHARE = 0.6
# Words of a text that are looked up from one row.
PIECE = 64
# Most words of a statement that may be changed or missing; see ``_allowed``.
MOST_CHANGED = 3

# Phrases that name a license by themselves; they must stand word for word.
PHRASES = {
    "mit": ("under the mit license",),
    "apache-2": ("apache license version 2",),
    "cc-by-nc": ("cc by nc",),
}
# Customary statements, found also with small changes.  Words in brackets tell a
# license from others with nearly the same statement; they must stand unchanged.
STATEMENTS = {
    "agpl-3": ("licensed under the gnu [affero] general public license [version 3]",
               "licensed under the gnu [affero] general public license [v3]"),
    "all-rights-reserved": ("all rights reserved",),
    "apache-2": ("licensed under the [apache] license [version 2] 0",
                 "licensed under the [apache] license [v2] 0",
                 "you may not use this [file] except in compliance with the [license]"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "cc-by": ("licensed under a creative commons [attribution 4 0] international license",),
    "cc-by-nc": ("licensed under [cc] by [nc] 4 0",
                 "licensed under a creative commons attribution [noncommercial] 4 0 international license"),
    "gpl-3": ("licensed under the [gnu general] public license [version 3]",
              "licensed under the [gnu general] public license [v3]"),
    "mit": ("released under the [mit] license",
            "permission is hereby granted free of charge to [any person obtaining] a copy of [this software]"),
    "mpl-2": ("this source code form is subject to the terms of the [mozilla] public license v 2 0",),
}
# Full texts, found also with several changed lines.
LICENSE_TEXTS = {
    "apache-2": ("""
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",),
    "bsd": ("""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
        DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
        CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
        OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
        DAMAGE.""",),
    "mit": ("""
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE.""",),
}

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FIRST_LETTER = ord("A")
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words in lower case; null and empty texts have none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), _BETWEEN), lambda w: w != "")


def _grams(words: Column) -> Column:
    last = F.size(words) - GRAM + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(
        *[F.get(words, i - 1 + k) for k in range(GRAM)])))


def _pieces(words: Column, margin: int) -> Column:
    """A text's words in pieces of ``PIECE``, each with up to ``margin`` words
    before and after it and the rest of its last run.  Rows made for single words then
    carry a piece, and a text costs in proportion to its length."""
    def piece(n: Column) -> Column:
        first = F.greatest(n * PIECE - margin, F.lit(0))
        return F.slice(words, first + 1, (n + 1) * PIECE + margin + GRAM - first)

    return F.transform(F.sequence(F.lit(0), F.call_function("div", F.greatest(F.size(words) - 1, F.lit(0)), F.lit(PIECE)).cast("int")), piece)


def _allowed(n_words: int) -> int:
    """Words of a statement that may be changed or missing.  Each costs up to
    ``GRAM`` votes, and one vote must be left wherever they stand."""
    return max(0, min(MOST_CHANGED, n_words // GRAM - 1))


def _coded(statement: str) -> tuple[str, list[str], str, list[str]]:
    """The statement without brackets, its distinct words, and with one letter for
    each word: the statement and its parts in brackets."""
    plain = " ".join(statement.replace("[", " ").replace("]", " ").split())
    distinct = list(dict.fromkeys(plain.split()))
    code = lambda text: "".join(chr(_FIRST_LETTER + distinct.index(w)) for w in text.split())
    return plain, distinct, code(plain), [code(part) for part in re.findall(r"\[([^]]*)\]", statement)]


def _wordings(spark: SparkSession, phrases: Mapping[str, Sequence[str]], statements: Mapping[str, Sequence[str]],
              texts: Mapping[str, Sequence[str]]) -> DataFrame:
    """A row for each run of words of each phrase, statement and text."""
    strings = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    rows = []
    for kind, known in (("phrase", phrases), ("statement", statements), ("text", texts)):
        for label, wording in ((label, wording) for label, several in known.items() for wording in several):
            # Only statements are compared word by word.
            plain, distinct, code, parts = _coded(wording) if kind == "statement" else (" ".join(re.findall(_WORD, wording.lower())), [], "", [])
            length = len(plain.split())
            if length < GRAM:
                raise ValueError(f"a license wording needs at least {GRAM} words: {wording}")
            rows.append(F.struct(
                F.lit(label).alias("label"), F.lit(kind).alias("kind"), F.lit(plain).alias("plain"), F.lit(length).alias("length"),
                strings(distinct).alias("distinct"), F.lit(" " + "".join(chr(_FIRST_LETTER + i) for i in range(len(distinct)))).alias("letters"),
                F.lit(code).alias("code"), strings(parts).alias("parts"), F.lit(_allowed(length)).alias("allowed")))
    listed = spark.range(1).select(F.posexplode(F.array(*rows)).alias("wording", "w")).select("wording", "w.*").withColumn("own", F.split("plain", " "))
    return (listed.select("*", F.posexplode(_grams(F.col("own"))).alias("t", "gram"))
            .withColumn("run", F.slice("own", F.col("t") + 1, GRAM)).drop("own", "plain"))


def _changed(near: Column, code: Column) -> Column:
    """How many words of a statement do not stand in order among the words ``near``,
    both with one letter for each word.

    With as many blanks between the words as may be missing, an edit script
    only inserts or replaces; what it costs beyond the difference in length is the
    words that it replaces."""
    blank = " " * MOST_CHANGED
    spread = F.concat(F.lit(blank), F.regexp_replace(near, "(.)", "$1" + blank))
    return F.levenshtein(spread, code) - (F.length(spread) - F.length(code))


def _merged(lines: DataFrame) -> DataFrame:
    """Each diagonal merged with those that follow it closely: ``near`` reaches to
    the end of the last one's words, and ``covered`` lists the words of the wording
    that stand in runs on any of them."""
    along = Window.partitionBy("row", "wording").orderBy("diagonal")
    close, wide = along.rangeBetween(0, SLACK), along.rangeBetween(0, TEXT_SLACK)
    start = lambda diagonal: F.greatest(diagonal - SLACK, F.lit(0))
    before = start(F.last("diagonal").over(close)) - start(F.col("diagonal"))
    near = F.concat(F.substr("near", F.lit(1), before.cast("int")), F.last("near").over(close))
    runs = F.flatten(F.collect_list(F.when(F.col("kind") == "text", F.col("votes"))).over(wide))
    covered = F.array_distinct(F.flatten(F.transform(runs, lambda t: F.sequence(t, t + GRAM - 1))))
    return lines.select("*", near.alias("wide"), covered.alias("covered")).drop("near").withColumnRenamed("wide", "near")


def scan_licenses(docs: DataFrame, into: str, doc_id: str = "doc_id", text: str = "text",
                  phrases: Mapping[str, Sequence[str]] = PHRASES,
                  statements: Mapping[str, Sequence[str]] = STATEMENTS,
                  texts: Mapping[str, Sequence[str]] = LICENSE_TEXTS) -> DataFrame:
    """One row per document: ``doc_id`` and struct ``into``.

    The struct has ``n_words``; ``n_places``, ``first_word`` and ``last_word``:
    how often phrases stand word for word, and the smallest and largest word
    they start at (from 0, else null); ``phrase_labels`` and ``labels``: sorted
    labels of phrases, and of all wordings; ``score``: the largest share of a
    wording's words found, 1 for a phrase and 0 for none.

    Null and empty texts have no words.  Rows that share an id, or have none, are
    scanned one by one.  An empty table gives no rows.
    """
    known = _wordings(docs.sparkSession, phrases, statements, texts)
    longest = max((len(_coded(x)[2]) for several in statements.values() for x in several), default=0)
    rows = (docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("words"))
            .select("id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(_pieces(F.col("words"), longest + SLACK)).alias("piece", "words")))
    # Place in the text of a piece's first word, and of its first run of its own.
    rows = rows.withColumn("own", F.col("piece") * PIECE).withColumn("at", F.greatest(F.col("own") - longest - SLACK, F.lit(0)))
    grams = F.slice(F.coalesce(_grams(F.col("words")), F.array().cast("array<bigint>")), (F.col("own") - F.col("at") + 1).cast("int"), F.lit(PIECE))
    # The first element stands for the document itself, so that one without a hit keeps a row.
    none = F.when(F.col("piece") == 0, F.array(F.lit(None).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("id", "row", "n_words", "words", "own", "at", (F.col("piece") == 0).cast("int").alias("extra"), F.posexplode(F.concat(none, grams)).alias("p", "gram"))
    rows = rows.withColumn("place", F.col("own") + F.col("p") - F.col("extra"))
    # A few hundred rows, as many as the wordings have words.
    diagonal = F.col("place") - F.col("t")
    start = F.greatest(diagonal - SLACK, F.lit(0))
    hits = (rows.join(F.broadcast(known), "gram", "left").where(f"place < own OR run = slice(words, place - at + 1, {GRAM})")
            .select("id", "row", "n_words", "wording", "label", "kind", "length", "distinct", "letters", "code", "parts", "allowed", "t",
                    diagonal.alias("diagonal"), F.when(F.col("kind") == "statement", F.slice(
                        "words", start - F.col("at") + 1, diagonal + F.col("length") + SLACK - start)).alias("near"))
            .repartition("row"))
    of_line = ["id", "n_words", "label", "kind", "length", "distinct", "letters", "code", "parts", "allowed", "near"]
    lines = hits.groupBy("row", "wording", "diagonal").agg(*[F.first(c).alias(c) for c in of_line], F.collect_set("t").alias("votes"))
    # A blank for words that the statement doesn't have.
    lines = lines.withColumn("near", F.array_join(F.transform("near", lambda w: F.substr(
        F.col("letters"), (F.array_position("distinct", w) + 1).cast("int"), F.lit(1))), ""))
    lines = _merged(lines)
    whole = (F.col("kind") == "phrase") & (F.size("votes") == F.col("length") - GRAM + 1)
    stands = F.forall("parts", lambda part: F.contains("near", part))
    missing = F.col("length") - F.size("covered")
    changed = (F.when(whole, 0).when((F.col("kind") == "statement") & stands, _changed(F.col("near"), F.col("code")))
               .when(F.col("kind") == "text", missing))
    most = F.when(F.col("kind") == "text", (1 - TEXT_SHARE) * F.col("length")).otherwise(F.col("allowed"))
    lines = lines.select("row", "id", "n_words", "label", "diagonal", "length", most.alias("most"), whole.alias("whole"), changed.alias("changed"))
    found, place = F.col("changed") <= F.col("most"), F.when(F.col("whole"), F.col("diagonal")).cast("long")
    return lines.groupBy("row").agg(F.first("id").alias(doc_id), F.struct(
        F.first("n_words").alias("n_words"), F.count(place).alias("n_places"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, 1 - F.col("changed") / F.col("length"))), F.lit(0.0)).alias("score")).alias(into)).drop("row")
