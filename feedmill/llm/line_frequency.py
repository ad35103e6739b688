"""Quality rules, with lines that recur across the documents of a host.

Menus, notices and other boilerplate show as lines that many documents of one
host share.  Such lines are taken out.  Per-document rules (length, repetition) judge
the whole text first and then what is left of it, and a document that little is
left of is rejected.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.storage import free_name, stored
from feedmill.llm.texts import with_result

ship_by_value(__name__)

WINDOW = 8
# A line is boilerplate in more distinct documents of a host than this, however
# many documents the host has.
DOCUMENTS_PER_LINE = 20
# A document with fewer words fails the per-document rules.
LEAST_WORDS = 20
# A document is depleted if a smaller share of its words is left than this.
LEAST_LEFT = 0.3

MEASURES = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
            "n_line_words:long,left_repeat_words:long,left:string>")
_SPACES = " \t\n\r\x0b\x0c"
_SYMBOL = re.compile(r"[#*$%&|<>]")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur at least twice, the first one included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Number windows of 2, 4 and 8 words by the numbers of their halves.
    width = 1
    while width < window:
        names = np.unique(names[:-width] * len(words) + names[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def line_key(words: list[bytes]) -> int:
    """A line's digest without case and spacing."""
    import xxhash

    return xxhash.xxh64_intdigest(b" ".join(words).lower()) - (1 << 63)


def line_keys(text: str | None) -> list[int]:
    """Each distinct line with a word once."""
    return list({line_key(words) for words in map(bytes.split, (text or "").encode().split(b"\n")) if words})


def measure(text: str | None, recurring: list[int] | None) -> dict:
    """Counts for the per-document rules, and the text without its recurring lines."""
    whole = text or ""
    words = whole.encode().split()
    seen, repeats, left, gone = set(), 0, [], 0
    recurring = frozenset(recurring or ())
    for line in whole.split("\n"):
        own = line.encode().split()
        if own:
            repeats += line in seen
            seen.add(line)
            if recurring and line_key(own) in recurring:
                gone += len(own)
                continue
        left.append(line)
    repeated = repeated_words(words)
    rest = "\n".join(left) if gone else text
    return {"n_words": len(words), "word_chars": len(whole) - sum(map(whole.count, _SPACES)),
            "n_symbols": len(_SYMBOL.findall(whole)), "n_dup_lines": repeats, "n_repeat_words": repeated, "n_line_words": gone,
            "left_repeat_words": repeated_words(rest.encode().split()) if gone else repeated, "left": rest}


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short or repeats too much of itself."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > 30 * n_words)


def recurring_lines(texts: DataFrame, documents_per_line: int) -> DataFrame:
    """The recurring lines of each distinct text, from columns ``site``, ``digest``
    and ``lines``; texts without any are left out."""
    lines = texts.select("site", "digest", F.explode("lines").alias("line")).distinct()
    frequent = lines.groupBy("site", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > documents_per_line)
    return lines.join(frequent.select("site", "line"), ["site", "line"]).groupBy("site", "digest").agg(F.collect_list("line").alias("recurring"))


def judge_lines(docs: DataFrame, host: str = "source", text: str = "text",
                documents_per_line: int = DOCUMENTS_PER_LINE) -> DataFrame:
    """Take the recurring lines out of every ``text`` and judge the document.
    These columns come (replacing any of the same name): ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_line_words`` (words in lines above the limit), ``base_failed`` (by the
    per-document rules on the whole text) and ``kept`` (what is left passes them
    too and is enough).

    Documents with equal texts count once for a line's frequency, so copies do
    not make each other boilerplate.  A null host is a host of its own.  Null
    and empty texts have no words and fail the per-document rules.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_line_words"]
    names = [c for c in docs.columns if c == text or c.lower() not in (*added, "base_failed", "kept")]
    site, digest, packed, recurring, into = (free_name(docs, name) for name in ("site", "digest", "packed", "recurring", "measures"))
    keys = {site: F.coalesce(F.concat(F.lit("="), F.col(f"`{host}`").cast("string")), F.lit("")), digest: F.xxhash64(f"`{text}`")}
    texts = docs.select(keys[site].alias("site"), keys[digest].alias("digest"), F.col(f"`{text}`").alias("text"))
    lines = with_result(texts, "text", "lines", "array<long>", lambda: lambda several: [line_keys(x) for x in several])
    found = recurring_lines(stored(lines.drop("text"), "lines"), documents_per_line)
    # Texts are compressed on their way to their lines.
    sent = with_result(docs.withColumns(keys).select(*[F.col(f"`{c}`") for c in names], site, digest), text, packed, "binary",
                       lambda: lambda several: [None if x is None else zlib.compress(x.encode(), 1) for x in several]).drop(text)
    met = sent.join(found.select(F.col("site").alias(site), F.col("digest").alias(digest), F.col("recurring").alias(recurring)), [site, digest], "left")
    both = met.withColumn(packed, F.struct(F.col(packed).alias("text"), F.col(recurring).alias("recurring"))).drop(recurring, site, digest)
    judged = with_result(both, packed, into, MEASURES, lambda: lambda several: [
        measure(None if x["text"] is None else zlib.decompress(x["text"]).decode(), x["recurring"]) for x in several])
    m = {c: F.col(f"{into}.{c}") for c in (*added, "left_repeat_words", "left")}
    failed = fails_rules(m["n_words"], m["n_repeat_words"])
    left = m["n_words"] - m["n_line_words"]
    return judged.select(
        *[m["left"].alias(c) if c == text else F.col(f"`{c}`") for c in names], *[m[c].alias(c) for c in added], failed.alias("base_failed"),
        (~failed & ~fails_rules(left, m["left_repeat_words"]) & (left >= LEAST_LEFT * m["n_words"])).alias("kept"))
