"""Language identification with rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of
frequency.  A document's own most frequent n-grams are ranked the same way, and
the language whose ranks are least out of place is predicted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.texts import with_result

ship_by_value(__name__)

PROFILE_SIZE = 400
_GAP = 0x20
_BMP = 1 << 16


def letter_table() -> np.ndarray:
    """Lower-case letter for every code of the basic plane; others are gaps."""
    table = np.full(_BMP, _GAP, np.uint64)
    for code in range(_BMP):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def ngrams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """All 1- to 3-grams of a text's letters as numbers, repeats included.

    Words are set off by one gap on both sides; a gap alone is no n-gram and
    none has a gap inside."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    high = codes >= _BMP
    folded = letters[np.where(high, _GAP, codes)]
    if high.any():
        beyond = {c: c if chr(c).isalpha() else _GAP for c in np.unique(codes[high]).tolist()}
        folded[high] = [beyond[c] for c in codes[high].tolist()]
    c = np.concatenate(([_GAP], folded, [_GAP])).astype(np.uint64)
    gap = c == _GAP
    keep = np.ones(len(c), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    c, gap = c[keep], gap[keep]
    if len(c) < 3:
        return np.empty(0, np.int64)
    two = c[:-1] << np.uint64(21) | c[1:]
    three = two[:-1] << np.uint64(21) | c[2:]
    return np.concatenate((c[~gap], two, three[~gap[1:-1]])).view(np.int64)


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams; of equally frequent ones the smaller
    number comes first."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


class Profiles(NamedTuple):
    """Ranks of n-grams (rows, in ascending order) in languages (columns); an
    n-gram that a profile lacks has the profile size."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None, letters: np.ndarray, size: int) -> dict:
        own = ranked(ngrams(text, letters), size)
        if not len(own) or not self.languages:
            return {"lang": "und", "score": 0.0}
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], size)
        place = np.arange(len(own))[:, None]
        distance = np.where(ranks < size, np.abs(ranks - place), size).mean(axis=0)
        best = int(distance.argmin())
        return {"lang": self.languages[best], "score": float(1 - distance[best] / size)}


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of the languages that ``docs`` name, from all their texts.

    Rows with a null language are left out, repeated rows count each time, and an
    empty table gives no language.  N-grams are counted per task
    before they are shuffled; the driver gets ``size`` rows for a language."""
    def count(batches):
        letters, totals = letter_table(), {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), 256):
                    grams, n = np.unique(np.concatenate([ngrams(x, letters) for x in texts.iloc[at:at + 256]]), return_counts=True)
                    totals.setdefault(name, []).append(pd.Series(n, grams))
                    if len(totals[name]) > 64:
                        totals[name] = [pd.concat(totals[name]).groupby(level=0).sum()]
        for name, parts in totals.items():
            total = pd.concat(parts).groupby(level=0).sum()
            yield pd.DataFrame({"lang": name, "gram": total.index.to_numpy(np.int64), "n": total.to_numpy()})

    counts = (docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # Filtered by the row number itself, each task cuts its own part of a language first.
    top = (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
           .select("lang", "gram", (F.col("place") - 1).alias("rank")).toPandas())
    languages = sorted(top["lang"].unique())
    table = top.pivot(index="gram", columns="lang", values="rank").reindex(columns=languages).fillna(size).sort_index()
    return Profiles(languages, table.index.to_numpy(np.int64), table.to_numpy(np.int64))


def identify_language(docs: DataFrame, profiles: Profiles, into: str, size: int = PROFILE_SIZE,
                      text: str = "text") -> DataFrame:
    """Add column ``into``, a struct of ``lang`` and ``score`` (0 to 1, higher
    for a better fit), from each whole text and nothing else.

    A text that is null or has no letter, and every text when no language was
    learned, gets ``und`` with score 0.  Of equally near languages the first in
    alphabetical order is taken."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def start():
        letters, known = letter_table(), Profiles(*sent.value)
        return lambda texts: [known.predict(x, letters, size) for x in texts]

    return with_result(docs, text, into, "struct<lang:string,score:double>", start)
