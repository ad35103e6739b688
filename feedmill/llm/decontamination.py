"""Finding benchmark questions and answers inside training documents.

All windows of consecutive benchmark words go into one Aho-Corasick automaton
over word numbers, and every document runs through it once, however many
windows there are.  Matches are mapped to their place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.storage import free_name, stored
from feedmill.llm.texts import with_result

ship_by_value(__name__)

WINDOW = 13
# Benchmark words that one automaton may hold; each takes about 1 KB there.
WORDS_PER_AUTOMATON = 200_000

# ASCII letters and digits and everything beyond ASCII make words; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = ("struct<n_words:long,n_hit:long,item_ids:array<string>,"
         "spans:array<struct<first_word:long,last_word:long,start:long,end:long>>>")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class BenchmarkScanner:
    """One automaton over the windows of ``items`` (id, text)."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[at:at + window]), set()).update([item] if item is not None else [])
        self.found = [(len(key), ids) for key, ids in windows.items()]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for value, key in enumerate(windows):
            self.automaton.add_word(key, value)
        self.automaton.make_automaton()

    def scan(self, text: str | None, earlier: dict | None = None) -> dict:
        """Words, hit words, matched items and hit spans of a text; spans count
        words from 0 and give character offsets, the end excluded.  ``earlier``
        is the result for other benchmark items, to be included."""
        words = words_of(text)
        runs = [[s["first_word"], s["last_word"]] for s in earlier["spans"]] if earlier else []
        items = set(earlier["item_ids"]) if earlier else set()
        if self.found:
            numbers = tuple(map(self.numbers.get, words, repeat(0)))
            for last, value in self.automaton.iter(numbers):
                length, ids = self.found[value]
                items |= ids
                runs.append([last - length + 1, last])
        merged: list[list[int]] = []
        for first, last in sorted(runs):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        places = [m.span() for m in _WORD.finditer(text)] if merged else []
        return {"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in merged), "item_ids": sorted(items),
                "spans": [{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]}
                          for a, b in merged]}


def _parts(benchmark: DataFrame, item_id: str, text: str, words: int) -> Iterable[list[tuple]]:
    """The items in parts of about ``words`` words each, one after the other."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.size(F.split("text", r"[\s\p{Punct}]+")))).first()[0] or 0
    parts = -(-total // words) or 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str, window: int = WINDOW,
                   text: str = "text", item_id: str = "item_id", item_text: str = "text",
                   words_per_automaton: int = WORDS_PER_AUTOMATON) -> DataFrame:
    """Add column ``into`` (see ``FOUND``): what each whole text shares with the
    benchmark.

    An item occurs where ``window`` of its words in a row do; an item with fewer
    words, where all of them do.  ``n_hit`` counts the text's words inside any
    occurrence and ``item_ids`` are strings in ascending order.  Null and empty
    texts have no words, null items match nothing, and an item without an id
    counts as hit words only.  Repeated rows get equal results.

    A benchmark of more than ``words_per_automaton`` words is scanned in parts,
    one pass over the documents each, so that an automaton fits in a worker.
    """
    out = docs
    for n, items in enumerate(_parts(benchmark, item_id, item_text, words_per_automaton)):
        sent = docs.sparkSession.sparkContext.broadcast(items)
        if not n:
            def start(sent=sent):
                scanner = BenchmarkScanner(sent.value, window)
                return lambda texts: [scanner.scan(x) for x in texts]

            out = with_result(out, text, into, FOUND, start)
        else:
            out = _scan_more(stored(out, "scanned"), text, into, sent, window)
    return out


def _scan_more(docs: DataFrame, text: str, into: str, sent, window: int) -> DataFrame:
    """Add the matches of further items to column ``into``."""
    both = free_name(docs, "both")
    packed = docs.withColumn(both, F.struct(F.col(text).alias("text"), F.col(into).alias("found")))

    def start():
        scanner = BenchmarkScanner(sent.value, window)
        return lambda rows: [scanner.scan(r["text"], r["found"]) for r in rows]

    return with_result(packed, both, into, FOUND, start).drop(both)


def contaminated(found: str) -> Column:
    """Whether at least a twentieth of a text's words, and one at all, are hit."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))
