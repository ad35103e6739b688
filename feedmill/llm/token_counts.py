"""Token counts of texts and of all their prefixes.

Byte-pair encoding has a property that makes counting a dynamic program: the
encoding of a prefix is that of a shorter prefix and one more token, and this
last token is the only one that the merges leave alone beside the token before
it.  So one pass over a word finds the exact count at each of its prefixes.
Words do not influence each other, so a text's counts are running sums over its
words, and questions about truncation and budgets are answered by looking them
up instead of encoding again.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.texts import with_result
from feedmill.llm.tokens import COMMON, Known, byte_characters, worker_memory

ship_by_value(__name__)

CACHED_WORDS = 600_000


class PrefixCounter:
    """Counts at every prefix, for a BPE tokenizer with word ends, which drops
    white space."""

    def __init__(self, tokenizer_json: str):
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer_json)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError("prefix counts need a BPE tokenizer with word ends")
        self.normalizer = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = regex.compile(split["pattern"]["Regex"])
        self.pretokens, self.pretoken_matches = pattern.findall, pattern.finditer
        special = "|".join(regex.escape(t["content"]) for t in parts["added_tokens"])
        self.special = regex.compile(f"({special})") if special else None
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.bytes = byte_characters()
        # Rank of every merge, and the merge that makes each token.
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): n for n, m in enumerate(model["merges"])}
        self.parts = {left + right: (left, right) for left, right in reversed(self.ranks)}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.neighbours = Known(lambda pair: self._stay(*pair))
        self.words, self.totals = Known(self._word_total), Known(self._piece_total)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a token (side 0: its start) while it is being
        merged, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            steps, end, at = [], float("inf"), token
            while at in self.parts:
                steps.append((at, end))
                end, at = self.ranks[self.parts[at]], self.parts[at][side]
            self.edges[token, side] = [*reversed([*steps, (at, end)])]
        return self.edges[token, side]

    def _stay(self, left: str, right: str) -> bool:
        """Whether the merges leave two neighbouring tokens as they are.

        Merges go by rank, and leftmost first among equals.  So both tokens are
        built up in step, and no merge across their border may come first."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ranks.get((x, y))
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == float("inf"):
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _open(self, coded: str) -> tuple[list[str], list[int]]:
        """Last token and count of every prefix, as if the word went on."""
        known, neighbours, longest = self.vocabulary, self.neighbours, self.longest
        last, count = [""], [0]
        for j in range(1, len(coded)):
            for i in range(j - longest if j > longest else 0, j):
                token = coded[i:j]
                if token in known:
                    if not i or neighbours[last[i], token]:
                        last.append(token)
                        count.append(count[i] + 1)
                        break
        return last, count

    def _closed(self, coded: str, j: int, last: list[str], count: list[int]) -> int:
        """Count of the first ``j`` characters as a word that ends there."""
        for i in range(max(0, j - self.longest), j):
            token = coded[i:j] + self.end
            if token in self.vocabulary and (not i or self._stay(last[i], token)):
                return count[i] + 1
        raise ValueError(f"the vocabulary cannot spell {coded[:j]!r}")

    def _coded(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.bytes)

    def _run(self, word: str) -> list[int]:
        """Counts at prefixes of 1, 2, ... characters, each a word of its own."""
        coded = self._coded(word)
        last, count = self._open(coded)
        ends = accumulate(len(c.encode()) for c in word)
        return [self._closed(coded, j, last, count) for j in ends]

    def _word(self, word: str) -> list[int]:
        """Counts at prefixes of 1, 2, ... characters of one pre-token."""
        if len(word) == 3 and word[0] == "'" and word[1].isalpha():
            # A contraction such as 've; cut short, its two characters are words of their own.
            return [self._run("'")[0], self._run("'")[0] + self._run(word[1])[0], self._run(word)[-1]]
        return self._run(word)

    def _word_total(self, word: str) -> int:
        """Count of one whole pre-token."""
        coded = self._coded(word)
        return self._closed(coded, len(coded), *self._open(coded))

    def _piece_total(self, piece: str) -> int:
        """Count of a piece of text that stands between spaces."""
        if self.special and self.special.search(piece):
            return self.prefixes(piece)[-1]
        return sum(map(self.words.__getitem__, self.pretokens(self.normalize(piece))))

    def normalize(self, text: str) -> str:
        """The text as the tokenizer sees it; white space may stay as it is."""
        return text.lower() if COMMON.fullmatch(text) else self.normalizer(text)

    def _plain(self, text: str) -> list[int]:
        """Counts at every prefix of normalised text without special tokens."""
        counts, total, at = [], 0, 0
        for match in self.pretoken_matches(text):
            counts += [total] * (match.start() - at)
            counts += [total + n for n in self._word(match[0])]
            total, at = counts[-1], match.end()
        return counts + [total] * (len(text) - at)

    def prefixes(self, text: str) -> list[int]:
        """Counts at prefixes of 1, 2, ... characters of the normalised text."""
        if not self.special or not self.special.search(text):
            return self._plain(self.normalize(text))
        counts, before = [], ""
        for n, part in enumerate(self.special.split(text)):
            total = counts[-1] if counts else 0
            if n % 2:  # ordinary text until its last character
                start = total - (self._plain(before)[-1] if before else 0)
                counts += [start + c for c in self._plain(before + self.normalize(part))[len(before):-1]] + [total + 1]
            else:
                before = self.normalize(part)
                counts += [total + c for c in self._plain(before)]
        return counts

    def measure(self, text: str | None, budget: int) -> dict:
        """Tokens of the text, and characters (of the normalised text) in its
        longest prefix of at most ``budget`` tokens."""
        for cache in (self.totals, self.words, self.neighbours):
            cache.shrink(CACHED_WORDS)
        words = (text or "").split(" ")
        totals = list(map(self.totals.__getitem__, words))
        n_tokens = sum(totals)
        if n_tokens <= budget:
            return {"n_bytes": len((text or "").encode()), "n_tokens": n_tokens, "fits": None}
        used = chars = at = 0
        while used + totals[at] <= budget:
            used += totals[at]
            chars += len(self.normalize(words[at])) + 1
            at += 1
        inside = [n for n, c in enumerate(self.prefixes(words[at]), 1) if used + c <= budget]
        return {"n_bytes": len(text.encode()), "n_tokens": n_tokens, "fits": chars + max(inside, default=0)}


def _counter(content) -> PrefixCounter:
    return worker_memory("prefix_counter_" + str(hash(content.value)), lambda: PrefixCounter(content.value))


def count_tokens(docs: DataFrame, tokenizer: str, into: str, budget: int = 2048, text: str = "text") -> DataFrame:
    """Add column ``into``: ``n_bytes`` (UTF-8), ``n_tokens``, and ``fits``, the
    characters of the longest prefix within ``budget`` tokens; null if the
    whole text fits.

    Nothing is truncated, and strings of special tokens inside a text count as
    the tokenizer has them by default, one token each.  A null text counts as an
    empty one.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def start():
        counter = _counter(content)
        return lambda texts: [counter.measure(x, budget) for x in texts]

    return with_result(docs, text, into, "struct<n_bytes:long,n_tokens:long,fits:long>", start)


def store_prefixes(docs: DataFrame, tokenizer: str, into: str, text: str = "text") -> DataFrame:
    """Add column ``into``: the token count at every prefix of the normalised
    text, from none to all of its characters."""
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def start():
        counter = _counter(content)
        return lambda texts: [[0, *counter.prefixes(x or "")] for x in texts]

    return with_result(docs, text, into, "array<int>", start)


def longest_prefix(prefixes: str, budget: int) -> Column:
    """Characters of the longest prefix within ``budget`` tokens, from a column
    that ``store_prefixes`` made."""
    return F.size(prefixes) - 1 - (F.array_position(F.reverse(F.transform(prefixes, lambda n: n <= budget)), True) - 1)
