"""Judging page addresses by wildcard rules.

The rules form one bit-parallel automaton (Shift-And over several machine
words): every place in every pattern is a bit, and one shift and two masks per
character move all patterns on at once, for a whole batch of addresses.  The
cost of an address thus depends on its length and on the size of all patterns
together, not on how many patterns there are or how far they match.

A pattern is compared with the whole canonical address: host and path, without
scheme, query and fragment.  In it ``*`` stands for any characters but a slash,
``**`` for any characters, ``?`` for one character but a slash, and a backslash
takes the special meaning from the character after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from feedmill.executors import ship_by_value
from feedmill.llm.texts import with_result

ship_by_value(__name__)

JUDGED = "struct<host:string,path:string,rule:string,verdict:string,pattern:string>"
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_HOST_END, _PATH_END, _SPECIAL = (re.compile(x) for x in (r"[/?#]", r"[?#]", r"([*?\\])"))
_TOKEN = re.compile(r"\\(.)|(\*+)|(\?)|(.)", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that one of ``patterns`` matches."""

    patterns: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rules(rules: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Rules (host, start of the path, verdict) that also hold for all
    subdomains, ordered so that the longest one decides."""
    found = []
    for host, path, verdict in rules:
        text = _SPECIAL.sub(r"\\\1", host + path)
        found.append(UrlRule((f"{text}**", f"*.{text}**"), verdict, host + path))
    return sorted(found, key=lambda rule: len(rule.name))


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in lower case and the path of an address; both are empty for
    null and for a text without ``://``."""
    rest = (url or "").partition("://")[2]
    end = _HOST_END.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(_CAPITALS), _PATH_END.split(rest[at:], maxsplit=1)[0]


class PatternAutomaton:
    """All patterns as bits of a few machine words."""

    def __init__(self, patterns: Sequence[str]):
        # Each pattern has a bit for its start and one for each character it takes.
        taken: list[str | None] = []  # the character that leads to a bit; "" any but a slash, None for a start
        loops: list[int] = []  # whether a bit stays set: 1 over any character but a slash, 2 over all
        self.ends = []
        for pattern in patterns:
            taken.append(None)
            loops.append(0)
            for escaped, stars, one, plain in _TOKEN.findall(pattern):
                if stars:
                    loops[-1] = max(loops[-1], min(2, len(stars)))
                else:
                    taken.append("" if one else escaped or plain)
                    loops.append(0)
            self.ends.append(len(taken) - 1)
        self.alphabet = np.array(sorted({ord(c) for c in taken if c} | {ord("/")}), np.uint32)
        # Row 0 of the masks stands for all characters that no pattern names.
        symbols = [None, *map(chr, self.alphabet)]
        self.step = self._words([[t == s if t else t == "" and s != "/" for t in taken] for s in symbols])
        self.stay = self._words([[x == 2 or x == 1 and s != "/" for x in loops] for s in symbols])
        self.start = self._words([[t is None for t in taken]])[0]

    @staticmethod
    def _words(bits: list[list[bool]]) -> np.ndarray:
        width = -(-max(1, len(bits[0])) // 64) * 64
        padded = np.zeros((len(bits), width), np.uint8)
        padded[:, :len(bits[0])] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def last_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the number of the last pattern that matches all of it, or -1."""
        sizes = np.array([len(t) for t in texts], np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        place = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[place] == codes, place + 1, 0)
        # Longest first, so that the texts still running are always the first ones.
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(sizes.max(initial=0))):
            running = int(np.searchsorted(-sizes[order], -at))
            now, symbol = state[:running], symbols[first[:running] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.step[symbol]) | (now & self.stay[symbol])
        found = np.full(len(texts), -1)
        for number, end in enumerate(self.ends):
            found[order[(state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)).astype(bool)]] = number
        return found


def judge_urls(df: DataFrame, rules: Sequence[UrlRule], into: str, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add column ``into`` (see ``JUDGED``): host and path of every address, and
    the verdict of the last of ``rules`` that fits it, with that rule's name and
    the pattern that matched.  ``otherwise`` is the verdict where none fits.

    A null or empty address, or one without ``://``, has an empty host and path.
    Repeated rows get equal results, and an empty table gives none.
    """
    patterns = [(pattern, rule) for rule in rules for pattern in rule.patterns]

    def start():
        automaton = PatternAutomaton([pattern for pattern, _ in patterns])

        def judge(urls):
            parts = [host_and_path(u) for u in urls]
            for (host, path), number in zip(parts, automaton.last_match([h + p for h, p in parts])):
                pattern, rule = patterns[number] if number >= 0 else (None, None)
                yield {"host": host, "path": path, "rule": rule and rule.name, "verdict": rule.verdict if rule else otherwise, "pattern": pattern}

        return lambda urls: list(judge(urls))

    return with_result(df, url, into, JUDGED, start)
