"""Plain single-process versions of the corpus queries, for comparison."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import xxhash
from tokenizers import Tokenizer

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAME_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def ids_of(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def quality(text):
    text = text or ""
    words = SPACE_WORD.findall(text)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if SPACE_WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def phrases(text):
    words = NAME_WORD.findall((text or "").translate(CAPITALS))
    known = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = [(i, label) for phrase, label in known.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(found), min((i for i, _ in found), default=None), max((i for i, _ in found), default=None),
            ",".join(sorted({label for _, label in found})))


def overlap(texts, items):
    """For each text: words, hit words, items, digest of the items, verdict."""
    windows = {}
    for item, text in items:
        words = NAME_WORD.findall((text or "").translate(CAPITALS))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    for text in texts:
        words, hit, found = NAME_WORD.findall((text or "").translate(CAPITALS)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        yield (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
               bool(hit) and 20 * len(hit) >= len(words))


def simhash(text, shingle=4):
    words = SPACE_WORD.findall((text or "").translate(CAPITALS))
    if not words:
        return 0
    n = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits=4):
    """Smallest id that each id reaches over links of at most ``max_bits`` bits."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                p, q = top(a), top(b)
                root[max(p, q)] = min(p, q)
    return {i: top(i) for i in ids}
