"""Token ids of whole texts.

Both supported kinds of tokenizer file (byte-level BPE, and BPE with word
ends) start a new pre-token wherever white space follows something else.  A
text can therefore be cut before single spaces, and each distinct piece of many
texts needs encoding once.  Pieces of common characters are split into pre-tokens
by the tokenizer's own pattern, and each distinct pre-token goes through its BPE
model once.  Everything else (texts with irregular white space, other characters,
special tokens) goes through the whole tokenizer.  ``PieceEncoder`` refuses a
tokenizer for which the two ways disagree.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import types
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.executors import ship_by_value

ship_by_value(__name__)

# Distinct words kept per worker process (about 170 bytes each).
CACHED_WORDS = 900_000
# Bytes of texts encoded together; bounds what a worker holds besides its Arrow batch.
BYTES_AT_ONCE = 4 << 20
# Texts handed on together.
TEXTS_AT_ONCE = 64

_IRREGULAR = re.compile(r"\s ")
# ASCII and the letters of Latin-1: in normal form as they are.
COMMON = re.compile("[\x09-\x0D\x20-\x7E\xC0-\xD6\xD8-\xF6\xF8-\xFF]*")
_LETTERS = re.compile("[A-Za-z]+")
# A word is one pre-token with the space before it, whatever follows.
_WORD = re.compile("[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+")
# The pattern of byte-level tokenizers, which their files do not spell out.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PROBE = "Don't stop!  It's 1234 o'clock,\n\n so: (ÉTÉ \u0130\u212a e\u0301) <|endoftext|> x<|endoftext|> ok'RE we've\tno\x1cend² "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_memory(key: str, make: Callable[[], object]) -> object:
    """A value that a Python worker keeps from one task to the next.

    Functions shipped by value get new module globals for every task, so the
    value hangs on a module of its own in ``sys.modules``."""
    holder = sys.modules.setdefault("feedmill_worker_memory", types.ModuleType("feedmill_worker_memory"))
    if key not in holder.__dict__:
        setattr(holder, key, make())
    return getattr(holder, key)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 for itself, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) if b in plain else chr(0x100 + others.index(b)) for b in range(256)}


class Known(dict):
    """A dictionary that works out missing values and keeps them."""

    def __init__(self, work: Callable[[str], object]):
        self.work = work

    def __missing__(self, key: str) -> object:
        value = self[key] = self.work(key)
        return value

    def shrink(self, size: int) -> None:
        """Forget the newer half once there are more than ``size`` values; what
        came first tends to be common."""
        if len(self) > size:
            for key in list(islice(self, size // 2, None)):
                del self[key]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.cached_words = cached_words
        # Ids of words with a space before them, of what follows a word in its piece, and of other pre-tokens.
        self.spaced, self.tails, self.words = Known(self._spaced), Known(self._tail), Known(self._word)
        self.bytes = byte_characters()
        self.space = self.bytes[0x20]
        parts = json.loads(tokenizer_json)
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        self.lower = any(step["type"] == "Lowercase" for step in steps)
        split = [p["pattern"]["Regex"] for p in parts["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        self.pretokens = regex.compile(split[0] if split else _BYTE_LEVEL).findall
        self.special = [t["content"] for t in parts["added_tokens"]]
        probe = re.findall(r"\s*\S+|\s+", _PROBE)
        if b"".join(map(self._piece, probe)) != self._whole([_PROBE])[0]:
            raise ValueError("texts cannot be encoded piece by piece with this tokenizer")

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _word(self, word: str) -> bytes:
        coded = word if _LETTERS.fullmatch(word) else word.encode().decode("latin-1").translate(self.bytes)
        return self._model_ids(coded)

    def _model_ids(self, coded: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(coded)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not COMMON.fullmatch(piece) or any(map(piece.__contains__, self.special)):
            return self._whole([piece])[0]
        return b"".join(map(self.words.__getitem__, self.pretokens(piece.lower() if self.lower else piece)))

    def _spaced(self, word: str) -> bytes:
        if self.lower:
            return self.words[word.lower()]
        return self._model_ids(self.space + word) if word.isascii() else self._word(" " + word)

    def _tail(self, tail: str) -> bytes | None:
        """None if the tail can't be encoded without its word."""
        return self._piece(tail) if COMMON.fullmatch(tail) and not any(map(tail.__contains__, self.special)) else None

    def _after_space(self, pieces: Iterable[str]) -> list[bytes]:
        """The ids of each piece with a space before it."""
        out, known = [], self.spaced.get
        for piece in pieces:
            ids = known(piece)
            if ids is None:
                word = _WORD.match(piece)
                end = word.end() if word else 0
                if end == len(piece) > 0:
                    ids = self.spaced[piece]
                else:
                    tail = self.tails[piece[end:]] if end else None
                    ids = self._piece(" " + piece) if tail is None else self.spaced[piece[:end]] + tail
            out.append(ids)
        return out

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null one has none."""
        for cache in (self.spaced, self.tails, self.words):
            cache.shrink(self.cached_words if cache is self.spaced else self.cached_words // 4)
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        pieces = split.flatten().dictionary_encode()
        ids = self._after_space(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        numbers, ends = pieces.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy()).tolist()
        out = []
        for text, start, end in zip(texts.to_pylist(), [0, *ends], ends):
            if not text:
                out.append(b"")
            elif _IRREGULAR.search(text):
                out.append(self._whole([text])[0])
            else:
                first = self._piece(text.partition(" ")[0])
                out.append(b"".join([first, *map(ids.__getitem__, numbers[start + 1:end].tolist())]))
        return out


def encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, with the pieces it has seen."""
    import hashlib

    key = "encoder_" + hashlib.md5(tokenizer_json.encode()).hexdigest()
    return worker_memory(key, lambda: PieceEncoder(tokenizer_json))


def encoded_texts(encode: PieceEncoder, batches: Iterable[pa.RecordBatch],
                  text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small slices of the batches with the ids of their texts."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            # A longer text goes alone.
            n = max(int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")) - at, 1)
            found = encode(batch.column(text).slice(at, n))
            for i in range(0, n, TEXTS_AT_ONCE):
                yield batch.slice(at + i, min(TEXTS_AT_ONCE, n - i)), found[i:i + TEXTS_AT_ONCE]
            at += n


def token_ids(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
              end_id: int | None = None) -> DataFrame:
    """Replace column ``text`` by ``ids``: the token ids of every whole text as
    little-endian unsigned 32-bit integers, followed by ``end_id`` if given.

    A null text has the ids of an empty one.  ``tokenizer`` is the path of a
    ``tokenizers`` file; its content travels to the executors as a broadcast.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    others = [c for c in docs.columns if c != text]
    schema = T.StructType([*[docs.schema[c] for c in others], T.StructField(ids, T.BinaryType())])
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def run(batches):
        for part, found in encoded_texts(encoder(content.value), batches, text):
            columns = [part.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x + end for x in found], pa.binary())],
                                             names=[*others, ids])

    return docs.select(*[F.col(f"`{c}`") for c in [*others, text]]).mapInArrow(run, schema)
