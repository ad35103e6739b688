"""Token files with canonical, length-limited Huffman codes.

The ids of a corpus are counted once, and frequent ids get short codes.  Files
are Parquet; each row is a frame of whole documents in ascending id order, and
holds their codes as one bit string.  Every ``BLOCK`` ids the frame notes the
bit where a block starts, so blocks decode independently of each other, from a
table that maps the next bits to an id.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedmill.executors import ship_by_value
from feedmill.llm.storage import stored
from feedmill.llm.tokens import encoded_texts, encoder


ship_by_value(__name__)

# Short enough for the decoding table to stay in a core's cache.
LONGEST_CODE = 18
BLOCK = 256
TOKENS_PER_FRAME = 1 << 18
FRAME = "part int, frame int, first_token long, doc_ids array<{id}>, lengths array<long>"
CODED = ["part", "frame", "first_token", "doc_ids", "lengths"]


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of every symbol, none over ``longest``; 0 for symbols
    that do not occur.

    Package-merge: symbols join packages of pairs for ``longest`` rounds, and a
    symbol's length is how often it is in the cheapest packages."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes longer than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    rounds, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        weights = np.concatenate((single, packages))
        order = np.argsort(weights, kind="stable")
        rounds.append(order < len(single))
        merged = weights[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(single) - 2
    for is_single in reversed(rounds):
        n = int(is_single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codebook(NamedTuple):
    """Canonical codes: shorter ones first, and by id among equals."""

    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Codebook:
        codes, code, before = np.zeros(len(lengths), np.int64), 0, 0
        for length in np.unique(lengths[lengths > 0]).tolist():
            ids = np.flatnonzero(lengths == length)
            code <<= length - before
            codes[ids] = code + np.arange(len(ids))
            code, before = code + len(ids), length
        return cls(lengths, codes)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, most significant first, and where blocks start."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        # A code of at most 32 bits touches one or two words of 32 bits; bits never overlap, so sums are exact.
        word, free = starts >> 5, 64 - (starts & 31) - size
        code = (self.codes[ids] << free).view(np.uint64)
        n = (int(size.sum()) + 31 >> 5) + 2
        words = np.bincount(word, code >> np.uint64(32), n) + np.bincount(word + 1, code & np.uint64(0xFFFFFFFF), n)
        return words.astype(">u4").tobytes(), starts[::BLOCK]

    def table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Id and code length for every value of the next bits."""
        longest = int(self.lengths.max(initial=1))
        ids, sizes = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.uint8)
        order = np.lexsort((self.codes, self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << longest - self.lengths[order]
        ids[:spans.sum()], sizes[:spans.sum()] = np.repeat(order, spans), np.repeat(self.lengths[order], spans)
        return ids, sizes, longest


def decode(codes: bytes, offsets: np.ndarray, n_ids: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of a frame; all its blocks advance together, one id at a time."""
    ids, sizes, longest = table
    words = np.frombuffer(codes, ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    at, out = np.array(offsets, np.int64), np.zeros((len(offsets), BLOCK), np.uint32)
    whole = len(at) - (n_ids % BLOCK > 0)
    for k in range(min(BLOCK, n_ids)):
        if k == n_ids % BLOCK:
            at = at[:whole]
        shift = (64 - longest - (at & 31)).astype(np.uint64)
        bits = pairs[at >> 5] >> shift & np.uint64((1 << longest) - 1)
        out[:len(at), k] = ids[bits]
        at = at + sizes[bits]
    return out.ravel()[:n_ids]


def count_ids(frames: DataFrame) -> np.ndarray:
    """How often every id occurs, from the counts of all tasks; as long as the vocabulary."""
    rows = frames.select(F.explode(F.arrays_zip("counted", "times")).alias("c")).groupBy("c.counted").agg(F.sum("c.times").alias("n")).toPandas()
    counts = np.zeros(int(rows["counted"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["counted"]] = rows["n"]
    return counts


def token_frames(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Encode all texts in ascending order of ``doc_id`` and gather them in frames
    of whole documents, with their ids still plain.  Each task ends with a row that
    tells how often it has seen each id."""
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        part, frame, first, held = TaskContext.get().partitionId(), 0, 0, 0
        names, texts, total = [], [], np.zeros(0, np.int64)

        def row(*values):
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((part, *values), types)], names=columns)

        def gathered():
            nonlocal total
            ids = b"".join(texts)
            own = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            own[:len(total)] += total
            total = own
            return row(frame, first, names, [len(x) // 4 for x in texts], ids, None, None)

        for slice_, found in encoded_texts(encoder(content.value), batches, "text"):
            names += slice_.column("doc_id").to_pylist()
            texts += [x + end for x in found]
            held += sum(map(len, found)) // 4 + len(found)
            if held >= TOKENS_PER_FRAME:
                yield gathered()
                frame, first, names, texts, held = frame + 1, first + held, [], [], 0
        if names:
            yield gathered()
        seen = np.flatnonzero(total)
        yield row(None, None, None, None, None, seen, total[seen])

    kind = docs.schema[doc_id].dataType
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(to_arrow_type(kind)), longs, pa.binary(), longs, longs]
    columns = [*CODED, "ids", "counted", "times"]
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).orderBy("doc_id")
            .mapInArrow(run, f"{FRAME.format(id=kind.simpleString())}, ids binary, counted array<long>, times array<long>"))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in
    ascending order of ``doc_id`` below ``path``: ``frames`` with the codes, and
    ``codebook`` with a row for each id that occurs.

    Rows without a document id come first, and rows that share one stand together
    in any order.  A null text counts as an empty one.  An empty table gives files
    without rows.
    """
    frames = stored(token_frames(docs, tokenizer, end_id, doc_id, text), "frames")
    lengths = code_lengths(count_ids(frames))
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tuple(Codebook.of(lengths)))

    def coded(batches):
        book = Codebook(*sent.value)
        for batch in batches:
            found = [book.encode(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column("ids")]
            offsets = pa.array([o for _, o in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in CODED], offsets, pa.array([c for c, _ in found], pa.binary())],
                                             names=[*CODED, "offsets", "codes"])

    kind = docs.schema[doc_id].dataType.simpleString()
    plain = frames.where(F.col("frame").isNotNull()).select(*CODED, "ids")
    plain.mapInArrow(coded, f"{FRAME.format(id=kind)}, offsets array<long>, codes binary").write.parquet(f"{path}/frames")
    used = np.flatnonzero(lengths)
    book = pd.DataFrame({"id": used, "length": lengths[used]})
    spark.createDataFrame(book, "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids``, decoded."""
    frames = spark.read.parquet(f"{path}/frames")
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 0, np.int64)
    lengths[book["id"]] = book["length"]
    sent = spark.sparkContext.broadcast(lengths)
    kind = frames.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        table = Codebook.of(sent.value).table()
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, names, sizes, offsets, codes = (batch.column(c)[row] for c in
                                                             ("part", "first_token", "doc_ids", "lengths", "offsets", "codes"))
                sizes = np.array(sizes.values, np.int64)
                ends = np.cumsum(sizes)
                found = decode(codes.as_py(), np.array(offsets.values, np.int64), int(ends[-1]), table).astype("<u4").tobytes()
                texts = [found[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(first.as_py() + ends - sizes), pa.array(texts, pa.binary()),
                     pa.array([part.as_py()] * len(texts), pa.int32())], names=["doc_id", "start", "ids", "part"])

    # Ids in earlier parts: a row for each part.
    parts = frames.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (frames.mapInArrow(run, f"doc_id {kind}, start long, ids binary, part int").join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))
