"""Packing documents into training sequences with minimum bin slack.

Only lengths matter for packing, and a length is at most the sequence's
capacity.  So the whole corpus is planned from a histogram with one row per
length: for each sequence, a subset-sum dynamic program over a bitset finds the
fullest combination of the lengths still there, and that combination is taken
out as often as it can be.  Every take uses up a length, so the plan has a few
thousand entries at most, whatever the size of the corpus.

Pieces then find their places by rank: the k-th piece of a length takes the
k-th place that the plan has for it.  Ranks are counted while tokens are
written, within a task, and completed with the sums of earlier tasks.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.storage import stored
from feedmill.llm.tokens import encoded_texts, encoder

ship_by_value(__name__)


class Places(NamedTuple):
    """``count`` places for pieces of one length: ``each`` in every sequence
    from ``sequence`` on, the first at ``offset``."""

    length: int
    first_rank: int
    each: int
    sequence: int
    offset: int


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills most of ``room``.

    Bit t of ``reach`` says that some combination sums to t.  Longer lengths
    come first, so of equally full combinations one with long pieces is
    found and short ones stay for later gaps."""
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            wider = (reach | reach << length * take) & within
            if wider != reach:
                steps.append((length, take, reach))
                reach = wider
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Places]:
    """Places for ``histogram[length]`` pieces of every length."""
    left = {n: c for n, c in histogram.items() if c}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            places.append(Places(length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than
    ``capacity`` into pieces of that length; the last may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length``, ``ids`` (little-endian unsigned 32-bit), and
    ``block`` and ``rank``, which number pieces of equal length in a task.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    kind = docs.schema[doc_id].dataType.simpleString()
    end, step = struct.pack("<I", end_id), 4 * capacity

    def run(batches):
        block, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for part, texts in encoded_texts(encoder(content.value), batches, text):
            source, piece, start, length, ids, rank = [], [], [], [], [], []
            for row, found in enumerate(texts):
                found += end
                for k, at in enumerate(range(0, len(found), step)):
                    cut = found[at:at + step]
                    n = len(cut) // 4
                    source.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    ids.append(cut)
                    rank.append(ranks[n])
                    ranks[n] += 1
            yield pa.RecordBatch.from_arrays(
                [part.column(doc_id).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([block] * len(rank), pa.int32()), pa.array(rank, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "block", "rank"])

    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, block int, rank long")


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see
    ``token_pieces``); ``block`` and ``rank`` go."""
    per_block = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in
                 per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(plan_sequences(histogram, capacity))
    if not plan:
        return pieces.drop("block", "rank").withColumns(
            {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    lengths, first_ranks, each, sequences, offsets = (np.array(x, np.int64) for x in zip(*plan))
    # One sorted key for (length, rank): ranks of a length lie below its span.
    span = max(histogram.values()) + 1
    keys = lengths * span + first_ranks

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, k = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, n * span + k, "right") - 1
        k = k - first_ranks[at]
        return pd.DataFrame({"sequence_id": sequences[at] + k // each[at],
                             "offset": offsets[at] + k % each[at] * n})

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = pieces.join(before, ["block", "length"]).withColumn("found", find("length", F.col("before") + F.col("rank")))
    kept = [c for c in pieces.columns if c not in ("block", "rank")]
    return found.select(*kept, "found.sequence_id", "found.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the
    method finds.  One row per piece, with its ids, sequence and offset.

    A null or empty text is a piece with the end id alone.  Repeated rows, and
    rows without an id, are packed like any other.  An empty table gives no
    rows.  Other columns of ``docs`` are not read.
    """
    return place(stored(token_pieces(docs, tokenizer, capacity, end_id, doc_id, text), "pieces"), capacity)
