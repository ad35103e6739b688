"""Ranked word search over all documents.

``build_index`` cuts the documents into segments and stores a posting list (the
documents with a term, and how often they have it) for every term of a segment.
``search_index`` takes a segment at a time.  The impacts of each posting list get
a sparse table that tells the highest one in any range.  Their sum over a query's
terms bounds the score of every document in an interval of document numbers, so a
search starts with the interval of all documents, always goes on with those of
the highest bounds, scores the document of the highest impact in each, and splits
the interval there.  It ends when no bound reaches the ``k`` best scores found: the
result is exact, though most documents are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedmill.executors import ship_by_value
from feedmill.llm.decontamination import words_of
from feedmill.llm.storage import stored

ship_by_value(__name__)

# A segment ends after so many documents, or sooner after so many words.
SEGMENT_DOCUMENTS = 4096
SEGMENT_WORDS = 4_000_000
# Words of queries that are searched together.
QUERY_WORDS = 50_000
# Intervals that are split together.
SPLITS = 32
# Stands for a missing document id, which thus comes first.
_NO_ID = -1 << 63

# A segment has a row for each term and one without a term, which lists its
# documents: their ids in ``docs`` and their numbers of words in ``counts``.
_INDEX = "segment bigint, term binary, n bigint, words bigint, docs array<bigint>, counts array<bigint>"


_NAMES = [column.split()[0] for column in _INDEX.split(", ")]


class _Vocabulary(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return len(self) - 1


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int64()))


class _Segment:
    """Documents that become one segment of the index."""

    def __init__(self, number: int):
        self.number, self.words = number, 0
        self.ids, self.sizes, self.numbers, self.vocabulary = [], [], [], _Vocabulary()

    def add(self, key: int, words: list[bytes]) -> None:
        self.ids.append(key)
        self.sizes.append(len(words))
        self.numbers.append(np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words)))
        self.words += len(words)

    def full(self) -> bool:
        return len(self.ids) >= SEGMENT_DOCUMENTS or self.words >= SEGMENT_WORDS

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The segment's rows; its documents are numbered by ascending id."""
        ids, sizes = np.array(self.ids), np.array(self.sizes)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        pairs, counts = np.unique(np.concatenate(self.numbers) << 32 | np.repeat(place, sizes), return_counts=True)
        total, every = len(self.vocabulary), np.array([len(ids)])
        ends = np.searchsorted(pairs >> 32, np.arange(total), side="right")
        yield pa.RecordBatch.from_arrays([
            pa.array([self.number]), pa.array([None], pa.binary()), pa.array(every), pa.array([self.words]),
            _lists(ids[order], every), _lists(sizes[order], every)], names=_NAMES)
        yield from pa.Table.from_arrays([
            pa.array(np.full(total, self.number)), pa.array(list(self.vocabulary), pa.binary()), pa.array(np.diff(ends, prepend=0)),
            pa.nulls(total, pa.int64()), _lists(pairs & 0xFFFFFFFF, ends), _lists(counts, ends)], names=_NAMES).to_batches(20_000)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of all whole texts (see ``_INDEX``).

    Documents without a word (null and empty ones too) are left out, as no query
    finds them.  Ids are integers; rows that repeat an id are documents of their own."""
    def run(batches):
        from pyspark import TaskContext

        segment = _Segment(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for key, body in zip(batch.column("id").to_pylist(), batch.column("text")):
                if words := words_of(body.as_py()):
                    segment.add(key, words)
                    if segment.full():
                        yield from segment.rows()
                        segment = _Segment(segment.number + 1)
        if segment.ids:
            yield from segment.rows()

    rows = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(_NO_ID)).alias("id"), F.col(f"`{text}`").alias("text"))
    return stored(rows.mapInArrow(run, _INDEX), "index")


class SegmentSearch:
    """One segment's posting lists for some terms, ready for searching.

    ``rows`` are index rows, ``weights`` the terms' weights, ``documents`` and
    ``words`` the totals of the whole index."""

    def __init__(self, rows: pa.Table, weights: dict[bytes, int], documents: int, words: int):
        terms = rows["term"].to_pylist()
        sizes = rows["n"].to_numpy()
        own = terms.index(None)
        self.ids = rows["docs"][own].values.to_numpy()
        length = rows["counts"][own].values.to_numpy()
        keep = np.array([i for i in range(len(terms)) if i != own], np.int64)
        lists = rows.take(pa.array(keep))
        docs, counts = (lists[c].combine_chunks().flatten().to_numpy() for c in ("docs", "counts"))
        sizes = sizes[keep]
        self.ends = np.cumsum(sizes)
        self.numbers = {terms[i]: number for number, i in enumerate(keep)}
        # Postings are found by term number and document number together.
        self.postings = np.repeat(np.arange(len(keep)), sizes) << 32 | docs
        share = 100 - 50 + (50 * length * documents) // words
        weight = np.repeat(np.array([weights[terms[i]] for i in keep], np.int64), sizes)
        self.impacts = weight * ((1_000_000_000 * counts) // (1000 * counts + 20 * share[docs]))
        # highest[j][i]: the posting of the highest impact among the 2**j from i on.
        self.highest = [np.arange(len(docs), dtype=np.int32)]
        while 2 << len(self.highest) - 1 <= sizes.max(initial=0):
            below, half = self.highest[-1], 1 << len(self.highest) - 1
            level = below.copy()
            left, right = below[:-half], below[half:]
            level[:-half] = np.where(self.impacts[left] >= self.impacts[right], left, right)
            self.highest.append(level)
        self.highest = np.stack(self.highest)

    def _bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given by each term's range of postings: the sum of the
        highest impacts, and the document that has the highest of all."""
        some = high > low
        level = np.frexp(np.where(some, high - low, 1).astype(np.float64))[1] - 1
        left, right = self.highest[level, np.where(some, low, 0)], self.highest[level, np.where(some, high - (1 << level), 0)]
        best = np.where(self.impacts[left] >= self.impacts[right], left, right)
        impacts = np.where(some, self.impacts[best], -1)
        top = best[np.arange(len(best)), impacts.argmax(axis=1)]
        return np.maximum(impacts, 0).sum(axis=1), self.postings[top] & 0xFFFFFFFF

    def best(self, terms: list[bytes], k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` documents with the highest scores above 0;
        among equal scores the smaller ids."""
        number = np.array([self.numbers[t] for t in terms if t in self.numbers], np.int64)
        if not len(number):
            return []
        high = self.ends[number][None, :]
        low = np.where(number > 0, self.ends[number - 1], 0)[None, :]
        first = np.zeros(1, np.int64)
        bound, middle = self._bounds(low, high)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        least, last = 1, len(self.ids)  # what a document must reach, and below which number if it just does
        while True:
            open_ = (bound > least) | (bound == least) & (first < last)
            bound, middle, first, low, high = (x[open_] for x in (bound, middle, first, low, high))
            if not len(bound):
                break
            order = np.argpartition(-bound, SPLITS) if len(bound) > SPLITS else np.arange(len(bound))
            now, later = order[:SPLITS], order[SPLITS:]
            scored = middle[now]
            wanted = (number << 32) | scored[:, None]
            at = np.searchsorted(self.postings, wanted)
            found = np.minimum(at, len(self.postings) - 1)
            has = self.postings[found] == wanted
            docs = np.concatenate([docs, scored])
            scores = np.concatenate([scores, np.where(has, self.impacts[found], 0).sum(axis=1)])
            if len(docs) >= k:
                ranked = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[ranked], scores[ranked]
                if scores[-1] >= least:
                    least, last = scores[-1], docs[-1]
            # Each interval goes on as the documents before the scored one and those after it.
            halves = np.concatenate([low[now], at + has]), np.concatenate([at, high[now]])
            sums, middles = self._bounds(*halves)
            bound, middle = np.concatenate([bound[later], sums]), np.concatenate([middle[later], middles])
            first = np.concatenate([first[later], first[now], scored + 1])
            low, high = (np.concatenate([x[later], y]) for x, y in zip((low, high), halves))
        ranked = [i for i in np.lexsort((docs, -scores)) if scores[i] > 0]
        return [(int(self.ids[docs[i]]), int(scores[i])) for i in ranked]


def _query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[list[tuple]]:
    """Different queries with their different words, about ``QUERY_WORDS`` at a time."""
    items = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{text}`").alias("text")).distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"[\s\p{Punct}]+")))).first()[0] or 0
    parts = total // QUERY_WORDS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield [(r.id, sorted(set(words_of(r.text)))) for r in rows]


def _searcher(sent: Broadcast, k: int, schema: T.StructType) -> Callable[[pa.Table], pa.Table]:
    """Searches a segment for all queries of a block."""
    def search(rows: pa.Table) -> pa.Table:
        items, *totals = sent.value
        segment = SegmentSearch(rows, *totals)
        found = [(n, item, *hit) for n, (item, own) in enumerate(items) for hit in segment.best(own, k)]
        columns = list(zip(*found)) or [()] * len(schema)
        return pa.Table.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)], names=schema.names)

    return search


def search_index(index: DataFrame, queries: DataFrame, k: int, query_id: str = "item_id", text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    A document's score adds up what each of the query's different terms gives: more
    for rare terms and for terms that fill more of the document.  Only scores above 0
    count, and equal ones stand by ascending id.  Null and empty queries find nothing;
    a query that is repeated with its id counts once.  Queries are searched in blocks,
    so their number is not limited.
    """
    spark = index.sparkSession
    kind = queries.schema[query_id].dataType
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField(query_id, kind), T.StructField(doc_id, T.LongType()), T.StructField("score", T.LongType())])
    totals = index.where(F.col("term").isNull()).agg(F.sum("n"), F.sum("words")).first()
    results = spark.createDataFrame([], schema).withColumn("rank", F.lit(0))
    for items in _query_blocks(queries, query_id, text):
        # As a table of known size, it is sent to the index rather than the index to it.
        terms = spark.createDataFrame(pa.table({"term": pa.array(sorted({t for _, own in items for t in own}), pa.binary())}))
        lists = index.join(terms, "term", "left_semi")
        # As many rows as the block has different terms.
        counts = lists.groupBy("term").agg(F.sum("n").alias("n")).collect()
        weights = {bytes(r.term): math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * r.n + 1))) for r in counts}
        sent = spark.sparkContext.broadcast((items, weights, *totals))

        wanted = lists.select(*index.columns).unionByName(index.where(F.col("term").isNull()))
        hits = wanted.groupBy("segment").applyInArrow(_searcher(sent, k, schema), schema)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), doc_id))
        results = results.unionByName(hits.withColumn("rank", rank).where(F.col("rank") <= k))
    return results.select(query_id, "rank", F.nullif(F.col(doc_id), F.lit(_NO_ID)).alias(doc_id), "score")
