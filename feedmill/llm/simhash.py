"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in at most ``max_bits`` bits have nearly the same
distance to any third one.  A table of distances to many reference
fingerprints (pivots) therefore rules out most pairs before their own distance
is taken: a pair goes as soon as one coordinate differs by more than
``max_bits``, and the survivors are verified.

Distances to random pivots say too little to divide the work between machines.
So fingerprints meet in buckets first: their 64 bits are cut into bands, two
near fingerprints agree on all but ``max_bits`` of the bands, and each choice
of agreeing bands is one key.  No near pair escapes this.  Large buckets are
split into blocks that are compared two at a time, and each comparison reports
a spanning forest of the links it found, not the links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.storage import free_name, stored

ship_by_value(__name__)

PIVOTS = 32
BANDS = 6
ROWS_PER_BLOCK = 4096
# Shingles hashed together; bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; a text without words has fingerprint zero."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    firsts, lasts = starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(firsts), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(firsts[some], lasts[some])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed long) and ``digest``, a
    hash of the exact text, of every row."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches):
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(found.view(np.int64)), batch.column("_digest")],
                                             names=["doc_id", "fingerprint", "digest"])

    return docs.select(doc_id, text, F.xxhash64(text).alias("_digest")).mapInArrow(run, f"doc_id {kind}, fingerprint long, digest long")


def pivot_table(prints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint to every pivot."""
    return np.bitwise_count(prints[:, None] ^ pivots[None, :])


def link_forest(prints: np.ndarray, group: np.ndarray, pivots: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of rows that connect what near fingerprints connect within each
    group.  Rows of a group stand together.

    Compares every row with the row ``lag`` places on, for growing lags.  Pairs
    that earlier links already connect need no comparison."""
    table = pivot_table(prints, pivots).astype(np.int8)
    root, links = np.arange(len(prints)), []
    rows, lag = np.arange(len(prints) - 1), 1
    while len(rows):
        rows = rows[rows + lag < len(prints)]
        rows = rows[group[rows] == group[rows + lag]]
        a = rows[root[rows] != root[rows + lag]]
        for pivot in table.T if len(a) else ():
            a = a[np.abs(pivot[a] - pivot[a + lag]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= max_bits]
        for x in a.tolist():
            p, q = x, x + lag
            while root[p] != p:
                p = root[p]
            while root[q] != q:
                q = root[q]
            if p != q:
                root[max(p, q)] = min(p, q)
                links.append((x, x + lag))
        if len(a):
            while (root != root[root]).any():
                root = root[root]
        lag += 1
    return np.array(links, np.int64).reshape(-1, 2)


def _band_keys(fp: Column, max_bits: int, bands: int) -> list[Column]:
    """One key for each choice of ``bands - max_bits`` bands."""
    edges = [round(i * 64 / bands) for i in range(bands + 1)]
    keys = []
    for kept in combinations(range(bands), bands - max_bits):
        mask = sum(((1 << edges[b + 1]) - 1) ^ ((1 << edges[b]) - 1) for b in kept)
        keys.append(fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    return keys


def near_links(prints: DataFrame, max_bits: int = 4, bands: int = BANDS, n_pivots: int = PIVOTS,
               rows_per_block: int = ROWS_PER_BLOCK, seed: int = 0) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints of ``prints``
    exactly as all pairs within ``max_bits`` bits would."""
    keyed = prints.select("fingerprint", F.posexplode(F.array(*_band_keys(F.col("fingerprint"), max_bits, bands)))
                          .alias("choice", "key"))
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / rows_per_block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(seed)), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    # A row of a split bucket goes once to each pair of blocks that has its own.
    met = (keyed.join(sizes, ["choice", "key"]).withColumn("own", own).withColumn("other", other)
           .select("fingerprint", "choice", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    bucket = ["choice", "key", "low", "high"]
    pivots = np.random.default_rng(seed).integers(0, 1 << 64, n_pivots, np.uint64)

    def links(group: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        found = fp[link_forest(fp.view(np.uint64), group, pivots, max_bits)]
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    def run(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[bucket].to_numpy()
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(new):
                # The last bucket may go on in the next batch.
                group = np.searchsorted(new, np.arange(new[-1]), "right")
                yield links(group, held["fingerprint"].to_numpy()[:new[-1]])
                held = held.iloc[new[-1]:]
        if held is not None:
            yield links(np.zeros(len(held), np.int64), held["fingerprint"].to_numpy())

    return (met.repartition(*bucket).sortWithinPartitions(*bucket, "fingerprint")
            .mapInPandas(run, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected ``links`` (``a``,
    ``b``); the root is the smallest node that links lead to.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour.  Every round is
    stored, so lineage stays short and a lost executor repeats one round."""
    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = large.union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(
            least.select("a", F.col("low").alias("b")))
        pairs = stored(small.distinct(), "links")
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _row() -> Column:
    """What tells rows apart, in the order in which they stand for their group."""
    return F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed long), ``digest`` (a hash of the
    text), ``component_id``, the smallest id of the group, and ``first``, the id and
    digest of the row that stands for the group, for every row.  Null, empty and
    white-space texts have fingerprint zero and are linked like any other.  A row
    without an id belongs to its group; ``component_id`` is null if no row of the
    group has an id.  An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    # Each fingerprint's first row is its node, so that the least node of a group is
    # the answer and no group ever meets in one task.
    each = stored(rows.groupBy("fingerprint").agg(F.min(_row()).alias("own")), "nodes")
    links = near_links(each, max_bits).distinct()
    for end in ("a", "b"):
        links = links.join(each.select(F.col("fingerprint").alias(end), F.col("own").alias(f"{end}_node")), end)
    roots = components(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    linked = each.join(roots, each["own"] == roots["node"], "left").select("fingerprint", F.coalesce("root", "own").alias("first"))
    return rows.join(linked, "fingerprint").select("doc_id", "fingerprint", "digest", F.col("first.doc_id").alias("component_id"), "first")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group: that with the smallest id, and of those with the
    same id one text.

    Rows are told apart by id and text, so a text of its own stays even if its id
    is repeated, and near copies without an id leave one row.  Null and empty texts
    are one group.  An empty table gives no rows."""
    groups = near_duplicates(docs, shingle, max_bits, doc_id, text)
    # As one value, both sides and the removal of repeated rows share a partitioning, and missing ids are equal.
    key = lambda id_, digest: F.struct(F.col(id_).alias("id"), digest.alias("digest"))
    row, lost = free_name(docs, "row"), free_name(docs, "lost")
    copies = groups.where(_row() != F.col("first")).select(key("doc_id", F.col("digest")).alias(lost)).distinct()
    marked = docs.withColumn(row, key(doc_id, F.xxhash64(text)))
    return marked.join(copies, F.col(row) == F.col(lost), "left_anti").dropDuplicates([row]).drop(row)
