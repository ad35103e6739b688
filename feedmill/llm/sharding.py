"""A uniform shuffle of a table into shards of exactly known sizes.

A uniform permutation of N rows dealt into shards sends a fixed number of rows
from every block of input to every shard; those numbers follow a multivariate
hypergeometric law.  They are drawn first, as a matrix of blocks by shards.
Each block is then permuted on its own and dealt out by its row of the matrix,
and each shard is permuted again once its rows have arrived.  Blocks and parts
of shards have bounded size, so no task orders more than its share.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm.storage import free_name, stored

ROWS_PER_BLOCK = 1 << 20
# Populations that numpy draws from exactly.
EXACT_DRAWS = 10 ** 9


def _taken(draw: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of ``rows`` rows drawn from ``good + bad`` are good ones.

    Beyond ``EXACT_DRAWS`` rows the law is a normal one for all purposes."""
    total = good + bad
    if total < EXACT_DRAWS:
        return int(draw.hypergeometric(good, bad, rows)) if rows else 0
    share = good / total
    spread = (rows * share * (1 - share) * (total - rows) / (total - 1)) ** 0.5
    return min(good, rows, max(0, rows - bad, round(draw.normal(rows * share, spread))))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard.

    Shard sizes differ by one at most; the seed says which are larger.  The
    rows of the matrix are drawn one after the other from what the shards
    still have to receive, so all sums come out exact."""
    draw = np.random.default_rng(seed)
    total = sum(blocks)
    larger = set(draw.permutation(shards)[:total % shards].tolist())
    room = [total // shards + (s in larger) for s in range(shards)]
    matrix = []
    for rows in blocks:
        sent, others = [], sum(room)
        for free in room:
            others -= free
            sent.append(_taken(draw, free, others, rows - sum(sent)))
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _literal(rows: list[list[int]]) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), F.lit("array<array<bigint>>"))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard) by a uniform random permutation of all rows.

    Columns of ``df`` with these names are replaced.  Rows are told apart by
    their place in the stored input, not by their values, so nulls, ties and
    repeated rows spread like any other.  An empty table gives no rows.  The
    driver holds one matrix row per ``rows_per_block`` rows.
    """
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    at = free_name(df, "at")
    rows = stored(df.select(*[F.col(f"`{c}`") for c in names], F.monotonically_increasing_id().alias(at)), "shards")
    n_blocks = max(1, -(-rows.count() // rows_per_block))
    names_of = {k: free_name(df, k) for k in ("block", "rank", "ends", "part", "before", "order")}
    block, rank, ends, part, before, order = (names_of[k] for k in names_of)
    rows = rows.withColumn(block, F.pmod(F.xxhash64(F.lit(seed), at), F.lit(n_blocks)).cast("int"))
    sizes = dict(rows.groupBy(block).count().collect())
    sizes = [sizes.get(b, 0) for b in range(n_blocks)]
    ends_of = np.cumsum(communication_matrix(sizes, shards, seed), axis=1).tolist()

    # Permute within the block; a row's rank there and the matrix give its shard.
    first = Window.partitionBy(block).orderBy(F.xxhash64(F.lit(seed + 1), at), at)
    dealt = (rows.withColumn(rank, F.row_number().over(first) - 1)
             .withColumn(ends, F.element_at(_literal(ends_of), F.col(block) + 1))
             .withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col(rank)))))

    # Permute within the shard: parts are ranges of a second random order.
    n_parts = max(1, -(-sum(sizes) // (shards * rows_per_block)))
    dealt = (dealt.withColumn(order, F.xxhash64(F.lit(seed + 2), at))
             .withColumn(part, F.floor((F.shiftrightunsigned(order, 32)) * n_parts / F.lit(float(1 << 32))).cast("int")))
    within = Window.partitionBy("shard", part).orderBy(F.shiftrightunsigned(order, 32), order, at)
    counts = dealt.groupBy("shard", part).agg(F.count("*").alias(before))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    return (dealt.withColumn("slot", F.row_number().over(within) - 1)
            .join(counts, ["shard", part])
            .select(*[F.col(f"`{c}`") for c in names], "shard", (F.col("slot") + F.col(before)).alias("slot")))
