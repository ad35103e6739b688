"""A Merkle manifest of a dataset: proofs that each row belongs to it unchanged.

Rows of one group (a language, say) are the leaves of a binary tree, in order;
the roots of these trees are the leaves of one tree over the whole dataset.  A
node is the digest of its children, also where only one is left.  Whoever knows
the dataset's root can check a row with its proof alone: the siblings on the way up.

Leaves are cut into aligned blocks of ``2 ** BLOCK_LEVELS``.  Proofs are made as
one multiproof for each block: a block works out which nodes all its leaves
together need and cannot derive (one for each level above the block), fetches
them once, derives the nodes inside, and expands each leaf's proof on the spot.
No task holds more than a block and the nodes above it, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.executors import ship_by_value
from feedmill.llm.storage import stored

ship_by_value(__name__)

BLOCK_LEVELS = 7
# Blocks that fetch from the same copy of a node; the upper nodes are wanted by all.
BLOCKS_PER_COPY = 1024
PROOF = "struct<slot:bigint,siblings:array<string>,subroot:string,root:string>"
_NODE = "tree string, size bigint, level int, slot bigint, node string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes in
    front, and a hyphen for null, so that different rows give different input."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: str) -> Column:
    """The root that ``leaf`` leads to with a proof of ``merkle_proofs``; it is
    the dataset's root if the row is unchanged."""
    def up(below: Column, sibling: Column) -> Column:
        right = below["slot"] % 2 == 1
        children = F.when(right, F.concat(sibling, below["node"])).otherwise(F.concat(below["node"], sibling))
        return F.struct(F.sha2(children, 256).alias("node"), F.shiftright(below["slot"], 1).alias("slot"))

    first = F.struct(leaf.alias("node"), F.col(f"{proof}.slot").alias("slot"))
    return F.aggregate(F.col(f"{proof}.siblings"), first, up, lambda top: top["node"])


def _levels(nodes: list[str], count: int) -> list[list[str]]:
    """``nodes`` and the ``count`` levels above them."""
    out = [nodes]
    for _ in range(count):
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return out


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _height_of(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _block() -> Column:
    return F.shiftright("slot", BLOCK_LEVELS).alias("block")


def _numbered(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each leaf's ``slot`` in its tree, counted from 0, and the tree's ``size``.

    The sorted rows are stored with their place in their partition, so that the
    counts of partitions and the places always belong together."""
    placed = stored(leaves.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", "first", earlier.alias("earlier"), F.sum("n").over(tree).alias("size"))
    slot = F.col("place") - F.col("first") + F.col("earlier")
    return placed.join(runs, ["tree", "part"]).withColumn("slot", slot).drop("place", "part", "first", "earlier")


def _rise(block: pa.Table) -> pa.Table:
    """The nodes above one block of nodes of the same level: each tree's root and
    those that other blocks may need."""
    block = block.sort_by("slot")
    tree, size, level, slot = (block[c][0].as_py() for c in ("tree", "size", "level", "slot"))
    top = min(BLOCK_LEVELS, _height(size) - level)
    rows = [(tree, size, level + up, (slot >> up) + at, node)
            for up, nodes in enumerate(_levels(block["node"].to_pylist(), top)) for at, node in enumerate(nodes)
            if up == top or up and level]
    return pa.table(list(map(list, zip(*rows))), schema=block.select(["tree", "size", "level", "slot", "node"]).schema)


def _upper_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes that lie above the blocks of leaves, built a block at a time."""
    spark = leaves.sparkSession
    below = leaves.select("tree", "size", F.lit(0).alias("level"), "slot", F.col("leaf").alias("node"))
    found = spark.createDataFrame([], _NODE)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    for level in range(0, max(1, _height(largest)) if largest else 0, BLOCK_LEVELS):
        nodes = stored(below.groupBy("tree", _block()).applyInArrow(_rise, _NODE), "nodes")
        found = found.unionByName(nodes)
        top = level + BLOCK_LEVELS
        below = nodes.where((F.col("level") == top) & (_height_of(F.col("size")) > top))
    return found


def _wanted(leaves: DataFrame) -> DataFrame:
    """The nodes that each block cannot derive: the sibling of its ancestor on
    every level that has one, and the tree's root."""
    height = _height_of(F.col("size"))
    levels = F.when(height > BLOCK_LEVELS, F.sequence(F.lit(BLOCK_LEVELS), height)).otherwise(F.array(height))
    blocks = leaves.where(F.col("slot") % (1 << BLOCK_LEVELS) == 0).select("tree", "size", _block(), F.explode(levels).alias("level"))
    ancestor = F.expr(f"shiftright(block, level - {BLOCK_LEVELS})")
    slot = F.when(F.col("level") == height, F.lit(0)).otherwise(ancestor.bitwiseXOR(F.lit(1)))
    return blocks.withColumn("slot", slot).where(F.expr("shiftleft(slot, level)") < F.col("size")).select(
        "tree", "block", "level", "slot", F.call_function("div", F.col("block"), F.lit(BLOCKS_PER_COPY)).alias("copy"))


def _copies(nodes: DataFrame) -> DataFrame:
    """One copy of each node for every ``BLOCKS_PER_COPY`` blocks below its sibling."""
    root = F.col("level") == _height_of(F.col("size"))
    last = F.shiftright(F.col("size") - 1, BLOCK_LEVELS)
    above = f"greatest(level - {BLOCK_LEVELS}, 0)"
    first = F.when(root, F.lit(0)).otherwise(F.expr(f"shiftleft(slot ^ 1, {above})"))
    end = F.when(root, last).otherwise(F.least(last, F.expr(f"shiftleft((slot ^ 1) + 1, {above}) - 1")))
    div = lambda block: F.call_function("div", block.cast("bigint"), F.lit(BLOCKS_PER_COPY))
    return nodes.where(first <= last).withColumn("copy", F.explode(F.sequence(div(first), div(end)))).drop("size")


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of every leaf of a block from the nodes fetched for all of them."""
    leaves = leaves.sort_by("slot")
    size = leaves["size"][0].as_py()
    height = _height(size)
    inside = _levels(leaves["leaf"].to_pylist(), min(BLOCK_LEVELS, height))[:min(BLOCK_LEVELS, height)]
    others = {row["level"]: row for row in fetched.to_pylist()}
    top = others[height]
    shared = [others[level]["node"] if level in others else "" for level in range(BLOCK_LEVELS, height)]
    crown = top["crown"] or {"slot": 0, "siblings": [], "root": top["node"]}
    proofs = []
    for at, slot in enumerate(leaves["slot"].to_pylist()):
        own = [nodes[other] if (other := at >> level ^ 1) < len(nodes) else "" for level, nodes in enumerate(inside)]
        proofs.append({"slot": crown["slot"] << height | slot, "siblings": own + shared + crown["siblings"], "subroot": top["node"], "root": crown["root"]})
    kind = pa.struct([("slot", pa.int64()), ("siblings", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])
    return leaves.select(["row"]).append_column("proof", pa.array(proofs, kind))


def _proved(leaves: DataFrame, order: Sequence[Column], several: bool) -> DataFrame:
    """``row`` and ``proof`` of leaves with columns row, tree and leaf."""
    leaves = _numbered(leaves, order)
    nodes = _upper_nodes(leaves)
    crown = F.lit(None).cast("struct<slot:bigint,siblings:array<string>,root:string>")
    if several:
        # The trees' roots are leaves of the tree over the dataset.
        roots = nodes.where(F.col("level") == _height_of(F.col("size"))).select(
            F.struct("tree", "level").alias("row"), F.lit("").alias("tree"), F.col("node").alias("leaf"))
        crowns = _proved(roots, [F.col("row.tree")], False).select(
            "row.tree", "row.level", F.struct("proof.slot", "proof.siblings", "proof.root").alias("crown"))
        is_root = F.col("level") == _height_of(F.col("size"))
        nodes = nodes.where(~is_root).withColumn("crown", crown).unionByName(nodes.where(is_root).join(crowns, ["tree", "level"]))
    else:
        nodes = nodes.withColumn("crown", crown)
    fetched = _wanted(leaves).join(_copies(nodes), ["tree", "level", "slot", "copy"]).select(
        F.col("tree").alias("for_tree"), F.col("block").alias("for_block"), "level", "node", "crown")
    schema = T.StructType([leaves.schema["row"], *T.StructType.fromDDL(f"proof {PROOF}")])
    blocks = leaves.withColumn("block", _block())
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(_expand, schema)


def merkle_proofs(rows: DataFrame, into: str, tree: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add column ``into`` (see ``PROOF``): for every row the siblings that lead
    from its digest ``leaf`` to the dataset's root, from the bottom up and empty
    where a node has none, both roots, and the row's slot, whose lowest bit tells
    on each level whether the node is the right child.

    Rows with the same value of ``tree`` form one tree, in ascending ``order``;
    trees follow each other by that value, as UTF-8 text.  Null comes first in
    both.  Rows that are equal in ``order`` stand by digest, so repeated rows get
    proofs of their own.  An empty table gives no rows.
    """
    others = [c for c in rows.columns if c.lower() != into.lower()]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), name.alias("tree"), F.col(f"`{leaf}`").alias("leaf"))
    proved = _proved(leaves, [*[F.col(f"row.`{c}`") for c in order], F.col("leaf")], True)
    return proved.select("row.*", F.col("proof").alias(into))
