"""Order-dependent operators that scale past one hot group.

A plain ``Window.partitionBy(group).orderBy(x)`` sends a whole group to one
task, and one procedure or one processing time can hold a third of all rows.
These helpers cut each group into ranges of the ordering value
(``bucket = order div width``), do the window work inside each range, and
stitch the ranges together with a per-range summary.  The summary has one
row per (group, range), so it is the data divided by ``width`` and cheap to
scan in order.

``global_row_number`` numbers rows in a total order: a range-partitioned sort,
per-partition positions, and one offset per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.session import checkpoint_root

_BKT = "_range"
ROWS_PER_RANGE = 1 << 16


def range_width(df: DataFrame, order_col: str, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """A range width giving about ``rows_per_range`` rows per range if the
    ordering values were spread evenly, so sparse keys do not make one
    range per row."""
    lo, hi, n = df.select(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n:
        return 1
    return max(1, -(-(int(hi) - int(lo) + 1) * rows_per_range // n))


def _with_range(df: DataFrame, group_cols: Sequence[str], order_col: str,
                width: int) -> tuple[DataFrame, list[str]]:
    """Add the range column and non-null stand-ins for the group keys.

    The window, the summary and the join back all use the same key columns,
    so the body keeps its partitioning and is shuffled once, also when the
    summary is too large to broadcast.  A null group value is its own group.
    """
    keys = []
    for i, g in enumerate(group_cols):
        df = (df.withColumn(f"_gk{i}", F.coalesce(F.col(g).cast("string"), F.lit("")))
              .withColumn(f"_gn{i}", F.col(g).isNull()))
        keys += [f"_gk{i}", f"_gn{i}"]
    ranged = df.withColumn(_BKT, F.call_function("div", F.col(order_col).cast("bigint"),
                                                 F.lit(width)))
    return ranged, keys


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the per-range summary back on the stand-in keys and range."""
    return df.join(summary, [*keys, _BKT], "left")


def with_neighbors(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], width: int | None = None,
                   prev_prefix: str | None = "prev_",
                   next_prefix: str | None = "next_") -> DataFrame:
    """Add the previous and next row's ``value_cols`` (and ``order_col``)
    within each group in ``order_col`` order, as ``lag``/``lead`` would.

    ``order_col`` must be integral and unique within a group.  ``width``
    is the range width of the ordering value (derived from the data when
    not given).
    """
    width = width or range_width(df, order_col)
    carried = [order_col, *[c for c in value_cols if c != order_col]]
    packed = F.struct(*[F.col(c) for c in carried])
    ranged, keys = _with_range(df, group_cols, order_col, width)
    w = Window.partitionBy(*keys, _BKT).orderBy(order_col)
    body = (ranged.withColumn("_next", F.lead(packed).over(w))
            .withColumn("_prev", F.lag(packed).over(w)))

    summary = (ranged.groupBy(*keys, _BKT)
               .agg(F.min_by(packed, F.col(order_col)).alias("_first"),
                    F.max_by(packed, F.col(order_col)).alias("_last")))
    ws = Window.partitionBy(*keys).orderBy(_BKT)
    summary = summary.select(*keys, _BKT,
                             F.lead("_first").over(ws).alias("_range_next"),
                             F.lag("_last").over(ws).alias("_range_prev"))
    out = _join_summary(body, summary, keys)
    nxt = F.coalesce(F.col("_next"), F.col("_range_next"))
    prv = F.coalesce(F.col("_prev"), F.col("_range_prev"))
    cols = []
    for c in carried:
        if next_prefix is not None:
            cols.append(nxt[c].alias(f"{next_prefix}{c}"))
        if prev_prefix is not None:
            cols.append(prv[c].alias(f"{prev_prefix}{c}"))
    return out.select(*df.columns, *cols)


def with_group_sequence(df: DataFrame, group_cols: Sequence[str], order_col: str,
                        name: str, width: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order_col`` order, as
    ``row_number`` would, without sending a group to one task."""
    width = width or range_width(df, order_col)
    ranged, keys = _with_range(df, group_cols, order_col, width)
    w = Window.partitionBy(*keys, _BKT).orderBy(order_col)
    body = ranged.withColumn("_rn", F.row_number().over(w))
    counts = ranged.groupBy(*keys, _BKT).agg(F.count(F.lit(1)).alias("_n"))
    ws = (Window.partitionBy(*keys).orderBy(_BKT)
          .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*keys, _BKT,
                           F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    out = _join_summary(body, counts, keys)
    return out.select(*df.columns,
                      (F.col("_before") + F.col("_rn")).cast("bigint").alias(name))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      start: Column | int = 0) -> DataFrame:
    """Number all rows ``start + 1 .. start + n`` in ``order``.

    The sort is range partitioned; each row's position inside its sorted
    partition comes from ``monotonically_increasing_id`` (partition index in
    the high bits), and the sorted rows are checkpointed to the shared
    checkpoint folder so the per-partition counts and the numbering see the
    same partitions, also after a lost executor.  Rows equal in ``order``
    take consecutive numbers in an arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: bounded by the shuffle partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    base = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    numbered = (sorted_rows.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (base + F.col("_before") + local + 1).cast("bigint")))
    return numbered.drop("_mid", "_part", "_before")
