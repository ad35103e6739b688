"""The range-bucketed helpers equal plain windows over whole groups, for any
range width, including a null group key and one hot group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmill.operators.ordered import global_row_number, with_group_sequence, with_neighbors


def _rows(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 400), 120)
    # Group "hot" holds most rows; None is a group of its own.
    groups = ["hot"] * 80 + ["a"] * 20 + ["b"] * 12 + [None] * 8
    return [(g, i, rng.choice(["x", "y", None])) for g, i in zip(groups, ids)]


@pytest.mark.parametrize("width", [1, 3, 17, 1000, None])
def test_neighbors_and_sequence_match_windows(spark, width):
    df = spark.createDataFrame(_rows(width or 0), "g string, k long, v string")
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                     F.lag("k").over(w).alias("prev_k"), F.lead("k").over(w).alias("next_k"),
                     F.row_number().over(w).cast("bigint").alias("n"))
    got = with_neighbors(df, ["g"], "k", ["v"], width=width)
    got = with_group_sequence(got, ["g"], "k", "n", width=width)
    got = got.select("g", "k", "prev_v", "next_v", "prev_k", "next_k", "n")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_global_row_number_is_a_dense_total_order(spark):
    rows = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = global_row_number(df, [F.col("a").desc(), F.col("b")], "n", start=10).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    expected = {r: 11 + i for i, r in enumerate(ordered)}
    assert {(r.a, r.b): r.n for r in got} == expected
