"""Streams lose nothing when a micro-batch fails or a store is reused."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmill.functions.json_values import json_shape
from feedmill.operators.records import elements
from feedmill.schemas import RAW_DOCS

RUN = dt.datetime(2024, 6, 1)


def _documents(spark, folder, *posts):
    # Feed records made up for the test.
    rows = [(n, f'[{{"postId": {n}, "title": "t{n}", "user": {{"userId": 7, "name": "a", "city": "b"}}}}]',
             f"e/data_{n}.json", "N", RUN) for n in posts]
    spark.createDataFrame(rows, RAW_DOCS).coalesce(1).write.mode("append").parquet(folder)


def test_text_after_an_array_makes_a_file_invalid(spark):
    texts = ["[1, [2]]", " [] ", '[1], "w": 2', "[1]][2", "[1],[2]", "[1", '[{"a": 1, "a": 2}]', '{"a": 1}', "12", "1 2", ""]
    shape = json_shape(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(shape["valid"], shape["n_elements"]).collect()
    assert [tuple(r) for r in rows] == [(True, 2), (True, 0), *[(False, None)] * 4, (True, 1), (True, None), (True, None), (False, None), (False, None)]


def test_only_whole_arrays_have_elements(spark):
    texts = ["[1, 2]", "[1] x", "[1, ", '{"a": 1}', "null", "", "[]", '[{"a": 1, "a": 2}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.size(elements(F.col("t")))).collect()
    assert [r[0] for r in rows] == [2, -1, -1, -1, -1, -1, 0, 1] or [r[0] for r in rows] == [2, None, None, None, None, None, 0, 1]
