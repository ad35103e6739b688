"""Keeping history, repairing tables, erasing a person and polling, on rows with known results."""

import datetime as dt
import http.client
import json
import time

import pytest
from pyspark.sql import functions as F

from feedmill.functions.times import ntz_literal
from feedmill.plans import  history, repair
from tests.tables import doc, post, raw_rows, write_folder

RUN = dt.datetime(2024, 6, 1)


def test_expired_versions_leave_the_disk_and_retained_times_read_the_same(spark, tmp_path):
    day = lambda n: RUN + dt.timedelta(days=n)
    changes = [(1, 1, "insert", 10, "a", 1, day(-100)), (2, 1, "update", 10, "b", 1, day(-60)), (3, 1, "update", 10, "c", 1, day(-60)),
               (4, 1, "update", 10, "d", 1, day(-10)), (5, 2, "insert", 11, None, 1, day(-100)), (6, 3, "insert", None, "x", 2, day(-1))]
    folder = write_folder(spark, f"{tmp_path}/t", post_changes=changes, post_fact=[(1, 10, "d", 1, day(-10)), (2, 11, None, 1, day(-100)), (3, None, "x", 2, day(-1))],
                          raw_docs=raw_rows(doc(post(10, "e", 1, "n", "c"), post(12, "new", 1, "n", "c"))))
    root = f"{tmp_path}/history"
    kept = sorted(map(tuple, history.maintain_post_history(spark, folder, history_dir=root).collect()))
    assert kept[:4] == [changes[2], changes[3], changes[4], changes[5]]
    assert sorted(r[1:] for r in kept[4:]) == [(1, "update", 10, "e", 1, RUN), (4, "insert", 12, "new", 1, RUN)]
    assert {r.post_title for r in spark.read.option("recursiveFileLookup", True).parquet(f"{root}/versions").collect()} == {"c", "d", "e", None, "x", "new"}
    again = history.PostHistory(spark, root)
    again.add(again.versions())
    again.expire(dt.datetime(2024, 4, 16))
    assert sorted(map(tuple, again.versions().select(*[f.name for f in history.POST_CHANGES]).collect())) == kept
    # A job that died after staging: its months are replaced by the next one.
    again.versions().where("sl_no = 2").withColumn("month", F.date_format("process_ts", "yyyy-MM")).write.partitionBy("month").parquet(f"{root}/staged/left")
    again.folder.create("staged/left-months/2024-06")
    assert history.PostHistory(spark, root).versions().where(F.col("process_ts") >= ntz_literal(RUN)).count() == 0


def test_an_erased_user_is_nowhere_and_others_keep_everything(spark, tmp_path):
    others = [{"postId": 2, "title": None, "user": {"userId": 7770, "name": "777", "city": None}, "likes": [1, {"a": None}]}, None, 777, "777"]
    mine = [{"postId": i, "user": {"userId": u}} for i, u in enumerate([777, "777", 777.0])]
    texts = [json.dumps([mine[0], *others, *mine]), json.dumps(mine), json.dumps(others), '{"userId": 777}']
    folder = write_folder(spark, f"{tmp_path}/t", raw_docs=raw_rows(*texts), user_dim=[(777, "me", "c"), (1, "b", "c"), (None, "n", None)],
                          landed_files=[("a/data_1.json", "data_1.json", texts[1], 9, RUN), ("a/data_2.json", "data_2.json", "[", 1, RUN)],
                          post_fact=[(1, 1, "t", 777, RUN), (2, 1, "t", None, RUN)])
    found = {r.id: (r.removed, r.remaining, json.loads(r.json_file)) for r in repair.erase_user(spark, folder, out_dir=f"{tmp_path}/out").collect()}
    assert found == {1: (4, 4, others), 2: (3, 0, [])}
    assert repair.erase_user(spark, f"{tmp_path}/out").count() == 0
    left = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
    assert left("user_dim").count() == 2 and left("post_fact").count() == 1 and left("raw_docs").count() == 4
    assert {r.content for r in left("landed_files").collect()} == {"[]", "["}
