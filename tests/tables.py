"""Small pipeline tables written by the tests themselves.

All names, cities and titles are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from feedmill.schemas import TABLES

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def post(post_id, title, user_id, name, city):
    return {"postId": post_id, "title": title,
            "user": {"userId": user_id, "name": name, "city": city}}


def doc(*elements) -> str:
    return json.dumps(list(elements))


def write_folder(spark, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples in schema order); missing
    tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def raw_rows(*docs, status="N", start_id=1, start=T0):
    """Raw rows for documents given as JSON text."""
    return [(start_id + i, text, f"feed-a/data_{int(start.timestamp()) + i}.json", status,
             start + dt.timedelta(minutes=i)) for i, text in enumerate(docs)]


def landed_rows(*docs, start=T0):
    out = []
    for i, text in enumerate(docs):
        name = f"data_{int((start + dt.timedelta(minutes=i)).replace(tzinfo=dt.timezone.utc).timestamp())}.json"
        out.append((f"feed-a/{name}", name, text, len(text.encode()), start + dt.timedelta(minutes=i, seconds=5)))
    return out
