"""Putting stored tables right: repairing the post table after runs under strict
rules, and erasing a person from everything stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.json_values import cast_id
from feedmill.functions.times import ntz_literal
from feedmill.operators.ordered import global_row_number
from feedmill.operators.records import accepted_records, elements, flatten_records
from feedmill.operators.transform import KEY, POST_COLUMNS, key_titles
from feedmill.schemas import DONE
from feedmill.session import scratch_path
from feedmill.sources.tables import landed_files, post_changes, post_fact, raw_docs, table_path, user_dim

REPAIR_TIME = dt.datetime(2024, 6, 1)
ERASED_USER = 777


def repair_post_table(spark: SparkSession, folder: str, now: dt.datetime = REPAIR_TIME, out_dir: str | None = None) -> DataFrame:
    """Write a post table with one row per post and author, no null ids, no lost
    posts and the titles last delivered; returns it.

    A key keeps the smallest serial and the latest time of its rows.  Keys that
    finished documents delivered but the table lacks get new serials and ``now``.  The
    rows that went are written beside the table, to ``removed_posts.parquet``."""
    target = out_dir or scratch_path(spark, "repaired")
    posts = post_fact(spark, folder)
    stored = posts.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull()).groupBy(*KEY).agg(
        F.min("sl_no").alias("sl_no"), F.max("process_ts").alias("process_ts"),
        F.max_by("post_title", F.struct("process_ts", "sl_no")).alias("stored_title"))
    done = raw_docs(spark, folder).where(F.col("sync_ind") == DONE)
    delivered = key_titles(accepted_records(flatten_records(done))).select(*KEY, "post_title", F.lit(True).alias("delivered"))
    merged = stored.join(delivered, KEY, "full").withColumn(
        "post_title", F.when(F.col("delivered"), F.col("post_title")).otherwise(F.col("stored_title"))).select(*POST_COLUMNS)
    kept = scratch_path(spark, "merged-posts")
    merged.write.parquet(kept)
    merged = spark.read.parquet(kept)
    lost = merged.where(F.col("sl_no").isNull()).select("post_id", "post_title", "user_id", ntz_literal(now).alias("process_ts"))
    last = posts.select(F.coalesce(F.max("sl_no"), F.lit(0))).scalar()
    repaired = merged.where(F.col("sl_no").isNotNull()).unionByName(global_row_number(lost, [F.col(c) for c in KEY], "sl_no", start=last))
    repaired.select(*POST_COLUMNS).write.mode("overwrite").parquet(table_path(target, "post_fact"))
    out = spark.read.parquet(table_path(target, "post_fact"))
    posts.join(out.select("sl_no"), "sl_no", "left_anti").write.mode("overwrite").parquet(table_path(target, "removed_posts"))
    return out


def _without_user(text: Column, user_id: int) -> dict[str, Column]:
    """A JSON array's text without the records of one user, with their number and
    that of the remaining ones; null for a text that is no array."""
    all_ = elements(text)
    others = F.filter(all_, lambda e: ~F.coalesce(cast_id(e, "$.user.userId")[0] == user_id, F.lit(False)))
    texts = F.transform(others, lambda e: F.coalesce(F.to_json(e), F.lit("null")))
    return {"removed": (F.size(all_) - F.size(others)).cast("bigint"), "remaining": F.size(others).cast("bigint"),
            "cleaned": F.concat(F.lit("["), F.array_join(texts, ", "), F.lit("]"))}


def erase_user(spark: SparkSession, folder: str, user_id: int = ERASED_USER, out_dir: str | None = None) -> DataFrame:
    """Write all tables without one person: users, posts and post history without
    their rows, raw documents and landed files without their records, so that no later
    load brings them back.  Returns the raw documents that held some.

    Documents keep their other records with all fields, whatever the tables use.
    Files that are no JSON array can't be loaded and stay as they are."""
    target = out_dir or scratch_path(spark, "erased")

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(table_path(target, name))

    for name, table in (("user_dim", user_dim), ("post_fact", post_fact), ("post_changes", post_changes)):
        write(table(spark, folder).where(~F.col("user_id").eqNullSafe(F.lit(user_id))), name)

    def cleaned(df: DataFrame, text: str) -> DataFrame:
        found = df.select("*", *[c.alias(name) for name, c in _without_user(F.col(text), user_id).items()])
        return found.withColumn(text, F.when(F.col("removed") > 0, F.col("cleaned")).otherwise(F.col(text)))

    files = cleaned(landed_files(spark, folder), "content")
    write(files.withColumn("byte_size", F.octet_length("content").cast("bigint")).drop("removed", "remaining", "cleaned"), "landed_files")
    staged = scratch_path(spark, "cleaned-documents")
    cleaned(raw_docs(spark, folder), "json_file").drop("cleaned").write.parquet(staged)
    documents = spark.read.parquet(staged)
    write(documents.drop("removed", "remaining"), "raw_docs")
    return documents.where(F.col("removed") > 0).select("id", "removed", "remaining", "json_file")
