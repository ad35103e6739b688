"""One report over all tables: what an operator would check by hand after a load
and a transform run, as counts of what is wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.loading import unloaded_files
from feedmill.plans.history import POST_COLUMNS
from feedmill.plans.quality import KEY, orphan_posts, posts_missing_from_table
from feedmill.schemas import DONE, FAILED, SUCCESS
from feedmill.sources.tables import landed_files, post_changes, post_fact, raw_docs, run_log, user_dim


def history_differences(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Serials whose post row is not the latest version in the change history,
    or that only one of the two tables has."""
    row = F.struct(*POST_COLUMNS[1:])
    latest = changes.groupBy("sl_no").agg(F.max_by(row, F.struct("process_ts", "change_id")).alias("changed"))
    both = posts.select("sl_no", row.alias("stored")).join(latest, "sl_no", "full")
    return both.where(~F.col("stored").eqNullSafe(F.col("changed"))).select("sl_no").distinct()


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each check, with the number of violations.

    Files not loaded, documents not processed, transform instances whose last
    run failed, null and repeated post keys, posts without a user, repeated
    users, delivered posts that the table lacks, and posts that differ from
    their history."""
    raw, posts, users = (read(spark, folder) for read in (raw_docs, post_fact, user_dim))
    runs = run_log(spark, folder).where(F.col("status").isin(SUCCESS, FAILED))
    null_key = F.col("post_id").isNull() | F.col("user_id").isNull()
    checks = {
        "not_loaded": unloaded_files(landed_files(spark, folder), raw),
        "not_processed": raw.where(~F.col("sync_ind").eqNullSafe(DONE)),
        "last_run_failed": runs.groupBy("procedure_name").agg(F.max_by("status", "log_id").alias("last")).where(F.col("last") == FAILED),
        "null_post_key": posts.where(null_key),
        "repeated_post_key": posts.where(~null_key).groupBy(*KEY).count().where("count > 1"),
        "post_without_user": orphan_posts(spark, folder).where(F.col("user_id").isNotNull()),
        "repeated_user": users.where(F.col("user_id").isNotNull()).groupBy("user_id").count().where("count > 1"),
        "missing_post": posts_missing_from_table(spark, folder),
        "history_differs": history_differences(posts, post_changes(spark, folder)),
    }
    counts = [rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
              for name, rows in checks.items()]
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("violations") == 0)
