"""Operational views over the run log and the raw table: run history and
health, failure streaks, stuck documents and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import hours_between, ntz_literal
from feedmill.operators import runs
from feedmill.schemas import CLAIMED, FAILED, PENDING, SUCCESS
from feedmill.sources.tables import raw_docs, run_log

# The clock the reports are read against, as of the tables' last load.
REPORT_TIME = dt.datetime(2024, 6, 1)
DEFAULT_INSTANCE = "post_loader_000"


def run_history(spark: SparkSession, folder: str, name: str = DEFAULT_INSTANCE,
                window_hours: int = 1) -> DataFrame:
    """Runs of one transform instance in the hour before its latest log row."""
    return runs.run_history(run_log(spark, folder), name, window_hours)


def run_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health per transform instance."""
    return runs.daily_summary(run_log(spark, folder))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken streaks of failed runs per instance."""
    return runs.failure_streaks(run_log(spark, folder))


def failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row each time an instance starts failing (batch form of the
    streaming alert job)."""
    return runs.failure_onsets(run_log(spark, folder))


def run_gaps(spark: SparkSession, folder: str, now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Times at which the five-minute schedule did not start an instance, to
    spot a stopped scheduler."""
    return runs.schedule_gaps(run_log(spark, folder), ntz_literal(now))


def stuck_documents(spark: SparkSession, folder: str,
                    now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Documents claimed by a run that never finished, with their age."""
    raw = raw_docs(spark, folder).where(F.col("sync_ind") == CLAIMED)
    return raw.select("id", "filename", "insert_ts",
                      hours_between(F.col("insert_ts"), ntz_literal(now)).alias("age_hours"))


def post_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often successful runs handled each post id, and when last."""
    ok = run_log(spark, folder).where(F.col("status") == SUCCESS)
    ids = ok.select("log_id", "run_timestamp",
                    F.explode("affected_post_ids").alias("post_id")).where(
        F.col("post_id").isNotNull())
    return ids.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("times_logged"),
        F.count_distinct("log_id").alias("runs"),
        F.max("run_timestamp").alias("last_logged_at"))


def run_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message each finished run returned to its caller."""
    log = run_log(spark, folder).where(F.col("status").isin(SUCCESS, FAILED))
    return log.select("log_id", "status",
                      runs.run_message(F.col("status"), F.col("rows_processed"),
                                       F.col("error_message")).alias("message"))


def data_freshness(spark: SparkSession, folder: str,
                   now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Last load, last successful run and the oldest waiting document."""
    last_success = (run_log(spark, folder).where(F.col("status") == SUCCESS)
                    .select(F.max("run_timestamp")).scalar())
    pending = F.col("sync_ind").isin(*PENDING)
    report = raw_docs(spark, folder).agg(
        F.max("insert_ts").alias("last_load_ts"),
        F.count_if(pending).alias("pending_documents"),
        F.min(F.when(pending, F.col("insert_ts"))).alias("oldest_pending_ts"))
    return report.select(
        "last_load_ts", last_success.alias("last_success_ts"), "pending_documents",
        "oldest_pending_ts",
        hours_between(F.col("oldest_pending_ts"), ntz_literal(now)).alias("lag_hours"))


def has_pending_work(spark: SparkSession, folder: str) -> DataFrame:
    """Gate for the scheduled transform: is any document waiting?"""
    raw = raw_docs(spark, folder)
    counts = raw.agg(F.count_if(F.col("sync_ind").isin(*PENDING)).alias("pending_documents"),
                     F.count_if(F.col("sync_ind") == CLAIMED).alias("claimed_documents"))
    return counts.select("pending_documents", "claimed_documents",
                         (F.col("pending_documents") > 0).alias("has_work"))
