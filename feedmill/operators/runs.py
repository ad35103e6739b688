"""Reading the transform's run log.

Log rows carry no run id: a run is a ``STARTED`` row plus, when the next row
of the same instance (by ``log_id``) is ``SUCCESS`` or ``FAILED``, that
closing row; otherwise the run was idle.  Pairing and streak detection use
the range-bucketed neighbour helpers, so one busy instance never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.times import EPOCH, micros_between, ntz_literal, plus_micros
from feedmill.operators.ordered import with_group_sequence, with_neighbors
from feedmill.schemas import FAILED, STARTED, SUCCESS

IDLE = "IDLE"


def paired_runs(log: DataFrame) -> DataFrame:
    """One row per run: ``procedure_name, start_log_id, started_at,
    closed_at, status`` (``SUCCESS``, ``FAILED`` or ``IDLE``) and the closing
    row's ``rows_processed, duration_seconds, post_ids_logged`` (number of
    post ids it lists)."""
    rows = log.select("log_id", "procedure_name", "run_timestamp", "status",
                      "rows_processed", "duration_seconds",
                      F.coalesce(F.size("affected_post_ids"), F.lit(0))
                      .cast("bigint").alias("n_post_ids"))
    linked = with_neighbors(rows, ["procedure_name"], "log_id",
                            ["status", "run_timestamp", "rows_processed",
                             "duration_seconds", "n_post_ids"],
                            prev_prefix=None, next_prefix="close_")
    closed = F.col("close_status").isin(SUCCESS, FAILED)
    return linked.where(F.col("status") == STARTED).select(
        "procedure_name",
        F.col("log_id").alias("start_log_id"),
        F.col("run_timestamp").alias("started_at"),
        F.when(closed, F.col("close_run_timestamp")).alias("closed_at"),
        F.when(closed, F.col("close_status")).otherwise(F.lit(IDLE)).alias("status"),
        F.when(closed, F.col("close_rows_processed")).alias("rows_processed"),
        F.when(closed, F.col("close_duration_seconds")).alias("duration_seconds"),
        F.when(closed & (F.col("close_status") == SUCCESS),
               F.col("close_n_post_ids")).alias("post_ids_logged"))


def run_history(log: DataFrame, name: str, window_hours: int = 1) -> DataFrame:
    """Runs of instance ``name`` that started within ``window_hours`` before
    the instance's latest log row."""
    own = log.where(F.col("procedure_name") == F.lit(name))
    # One value, read once: the window's end as a literal for the plan.
    latest = own.select(F.max("run_timestamp")).first()[0]
    now = ntz_literal(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")
    since = F.timestamp_add("HOUR", F.lit(-window_hours), now)
    runs = paired_runs(own)
    return runs.where((F.col("started_at") >= since) & (F.col("started_at") <= now)).select(
        "start_log_id", "started_at", "closed_at", "status", "rows_processed",
        "duration_seconds")


def daily_summary(log: DataFrame) -> DataFrame:
    """Per instance and start day: runs, idle runs, successes, failures,
    documents counted, post ids logged and the longest run."""
    runs = paired_runs(log).withColumn("day", F.to_date("started_at"))
    return runs.groupBy("procedure_name", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == IDLE).alias("idle_runs"),
        F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce(F.sum("post_ids_logged"), F.lit(0)).cast("bigint").alias("post_ids_logged"),
        F.max("duration_seconds").alias("max_duration_s"))


def failure_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ``FAILED`` rows per instance, among its
    ``SUCCESS`` and ``FAILED`` rows in ``log_id`` order."""
    closing = log.where(F.col("status").isin(SUCCESS, FAILED)).select(
        "procedure_name", "log_id", "status", "run_timestamp", "error_message")
    linked = with_neighbors(closing, ["procedure_name"], "log_id", ["status"],
                            prev_prefix="before_", next_prefix="after_")
    failed = linked.where(F.col("status") == FAILED).select(
        "procedure_name", "log_id", "run_timestamp", "error_message",
        F.coalesce(F.col("before_status") != FAILED, F.lit(True)).alias("is_start"),
        F.coalesce(F.col("after_status") != FAILED, F.lit(True)).alias("is_end"),
        F.col("after_status").isNull().alias("open_after"))
    failed = with_group_sequence(failed, ["procedure_name"], "log_id", "nth")
    edges = failed.where(F.col("is_start") | F.col("is_end"))
    paired = with_neighbors(edges, ["procedure_name"], "log_id",
                            ["nth", "run_timestamp", "open_after"],
                            prev_prefix=None, next_prefix="end_")

    def end(c: str) -> Column:
        return F.when(F.col("is_end"), F.col(c)).otherwise(F.col(f"end_{c}"))

    return paired.where(F.col("is_start")).select(
        "procedure_name",
        F.col("log_id").alias("first_log_id"),
        end("log_id").alias("last_log_id"),
        (end("nth") - F.col("nth") + 1).cast("bigint").alias("failed_runs"),
        F.col("run_timestamp").alias("first_failed_at"),
        end("run_timestamp").alias("last_failed_at"),
        F.col("error_message").alias("first_error"),
        end("open_after").alias("still_open"))


def failure_onsets(log: DataFrame) -> DataFrame:
    """``FAILED`` rows that are the first of their instance or follow a
    ``SUCCESS``: the moments an instance starts failing."""
    closing = log.where(F.col("status").isin(SUCCESS, FAILED)).select(
        "procedure_name", "log_id", "status", "run_timestamp", "error_message")
    linked = with_neighbors(closing, ["procedure_name"], "log_id", ["status"],
                            prev_prefix="before_", next_prefix=None)
    return linked.where((F.col("status") == FAILED)
                        & F.coalesce(F.col("before_status") == SUCCESS, F.lit(True))).select(
        "procedure_name", "log_id", F.col("run_timestamp").alias("failed_at"), "error_message")


def run_message(status: Column, rows_processed: Column, error_message: Column) -> Column:
    """The text a finished run returns to its caller."""
    return (F.when(status == SUCCESS,
                   F.concat(F.lit("Processed "),
                            F.coalesce(rows_processed, F.lit(0)).cast("string"),
                            F.lit(" rows")))
            .when(status == FAILED,
                  F.concat(F.lit("Failed: "), F.coalesce(error_message, F.lit("")))))


def schedule_gaps(log: DataFrame, now: Column, minutes: int = 5) -> DataFrame:
    """Unbroken series of schedule slots in which no run of an instance started.

    Slots are ``minutes`` long, counted from 1970 UTC.  Those from an instance's
    first start to the last slot that ended by ``now`` are looked at.  Starts
    are reduced to distinct slots first, so an instance's ordered rows are
    bounded by the length of its history, not by its number of runs.
    """
    width, epoch = minutes * 60_000_000, ntz_literal(EPOCH)

    def slot(ts: Column) -> Column:
        return F.floor(micros_between(epoch, ts) / F.lit(width))

    def starts_at(number: Column) -> Column:
        return plus_micros(epoch, number * F.lit(width))

    final = slot(now) - 1
    used = (log.where(F.col("status") == STARTED).select("procedure_name", slot(F.col("run_timestamp")).alias("slot"))
            .distinct().where(F.col("slot") <= final))
    after = F.lead("slot").over(Window.partitionBy("procedure_name").orderBy("slot"))
    gaps = used.select("procedure_name", (F.col("slot") + 1).alias("from"),
                       (F.coalesce(after, final + 1) - 1).alias("to")).where("from <= to")
    return gaps.select("procedure_name", starts_at(F.col("from")).alias("first_slot"),
                       starts_at(F.col("to")).alias("last_slot"),
                       (F.col("to") - F.col("from") + 1).alias("missed_slots"),
                       (F.col("to") == final).alias("still_stopped"))
