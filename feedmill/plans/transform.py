"""The transform as queries: what one clean run over the pending documents
would write, the run itself against a table store, and the strict rules
for comparison.

Lazy views (``process_pending_users``, ``process_pending_rejects``,
``process_pending_run_log``, ``classify_merge_rows``, ``assign_post_serials``,
``run_step_counts``) plan the run without writing anything.  The job queries
(``process_pending_batch``, ``retry_after_failure``,
``end_to_end_refresh_kpis``) run it against a store opened on the folder and
kept under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import ntz_literal
from feedmill.operators import activity as act
from feedmill.operators import transform as tr
from feedmill.operators.ordered import global_row_number
from feedmill.operators.records import accepted_records, flatten_records, staging_rows
from feedmill.pipeline import DEFAULT_PROCEDURE, run_loader, run_transform
from feedmill.schemas import DONE
from feedmill.session import checkpoint_root, scratch_path
from feedmill.sources.tables import landed_files, post_fact, raw_docs, run_log, user_dim
from feedmill.store import TableStore

RUN_TIME = dt.datetime(2024, 6, 1)
SCHEDULE_MINUTES = 5


def open_store(spark: SparkSession, folder: str) -> TableStore:
    """A fresh store whose base tables are those in ``folder``."""
    return TableStore(spark, scratch_path(spark, "store"), base_folder=folder)


def _plan(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TIME) -> tr.CleanBatch:
    """Plan one clean run.  The pending documents' staging rows are parsed
    once and checkpointed, as the job writes its staging table, so every
    view of the run reads them instead of parsing again."""
    raw = raw_docs(spark, folder)
    checkpoint_root(spark)
    staging = staging_rows(tr.pending_documents(raw)).checkpoint(eager=True)
    return tr.clean_batch(raw, user_dim(spark, folder), post_fact(spark, folder),
                          ntz_literal(run_ts), staging=staging)


def process_pending_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user table after one clean run."""
    return _plan(spark, folder).users_after(user_dim(spark, folder))


def process_pending_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine rows one clean run writes."""
    return _plan(spark, folder).rejects


def process_pending_run_log(spark: SparkSession, folder: str,
                            run_ts: dt.datetime = RUN_TIME,
                            procedure: str = DEFAULT_PROCEDURE) -> DataFrame:
    """The log rows one clean run appends."""
    batch = _plan(spark, folder, run_ts)
    started = ntz_literal(run_ts)
    return tr.run_log_rows(batch, run_log(spark, folder), procedure, started, started)


def classify_merge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each key of the pending batch as an update or an insert."""
    batch = _plan(spark, folder)
    return tr.classify_keys(batch.keys, post_fact(spark, folder)).select(
        "post_id", "user_id", "records", "post_title", "matched_rows", "action")


def assign_post_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Serials the pending batch's new keys receive."""
    batch = _plan(spark, folder)
    return batch.post_changes.where(F.col("op") == "insert").select("post_id", "user_id", "sl_no")


def run_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each step of one clean run affects."""
    return tr.step_counts(_plan(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw documents by status before and after one clean run."""
    raw = raw_docs(spark, folder).withColumn("status_before", F.col("sync_ind"))
    return tr.mark_done(raw).groupBy("status_before", F.col("sync_ind").alias("status_after")).agg(
        F.count(F.lit(1)).alias("documents"))


def process_pending_batch(spark: SparkSession, folder: str,
                          run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """Run the clean transform once and return the post table afterwards."""
    store = open_store(spark, folder)
    run_transform(store, run_ts)
    return store.posts()


def retry_after_failure(spark: SparkSession, folder: str,
                        run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """A run that fails after its user write, then a retry; returns the post
    table after the retry."""
    store = open_store(spark, folder)
    first = run_transform(store, run_ts, fail_after="users")
    if not first.startswith("Failed: ") and first != "":
        raise RuntimeError(f"the injected failure did not fail the run: {first}")
    run_transform(store, run_ts)
    return store.posts()


def end_to_end_refresh_kpis(spark: SparkSession, folder: str,
                            run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """Load new landed files, run the clean transform, recompute the KPIs."""
    store = open_store(spark, folder)
    run_loader(store, landed_files(spark, folder), run_ts)
    run_transform(store, run_ts)
    return act.headline_counts(store.users(), store.posts())


def raw_change_feed(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """Changes to the raw table made by one load and one clean run."""
    store = open_store(spark, folder)
    run_loader(store, landed_files(spark, folder), run_ts)
    run_transform(store, run_ts)
    return store.raw_changes()


def read_change_feed(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """Two readers that follow the raw table over one load and one clean run: one
    reads and commits in between, the other reads once at the end.  Each gets what
    changed since its own stored position, which only a commit moves."""
    store = open_store(spark, folder)
    reads = []

    def read(reader: str, number: int, commit: bool) -> None:
        changes, upto = store.read_changes(reader)
        reads.append(changes.select(F.lit(reader).alias("reader"), F.lit(number).alias("read_no"), "*"))
        if commit:
            store.commit(reader, upto)

    run_loader(store, landed_files(spark, folder), run_ts)
    read("steady", 1, commit=False)
    read("steady", 2, commit=True)
    run_transform(store, run_ts)
    read("steady", 3, commit=True)
    read("late", 1, commit=True)
    return reduce(DataFrame.unionByName, reads)


def overlapping_runs(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """The post table after two clean runs that start at the same moment, as when
    one is started by hand while the schedule starts another."""
    store = open_store(spark, folder)
    with ThreadPoolExecutor(2) as pool:
        messages = list(pool.map(lambda name: run_transform(store, run_ts, name), ("by_hand", "by_schedule")))
    if failed := [m for m in messages if m.startswith("Failed:")]:
        raise RuntimeError(failed[0])
    return store.posts()


def run_step_history(spark: SparkSession, folder: str, minutes: int = SCHEDULE_MINUTES) -> DataFrame:
    """Rows that each step of each run of the five-minute schedule handles, had all
    raw history gone through it from empty tables."""
    raw = _scheduled(raw_docs(spark, folder), minutes)
    checkpoint_root(spark)
    times = raw.select(F.col("id").alias("raw_id"), "run_ts")
    staged = staging_rows(raw).select("raw_id", "pos", "reason", "post_id", "user_id").join(times, "raw_id").checkpoint(eager=True)
    accepted = staged.where(F.col("reason").isNull())
    handled = staged.groupBy("run_ts").agg(F.count("pos").alias("records"), F.count("reason").alias("rejected"))
    users = accepted.groupBy("user_id").agg(F.min("run_ts").alias("run_ts")).groupBy("run_ts").agg(F.count(F.lit(1)).alias("users_added"))
    # A key is inserted by its first run and updated by each later one that holds it.
    keys = accepted.groupBy("post_id", "user_id").agg(F.min("run_ts").alias("run_ts")).groupBy("run_ts").agg(F.count(F.lit(1)).alias("posts_inserted"))
    held = accepted.select("run_ts", "post_id", "user_id").distinct().groupBy("run_ts").agg(F.count(F.lit(1)).alias("held"))
    out = raw.groupBy("run_ts").agg(F.count(F.lit(1)).alias("documents"))
    for part in (handled, users, keys, held):
        out = out.join(part, "run_ts", "left")
    out = out.na.fill(0)
    return out.select("run_ts", "documents", "records", "rejected", "users_added", "posts_inserted", (F.col("held") - F.col("posts_inserted")).alias("posts_updated"))


def process_batch_reference_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """One run's outcome under strict rules."""
    return tr.strict_outcome(raw_docs(spark, folder), post_fact(spark, folder))


def insert_new_users_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Users the strict insert step adds (all-column dedup, ``NOT IN``)."""
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, folder)))
    return tr.strict_new_users(staged, user_dim(spark, folder))


def upsert_posts_reference(spark: SparkSession, folder: str,
                           run_ts: dt.datetime = RUN_TIME) -> DataFrame:
    """The post table after the strict whole-row-dedup merge."""
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, folder)))
    return tr.strict_upsert(staged, post_fact(spark, folder), ntz_literal(run_ts))


def _scheduled(raw: DataFrame, minutes: int) -> DataFrame:
    """Raw documents with ``run_ts``, the start of the run that takes them: the
    first one after they were loaded."""
    step = minutes * 60 * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)),
                              F.col("insert_ts"))
    run_micros = F.call_function("div", micros + F.lit(step - 1), F.lit(step)) * F.lit(step)
    return raw.withColumn("run_ts", F.timestamp_add(
        "MICROSECOND", run_micros, ntz_literal(dt.datetime(1970, 1, 1))))


def replay_runs_by_schedule(spark: SparkSession, folder: str,
                            minutes: int = SCHEDULE_MINUTES) -> DataFrame:
    """Replay all raw history through the five-minute schedule into empty
    tables; each post gets its last-seen run time and serials follow the
    run that first saw each key."""
    runs = _scheduled(raw_docs(spark, folder), minutes)
    acc = accepted_records(flatten_records(runs, keep=["run_ts"]))
    order = F.struct("run_ts", "raw_id", "pos")
    keys = acc.groupBy("post_id", "user_id").agg(
        F.max_by("post_title", order).alias("post_title"),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("process_ts"))
    numbered = global_row_number(keys, [F.col("first_run"), F.col("post_id"), F.col("user_id")],
                                 "sl_no")
    return numbered.select("sl_no", "post_id", "post_title", "user_id", "process_ts")
