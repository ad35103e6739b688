"""The transform: pending raw documents into users, posts, rejects and log rows.

Two sets of rules are offered.

* **clean** (the pipeline's default): records that are not objects, have an
  uncastable id or a null id are rejected with a reason; a new user takes the
  name and city of its first record by ``(raw_id, pos)``; a post key takes
  the title of its last record; known users never change.
* **strict** (``strict_*``): set-based SQL procedure semantics — staging
  keeps every castable record, users are deduplicated on all three columns
  and filtered with a null-aware ``NOT IN``, and the merge source is
  deduplicated on whole rows.  As a procedure, such a run fails on an uncastable
  id or on a stored post with two titles (``strict_outcome``); the merge alone
  lets the last title stay.

Every function is a DataFrame plan; nothing is collected except scalar
counts and maxima.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.ordered import global_row_number
from feedmill.functions.times import whole_seconds_between
from feedmill.operators.records import flatten_records, refused, staging_rows
from feedmill.schemas import CLAIMED, DONE, FAILED, NEW, PENDING, STARTED, SUCCESS

KEY = ["post_id", "user_id"]
POST_COLUMNS = ["sl_no", "post_id", "post_title", "user_id", "process_ts"]
USER_COLUMNS = ["user_id", "user_name", "user_city"]


def _order() -> Column:
    return F.struct(F.col("raw_id"), F.col("pos"))


def pending_documents(raw: DataFrame) -> DataFrame:
    """Documents a run processes: loaded (``N``) or claimed by an unfinished
    run (``P``)."""
    return raw.where(F.col("sync_ind").isin(*PENDING))


def mark_done(raw: DataFrame) -> DataFrame:
    """The raw table after a successful run: every pending document ``Y``."""
    return raw.withColumn("sync_ind", F.when(F.col("sync_ind").isin(*PENDING), F.lit(DONE))
                          .otherwise(F.col("sync_ind")))


def mark_claimed(raw: DataFrame) -> DataFrame:
    """The raw table after a claim (or a failed run): ``N`` becomes ``P``."""
    return raw.withColumn("sync_ind", F.when(F.col("sync_ind") == NEW, F.lit(CLAIMED))
                          .otherwise(F.col("sync_ind")))


# ---------------------------------------------------------------- clean rules

def first_seen_users(accepted: DataFrame) -> DataFrame:
    """One row per user id: name and city of its first record."""
    first = accepted.groupBy("user_id").agg(
        F.min_by(F.struct("user_name", "user_city"), _order()).alias("u"))
    return first.select("user_id", "u.user_name", "u.user_city")


def _known_keys(batch: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``batch`` that ``table`` holds.  The large table is reduced by a
    semi join against the batch's keys (a small side adaptive execution can
    broadcast), so it is never shuffled whole for a batch-sized question."""
    return table.select(*keys).join(batch.select(*keys), keys, "left_semi").distinct()


def new_users(accepted: DataFrame, users: DataFrame) -> DataFrame:
    """Users of the batch whose id the dimension does not hold yet."""
    first = first_seen_users(accepted)
    known = _known_keys(first, users.where(F.col("user_id").isNotNull()), ["user_id"])
    return first.join(known, "user_id", "left_anti").select(*USER_COLUMNS)


def key_titles(accepted: DataFrame) -> DataFrame:
    """One row per post key: the last record's title and the record count."""
    return accepted.groupBy(*KEY).agg(
        F.max_by("post_title", _order()).alias("post_title"),
        F.count(F.lit(1)).alias("records"))


def _keyed(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())


def classify_keys(keys: DataFrame, posts: DataFrame) -> DataFrame:
    """Each batch key with ``matched_rows`` (post rows it updates) and
    ``action`` (``update`` or ``insert``)."""
    # Only post rows of the batch's keys are counted, not the whole table.
    matches = (_keyed(posts).join(keys.select(*KEY), KEY, "left_semi")
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("matched_rows")))
    out = keys.join(matches, KEY, "left").withColumn(
        "matched_rows", F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint"))
    return out.withColumn("action", F.when(F.col("matched_rows") > 0, F.lit("update"))
                          .otherwise(F.lit("insert")))


def serials_for(new_keys: DataFrame, posts: DataFrame, order: list[Column],
                last_serial: int | None = None) -> DataFrame:
    """``new_keys`` with ``sl_no`` continuing the post table's sequence:
    exactly ``max + 1 .. max + n``, in ``order``, the same on every rerun.
    ``last_serial`` gives the maximum when the caller keeps it."""
    last = (F.lit(last_serial) if last_serial is not None
            else posts.select(F.coalesce(F.max("sl_no"), F.lit(0))).scalar())
    return global_row_number(new_keys, order, "sl_no", start=last)


def post_changes(keys: DataFrame, posts: DataFrame, run_ts: Column,
                 last_serial: int | None = None) -> DataFrame:
    """Rows a clean upsert writes, with ``op``: every post row whose key the
    batch delivers gets the key's title and ``run_ts`` (serial kept); every
    key without a row gets a new row and serial."""
    p = _keyed(posts).select("sl_no", *KEY)
    updated = p.join(keys.select(*KEY, "post_title"), KEY).select(
        "sl_no", "post_id", "post_title", "user_id",
        run_ts.cast("timestamp_ntz").alias("process_ts"), F.lit("update").alias("op"))
    fresh = keys.join(_known_keys(keys, p, KEY), KEY, "left_anti")
    inserted = serials_for(fresh.select(*KEY, "post_title"), posts,
                           [F.col("post_id"), F.col("user_id")], last_serial).select(
        "sl_no", "post_id", "post_title", "user_id",
        run_ts.cast("timestamp_ntz").alias("process_ts"), F.lit("insert").alias("op"))
    return updated.unionByName(inserted)


def apply_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """The post table with ``changes`` applied (rows replaced by serial)."""
    untouched = posts.join(changes.select("sl_no"), "sl_no", "left_anti")
    return untouched.select(*POST_COLUMNS).unionByName(changes.select(*POST_COLUMNS))


@dataclass
class CleanBatch:
    """Everything one clean run over ``pending`` produces, as lazy plans."""

    pending: DataFrame
    records: DataFrame
    accepted: DataFrame
    rejects: DataFrame
    keys: DataFrame
    new_users: DataFrame
    post_changes: DataFrame

    def posts_after(self, posts: DataFrame) -> DataFrame:
        return apply_changes(posts, self.post_changes)

    def users_after(self, users: DataFrame) -> DataFrame:
        return users.select(*USER_COLUMNS).unionByName(self.new_users)

    @classmethod
    def from_staging(cls, pending: DataFrame, staging: DataFrame, users: DataFrame,
                     posts: DataFrame, run_ts: Column,
                     last_serial: int | None = None) -> "CleanBatch":
        """Plan the run's writes from its staging table."""
        records = staging.where(F.col("pos").isNotNull())
        accepted = staging.where(F.col("reason").isNull())
        keys = key_titles(accepted)
        return cls(pending=pending, records=records, accepted=accepted,
                   rejects=refused(staging), keys=keys,
                   new_users=new_users(accepted, users),
                   post_changes=post_changes(keys, posts, run_ts, last_serial))


def clean_batch(raw: DataFrame, users: DataFrame, posts: DataFrame, run_ts: Column,
                staging: DataFrame | None = None) -> CleanBatch:
    """Plan one clean run over the pending documents of ``raw``.

    ``staging`` is the run's staging table (``staging_rows`` of the pending
    documents); a job passes it back from storage so documents are parsed
    once per run.
    """
    pending = pending_documents(raw)
    if staging is None:
        staging = staging_rows(pending)
    return CleanBatch.from_staging(pending, staging, users, posts, run_ts)


def start_row(spark, last_log_id: int, procedure: str, started: Column) -> DataFrame:
    """The ``STARTED`` row of a run."""
    return spark.range(1).select(
        F.lit(last_log_id + 1).cast("bigint").alias("log_id"),
        F.lit(procedure).alias("procedure_name"),
        started.cast("timestamp_ntz").alias("run_timestamp"),
        F.lit(None).cast("bigint").alias("rows_processed"), F.lit(STARTED).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("array<bigint>").alias("affected_post_ids"),
        F.lit(None).cast("double").alias("duration_seconds"))


def close_row(spark, last_log_id: int, procedure: str, started: Column, closed: Column,
              documents: Column, status: str = SUCCESS, accepted: DataFrame | None = None,
              error: str | None = None) -> DataFrame:
    """The closing row of a run: the pending documents it counted and, on
    success, every accepted record's post id in ascending order (repeats
    kept)."""
    if status == SUCCESS and accepted is not None:
        ids = accepted.agg(F.sort_array(F.collect_list("post_id")).alias("ids"))
    else:
        ids = spark.range(1).select(F.lit(None).cast("array<bigint>").alias("ids"))
    return ids.select(
        F.lit(last_log_id + 2).cast("bigint").alias("log_id"),
        F.lit(procedure).alias("procedure_name"),
        closed.cast("timestamp_ntz").alias("run_timestamp"),
        documents.cast("bigint").alias("rows_processed"), F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error_message"),
        F.col("ids").alias("affected_post_ids"),
        whole_seconds_between(started, closed).cast("double").alias("duration_seconds"))


def run_log_rows(batch: CleanBatch, log: DataFrame, procedure: str, started: Column,
                 closed: Column) -> DataFrame:
    """Rows a clean run appends to the log, planned without running it:
    ``STARTED``, and ``SUCCESS`` when any document is pending."""
    spark = batch.pending.sparkSession
    last = log.select(F.coalesce(F.max("log_id"), F.lit(0)).cast("bigint")).scalar()
    documents = batch.pending.select(F.count(F.lit(1))).scalar()
    first = start_row(spark, 0, procedure, started).withColumn("log_id", last + 1)
    closing = close_row(spark, 0, procedure, started, closed, documents, SUCCESS,
                        batch.accepted).withColumn("log_id", last + 2)
    return first.unionByName(closing.where(documents > 0))


def step_counts(batch: CleanBatch) -> DataFrame:
    """Rows each step of the run affects, as the run's audit."""
    p = batch.pending
    counts = [
        ("claim", p.where(F.col("sync_ind") == NEW)),
        ("stage", batch.records),
        ("insert_users", batch.new_users),
        ("merge_posts", batch.post_changes),
        ("complete", p),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(step).alias("step"), "row_count") for step, df in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------- strict rules

def strict_staging(pending: DataFrame) -> DataFrame:
    """Staging rows under strict rules: every castable record, a JSON
    null element giving an all-null row."""
    return flatten_records(pending).where(F.col("castable"))


def strict_new_users(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ``(id, name, city)`` triples whose id is ``NOT IN`` the
    dimension under three-valued logic: everything against an empty
    dimension, nothing if it holds a null id, else unknown non-null ids."""
    size = users.select(F.count(F.lit(1))).scalar()
    nulls = users.select(F.count_if(F.col("user_id").isNull())).scalar()
    triples = staged.select(*USER_COLUMNS).distinct()
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    unknown = triples.join(known, "user_id", "left_anti")
    return unknown.where((size == 0) | ((nulls == 0) & F.col("user_id").isNotNull()))


def strict_merge_source(staged: DataFrame) -> DataFrame:
    """Distinct whole rows, each with the place of its ``first`` record."""
    return staged.groupBy("post_id", "post_title", "user_id", "user_name", "user_city").agg(
        F.min(_order()).alias("first"))


def strict_conflicts(source: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored keys matched by source rows with different titles."""
    stored = _keyed(posts).select(*KEY)
    titles = source.join(stored, KEY, "left_semi").groupBy(*KEY).agg(
        (F.count_distinct("post_title")
         + F.max(F.col("post_title").isNull().cast("int"))).alias("titles"))
    return titles.where(F.col("titles") > 1)


def strict_upsert(staged: DataFrame, posts: DataFrame, run_ts: Column) -> DataFrame:
    """The post table after the strict merge: matched rows take ``run_ts`` and
    the source title, the last one by first record if several match; each
    unmatched source row inserts a row, null keys included."""
    source = strict_merge_source(staged)
    titles = (source.join(_keyed(posts).select(*KEY), KEY, "left_semi")
              .groupBy(*KEY).agg(F.max_by("post_title", "first").alias("new_title"))
              .withColumn("_matched", F.lit(True)))
    matched = posts.join(titles, KEY, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    kept = matched.select(
        "sl_no", "post_id",
        F.when(hit, F.col("new_title")).otherwise(F.col("post_title")).alias("post_title"),
        "user_id",
        F.when(hit, run_ts.cast("timestamp_ntz")).otherwise(F.col("process_ts")).alias("process_ts"))
    fresh = source.join(_known_keys(source, _keyed(posts), KEY), KEY, "left_anti")
    order = [F.col(c).asc_nulls_first() for c in
             ("post_id", "user_id", "post_title", "user_name", "user_city")]
    inserted = serials_for(fresh, posts, order).select(
        "sl_no", "post_id", "post_title", "user_id", run_ts.cast("timestamp_ntz").alias("process_ts"))
    return kept.select(*POST_COLUMNS).unionByName(inserted.select(*POST_COLUMNS))


def strict_outcome(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Status, documents, documents left claimed and the returned message of
    one run under strict rules."""
    pending = pending_documents(raw)
    records = flatten_records(pending)
    documents = pending.select(F.count(F.lit(1))).scalar()
    bad = records.where(~F.col("castable"))
    n_bad = bad.select(F.count(F.lit(1))).scalar()
    source = strict_merge_source(records.where(F.col("castable")))
    n_conflicts = strict_conflicts(source, posts).select(F.count(F.lit(1))).scalar()
    status = (F.when(documents == 0, F.lit("NONE"))
              .when((n_bad > 0) | (n_conflicts > 0), F.lit(FAILED))
              .otherwise(F.lit(SUCCESS)))
    message = (F.when(documents == 0, F.lit(""))
               .when(n_bad > 0, F.lit("Failed: a pending record has an id that is no number"))
               .when(n_conflicts > 0, F.lit(
                   "Failed: a stored post is matched by records with different titles"))
               .otherwise(F.concat(F.lit("Processed "), documents.cast("string"), F.lit(" rows"))))
    one = raw.sparkSession.range(1)
    return one.select(
        status.alias("status"), documents.cast("bigint").alias("rows_processed"),
        F.when(status == FAILED, documents).otherwise(F.lit(0)).cast("bigint").alias("claimed_after"),
        message.alias("message"))
