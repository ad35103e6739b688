"""Record-level views over the raw documents and data-quality checks of the
stored tables.

"First" and "last" record of a key mean smallest and greatest
``(raw_id, pos)``: load order, then position in the document.  They are
``min_by``/``max_by`` aggregates, which combine map-side, so a key delivered
millions of times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.ordered import (ROWS_PER_RANGE, global_row_number,
                                        with_group_sequence, with_neighbors)
from feedmill.operators.records import (RECORD_COLUMNS, accepted_records,
                                        flatten_records, issue_flags,
                                        parsed_documents)
from feedmill.schemas import DONE
from feedmill.sources.tables import post_fact, raw_docs, user_dim

KEY = ["post_id", "user_id"]


def _order() -> Column:
    return F.struct(F.col("raw_id"), F.col("pos"))


def _accepted(spark: SparkSession, folder: str, status: str | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
    raw = raw_docs(spark, folder)
    if status is not None:
        raw = raw.where(F.col("sync_ind") == status)
    return accepted_records(flatten_records(raw, keep=list(keep)))


def flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One typed record per top-level array element of every raw document."""
    return flatten_records(raw_docs(spark, folder)).select(*RECORD_COLUMNS)


def record_issue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many feed elements show each kind of dirt, in one pass over the
    documents: elements and non-array documents are counted by the same
    aggregation."""
    docs = parsed_documents(raw_docs(spark, folder))
    exploded = docs.select("elements", F.posexplode_outer("elements").alias("pos", "element"))
    real = F.col("pos").isNotNull()
    records = exploded.select("*", *[
        F.when(real, c).alias(n) for n, c in _element_fields().items()])
    flags = issue_flags(records)
    counts = records.agg(
        F.count_if(F.col("elements").isNull()).alias("not_array"),
        *[F.count_if(real & flag).alias(name) for name, flag in flags.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("elements"))
        for n in counts.columns])).alias("row")).select("row.*")
    return stacked.where(F.col("elements") > 0)


def _element_fields() -> dict[str, Column]:
    from feedmill.operators.records import record_fields
    fields = record_fields(F.col("element"))
    return {"is_object": fields["is_object"], "post_title": fields["post_title"],
            "post_id_uncastable": fields["_post_bad"], "user_id_uncastable": fields["_user_bad"]}


def rebuild_posts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Post content rebuilt from every raw document with clean rules."""
    acc = _accepted(spark, folder)
    return acc.groupBy(*KEY).agg(
        F.max_by("post_title", _order()).alias("post_title"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("raw_id").alias("first_raw_id"),
        F.max("raw_id").alias("last_raw_id"))


def rebuild_users_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension rebuilt from every raw document, first seen wins."""
    acc = _accepted(spark, folder)
    first = acc.groupBy("user_id").agg(
        F.min_by(F.struct("user_name", "user_city", "raw_id"), _order()).alias("f"))
    return first.select("user_id", "f.user_name", "f.user_city",
                        F.col("f.raw_id").alias("first_raw_id"))


def title_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered with two or more distinct titles, first and last."""
    acc = _accepted(spark, folder)
    # Distinct titles per key are few, so a set per key is cheaper than a
    # distinct-count rewrite of the whole aggregation.
    keys = acc.groupBy(*KEY).agg(
        F.size(F.collect_set("post_title")).cast("bigint").alias("versions"),
        F.min_by("post_title", _order()).alias("first_title"),
        F.max_by("post_title", _order()).alias("last_title"))
    return keys.where(F.col("versions") >= 2)


def new_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many user ids first appeared in the feed on each load day."""
    acc = _accepted(spark, folder, keep=("insert_ts",))
    first = acc.groupBy("user_id").agg(
        F.min_by(F.to_date("insert_ts"), _order()).alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))


def _last_delivered(spark: SparkSession, folder: str) -> DataFrame:
    acc = _accepted(spark, folder, status=DONE)
    return acc.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("raw_id").alias("last_raw_id"),
        F.max_by("post_title", _order()).alias("last_title"))


def posts_missing_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered in completed documents that the post table lacks."""
    keys = post_fact(spark, folder).select(*KEY).where(
        F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
    return (_last_delivered(spark, folder).join(keys, KEY, "left_anti")
            .select(*KEY, "records", "last_raw_id"))


def stale_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows whose title is not the last one delivered for their key."""
    last = _last_delivered(spark, folder).select(*KEY, "last_title")
    posts = post_fact(spark, folder)
    joined = posts.join(last, KEY)
    return joined.where(~F.col("post_title").eqNullSafe(F.col("last_title"))).select(
        "sl_no", *KEY, F.col("post_title").alias("table_title"), "last_title")


def user_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users whose deliveries carry names or cities the insert-only
    dimension never took."""
    acc = _accepted(spark, folder)
    pairs = acc.groupBy("user_id", "user_name", "user_city").agg(
        F.max(_order()).alias("last_at"))
    stored = user_dim(spark, folder).where(F.col("user_id").isNotNull())
    s = (stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns]).distinct()
         .withColumn("_stored", F.lit(True)))
    cond = [pairs[c].eqNullSafe(s[f"s_{c}"]) for c in ("user_id", "user_name", "user_city")]
    # One pass over the pairs: each is marked stored or not, then counted.
    marked = pairs.join(s, cond, "left")
    per_user = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seen_pairs"),
        F.count_if(F.col("_stored").isNull()).alias("unstored_pairs"),
        F.max_by(F.struct("user_name", "user_city"), F.col("last_at")).alias("last"))
    stored_rows = stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    return (stored_rows.join(per_user.where(F.col("unstored_pairs") > 0), "user_id")
            .select("user_id", "stored_rows", "seen_pairs", "unstored_pairs",
                    F.col("last.user_name").alias("last_name"),
                    F.col("last.user_city").alias("last_city")))


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name and city that users were delivered with, and from when to when.

    A version is an unbroken series of a user's records with one name and city,
    in load order.  Records are numbered once over all users, so even one user's
    long history is compared in ranges by many tasks."""
    records = _accepted(spark, folder, keep=("insert_ts",)).select("user_id", "user_name", "user_city", "insert_ts", "raw_id", "pos")
    numbered = global_row_number(records, [F.col("insert_ts"), F.col("raw_id"), F.col("pos")], "at")
    user, width = ["user_id"], ROWS_PER_RANGE
    counted = with_group_sequence(numbered, user, "at", "nth", width)
    linked = with_neighbors(counted, user, "at", ["user_name", "user_city"], width, next_prefix=None)
    same = F.col("user_name").eqNullSafe(F.col("prev_user_name")) & F.col("user_city").eqNullSafe(F.col("prev_user_city"))
    starts = linked.where(F.col("prev_at").isNull() | ~same).select("user_id", "user_name", "user_city", "insert_ts", "at", "nth")
    versions = with_neighbors(with_group_sequence(starts, user, "at", "version", width), user, "at", ["nth", "insert_ts"], width,
                              prev_prefix=None)
    totals = numbered.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return versions.join(totals, "user_id").select(
        "user_id", "version", "user_name", "user_city", F.col("insert_ts").alias("valid_from"), F.col("next_insert_ts").alias("valid_to"),
        (F.coalesce("next_nth", F.col("total") + 1) - F.col("nth")).alias("records"))


def city_key(city: Column) -> Column:
    """A city name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+$", ""))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored city names that differ only in case or surrounding spaces."""
    users = user_dim(spark, folder).where(F.col("user_city").isNotNull())
    keyed = users.withColumn("city_key", city_key(F.col("user_city")))
    out = keyed.groupBy("city_key").agg(
        F.sort_array(F.collect_set("user_city")).alias("spellings"),
        F.count_distinct("user_id").alias("users"))
    return out.where(F.size("spellings") >= 2)


def duplicate_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """User ids stored more than once in the insert-only dimension."""
    users = user_dim(spark, folder).where(F.col("user_id").isNotNull())
    out = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_set("user_name")).alias("names"),
        F.sort_array(F.collect_set("user_city")).alias("cities"))
    return out.where(F.col("row_count") >= 2)


def duplicate_post_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Post keys stored more than once or with a null id."""
    posts = post_fact(spark, folder)
    null_key = F.col("post_id").isNull() | F.col("user_id").isNull()
    counts = posts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"))
    flagged = counts.where((F.col("row_count") >= 2) | null_key)
    # Only flagged keys gather their serials; the rest never leave the count.
    serials = (posts.join(flagged.select(*KEY), [posts[c].eqNullSafe(flagged[c]) for c in KEY],
                          "left_semi")
               .groupBy(*KEY).agg(F.sort_array(F.collect_list("sl_no")).alias("sl_nos")))
    out = flagged.join(serials, [flagged[c].eqNullSafe(serials[c]) for c in KEY])
    return out.select(flagged["post_id"], flagged["user_id"], "row_count", "sl_nos",
                      F.when(flagged["post_id"].isNull() | flagged["user_id"].isNull(),
                             F.lit("null_key")).otherwise(F.lit("repeated")).alias("kind"))


def orphan_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that no user row matches, so the dashboard never shows them."""
    ids = user_dim(spark, folder).select("user_id").where(F.col("user_id").isNotNull())
    posts = post_fact(spark, folder).select("sl_no", "post_id", "user_id")
    # Null authors never match; they skip the join instead of crowding one partition.
    unmatched = posts.where(F.col("user_id").isNotNull()).join(ids, "user_id", "left_anti")
    return posts.where(F.col("user_id").isNull()).unionByName(
        unmatched.select("sl_no", "post_id", "user_id"))
