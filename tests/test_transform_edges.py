"""Edge cases of the transform under clean and strict rules, on small
made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmill.functions.times import ntz_literal
from feedmill.operators import transform as tr
from feedmill.plans import transform
from feedmill.sources.tables import post_fact, raw_docs, user_dim
from tests.tables import T0, doc, post, raw_rows, write_folder

RUN = dt.datetime(2024, 6, 1)

# The sample shape: ten posts by six users, users 1, 2, 3 and 5 posting twice.
SAMPLE = doc(*[post(i + 1, f"Task {i + 1}", u, f"Person {u}", f"Town {u}")
               for i, u in enumerate([1, 2, 3, 4, 5, 6, 1, 2, 3, 5])])


def test_known_user_keeps_first_city(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/base",
                          user_dim=[(1, "Person 1", "Town 1")],
                          raw_docs=raw_rows(doc(post(5, "x", 1, "Person 1", "Elsewhere"))))
    users = transform.process_pending_users(spark, folder).collect()
    assert [tuple(u) for u in users] == [(1, "Person 1", "Town 1")]
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, folder)))
    assert tr.strict_new_users(staged, user_dim(spark, folder)).count() == 0


def test_new_user_with_two_cities_in_one_batch(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/base", raw_docs=raw_rows(
        doc(post(1, "a", 9, "Nine", "First"), post(2, "b", 9, "Nine", "Second"))))
    clean = [tuple(u) for u in transform.process_pending_users(spark, folder).collect()]
    assert clean == [(9, "Nine", "First")]
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, folder)))
    strict = sorted(tuple(u) for u in tr.strict_new_users(staged, user_dim(spark, folder)).collect())
    assert strict == [(9, "Nine", "First"), (9, "Nine", "Second")]


def test_null_user_id_blocks_strict_inserts_forever(spark, scratch_dir):
    first = write_folder(spark, f"{scratch_dir}/one", raw_docs=raw_rows(
        doc(post(1, "a", None, "Nobody", "Nowhere"))))
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, first)))
    added = [tuple(r) for r in tr.strict_new_users(staged, user_dim(spark, first)).collect()]
    assert added == [(None, "Nobody", "Nowhere")]
    second = write_folder(spark, f"{scratch_dir}/two", user_dim=added, raw_docs=raw_rows(
        doc(post(2, "b", 7, "Seven", "Town 7"))))
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, second)))
    assert tr.strict_new_users(staged, user_dim(spark, second)).count() == 0
    # Clean rules reject the null id and add the later user.
    rejects = transform.process_pending_rejects(spark, first).collect()
    assert [r.reason for r in rejects] == ["null_user_id"]
    users = [tuple(u) for u in transform.process_pending_users(spark, second).collect()]
    assert (7, "Seven", "Town 7") in users


def test_post_keys_and_titles(spark, scratch_dir):
    posts = [(1, 10, "old", 1, T0), (2, 11, "keep", 1, T0)]
    folder = write_folder(spark, f"{scratch_dir}/base", post_fact=posts,
                          user_dim=[(1, "P1", "T1"), (2, "P2", "T2")], raw_docs=raw_rows(
        doc(post(10, None, 1, "P1", "T1"),          # known key, null title
            post(10, "under two", 2, "P2", "T2"),   # same post id, other user
            post(12, "v1", 1, "P1", "T1"),          # new key, two titles
            post(12, "v2", 1, "P1", "T1"),
            post("13", "text id", 1, "P1", "T1"))))  # numeric string id
    after = {(r.post_id, r.user_id): r for r in transform.process_pending_batch(spark, folder).collect()}
    assert after[(10, 1)].post_title is None and after[(10, 1)].sl_no == 1
    assert after[(10, 1)].process_ts == RUN
    assert after[(11, 1)].process_ts == T0 and after[(11, 1)].post_title == "keep"
    assert (10, 2) in after and after[(12, 1)].post_title == "v2" and (13, 1) in after
    assert sorted(r.sl_no for r in after.values()) == [1, 2, 3, 4, 5]
    strict = tr.strict_upsert(tr.strict_staging(tr.pending_documents(raw_docs(spark, folder))),
                              post_fact(spark, folder), ntz_literal(RUN)).collect()
    assert sorted(r.post_title for r in strict if r.post_id == 12) == ["v1", "v2"]


def test_strict_merge_fails_on_two_titles_for_a_stored_key(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/base", post_fact=[(1, 10, "old", 1, T0)],
                          raw_docs=raw_rows(doc(post(10, "a", 1, "P", "T"), post(10, "b", 1, "P", "T"))))
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, folder)))
    # The procedure's run fails; the merge alone lets the last title stay.
    assert transform.process_batch_reference_outcome(spark, folder).first().status == "FAILED"
    merged = tr.strict_upsert(staged, post_fact(spark, folder), ntz_literal(RUN)).collect()
    assert [tuple(r) for r in merged] == [(1, 10, "b", 1, RUN)]
    clean = transform.process_pending_batch(spark, folder).collect()
    assert [(r.post_id, r.post_title) for r in clean] == [(10, "b")]


def test_strict_merge_applies_versions_by_their_first_records(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/base", post_fact=[(5, 10, "old", 1, T0), (7, 10, "older", 1, T0), (8, 11, "x", 1, T0)],
                          raw_docs=raw_rows(doc(post(10, "a", 1, "P", "T"), post(11, "y", 1, "P", "T")),
                                            doc(post(10, "b", 1, "P", "T"), post(11, None, 1, "P", "T"), post(10, "a", 1, "P", "T"))))
    merged = transform.upsert_posts_reference(spark, folder).collect()
    assert sorted(tuple(r) for r in merged) == [(5, 10, "b", 1, RUN), (7, 10, "b", 1, RUN), (8, 11, None, 1, RUN)]


def test_null_post_id_in_two_batches(spark, scratch_dir):
    first = write_folder(spark, f"{scratch_dir}/base", raw_docs=raw_rows(doc(post(None, "n", 1, "P", "T"))))
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, first)))
    once = tr.strict_upsert(staged, post_fact(spark, first), ntz_literal(RUN))
    second = write_folder(spark, f"{scratch_dir}/second", post_fact=[tuple(r) for r in once.collect()],
                          raw_docs=raw_rows(doc(post(None, "n", 1, "P", "T"))))
    staged = tr.strict_staging(tr.pending_documents(raw_docs(spark, second)))
    assert tr.strict_upsert(staged, post_fact(spark, second), ntz_literal(RUN)).count() == 2
    assert transform.process_pending_batch(spark, second).count() == 1
    assert [r.reason for r in transform.process_pending_rejects(spark, second).collect()] == ["null_post_id"]


def test_uncastable_id_fails_strict_and_is_rejected_in_clean(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/base", raw_docs=raw_rows(
        doc(post("abc", "bad", 1, "P", "T"), post(2, "good", 1, "P", "T")),
        doc(post(3, "also good", 1, "P", "T"))))
    outcome = transform.process_batch_reference_outcome(spark, folder).first()
    assert outcome.status == "FAILED" and outcome.claimed_after == 2
    assert outcome.message.startswith("Failed: ")
    assert [r.reason for r in transform.process_pending_rejects(spark, folder).collect()] == ["bad_post_id"]
    assert sorted(r.post_id for r in transform.process_pending_batch(spark, folder).collect()) == [2, 3]


def test_claim_and_completion_move_only_the_right_documents(spark):
    raw = spark.createDataFrame(raw_rows("[]", "[]", "[]"), "id long, json_file string, "
                                "filename string, sync_ind string, insert_ts timestamp_ntz")
    raw = raw.withColumn("sync_ind", F.element_at(F.array(F.lit("N"), F.lit("P"), F.lit("Y")),
                                                  F.col("id").cast("int")))
    claimed = {r.id: r.sync_ind for r in tr.mark_claimed(raw).collect()}
    done = {r.id: r.sync_ind for r in tr.mark_done(raw).collect()}
    assert claimed == {1: "P", 2: "P", 3: "Y"} and done == {1: "Y", 2: "Y", 3: "Y"}
