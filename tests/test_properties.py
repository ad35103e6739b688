"""Properties of the clean transform over random small feeds (made up for
the tests): serials stay unique and survive updates, known users never
change, and results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.functions.times import ntz_literal
from feedmill.operators import transform as tr
from feedmill.schemas import POST_FACT, RAW_DOCS, USER_DIM
from tests.tables import T0, doc, post

RUN = dt.datetime(2024, 6, 1)

ids = st.one_of(st.integers(1, 6), st.sampled_from(["3", "x", None, 2.5]))
titles = st.one_of(st.none(), st.sampled_from(["a", "b", " c", ""]))
elements = st.builds(lambda p, t, u, c: post(p, t, u, f"name{u}", c),
                     ids, titles, ids, st.sampled_from(["T1", "T2", None]))
feeds = st.lists(st.lists(elements, max_size=5), min_size=1, max_size=4)


def _frames(spark, docs):
    raw = spark.createDataFrame(
        [(i + 1, doc(*d), f"f/data_{i}.json", "N", T0) for i, d in enumerate(docs)], RAW_DOCS)
    users = spark.createDataFrame([(1, "name1", "Home"), (2, "name2", None)], USER_DIM)
    posts = spark.createDataFrame([(1, 1, "old", 1, T0), (2, 2, "old", 2, T0), (3, None, "n", 1, T0)],
                                  POST_FACT)
    return raw, users, posts


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_clean_run_invariants(spark, docs):
    raw, users, posts = _frames(spark, docs)
    batch = tr.clean_batch(raw, users, posts, ntz_literal(RUN))
    after = batch.posts_after(posts).collect()
    serials = [r.sl_no for r in after]
    assert len(serials) == len(set(serials))
    before = {r.sl_no: r for r in posts.collect()}
    for r in after:
        if r.sl_no in before:
            assert (r.post_id, r.user_id) == (before[r.sl_no].post_id, before[r.sl_no].user_id)
    new = sorted(s for s in serials if s not in before)
    assert new == list(range(4, 4 + len(new)))
    users_after = batch.users_after(users).collect()
    assert set(map(tuple, users.collect())) <= set(map(tuple, users_after))
    assert len({r.user_id for r in users_after}) == len(users_after)
    # The same run over differently partitioned input gives the same tables.
    spread = tr.clean_batch(raw.repartition(3), users.repartition(2), posts.repartition(4),
                            ntz_literal(RUN))
    assert sorted(map(tuple, spread.posts_after(posts).collect()), key=repr) == sorted(
        map(tuple, after), key=repr)
    assert sorted(map(tuple, spread.users_after(users).collect()), key=repr) == sorted(
        map(tuple, users_after), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_applying_the_same_batch_twice_changes_only_times(spark, docs):
    raw, users, posts = _frames(spark, docs)
    once = tr.clean_batch(raw, users, posts, ntz_literal(RUN))
    posts1 = once.posts_after(posts)
    users1 = once.users_after(users)
    twice = tr.clean_batch(raw, users1, posts1, ntz_literal(RUN))
    assert twice.new_users.count() == 0
    assert twice.post_changes.where(F.col("op") == "insert").count() == 0
    assert sorted(map(tuple, twice.posts_after(posts1).collect()), key=repr) == sorted(
        map(tuple, posts1.collect()), key=repr)
