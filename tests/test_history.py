"""As-of and expiry over post versions equal a brute-force reading."""

import datetime as dt
import random

from feedmill.functions.times import ntz_literal
from feedmill.plans.history import as_of, expire, post_history_as_of
from tests.tables import write_folder

T0 = dt.datetime(2024, 1, 1)


def _versions(seed=3):
    rng = random.Random(seed)
    rows = []
    for sl_no in range(1, 40):
        for _ in range(rng.randint(1, 4)):
            rows.append((sl_no, sl_no * 10, f"t{rng.randint(0, 9)}", 1,
                         T0 + dt.timedelta(days=rng.randint(0, 200), seconds=rng.randint(0, 9999))))
    return rows


def test_as_of_is_latest_version_at_or_before(spark):
    rows = _versions()
    df = spark.createDataFrame(rows, "sl_no long, post_id long, post_title string, user_id long, process_ts timestamp_ntz")
    at = T0 + dt.timedelta(days=100)
    got = {r.sl_no: tuple(r) for r in as_of(df, ntz_literal(at)).collect()}
    want = {}
    for r in rows:
        if r[4] <= at and (r[0] not in want or r[4] > want[r[0]][4]):
            want[r[0]] = r
    assert got == want


def test_expiry_keeps_recent_and_last_old_version(spark):
    rows = _versions(5)
    df = spark.createDataFrame(rows, "sl_no long, post_id long, post_title string, user_id long, process_ts timestamp_ntz")
    cutoff = T0 + dt.timedelta(days=110)
    kept = sorted(map(tuple, expire(df, ntz_literal(cutoff)).collect()))
    want = [r for r in rows if r[4] > cutoff]
    for sl_no in {r[0] for r in rows}:
        old = [r for r in rows if r[0] == sl_no and r[4] <= cutoff]
        if old:
            want.append(max(old, key=lambda r: r[4]))
    assert kept == sorted(want)
    # Any retained time reads the same before and after expiry.
    for days in (110, 150, 199):
        at = ntz_literal(T0 + dt.timedelta(days=days))
        assert sorted(map(tuple, as_of(df, at).collect())) == sorted(
            map(tuple, as_of(expire(df, ntz_literal(cutoff)), at).collect()))


def test_an_edited_post_shows_its_earlier_title_and_posts_without_a_time_stay(spark, tmp_path):
    at = T0 + dt.timedelta(days=1)
    changes = [(1, 1, "insert", 10, "first", 1, T0), (2, 1, "update", 10, "second", 1, T0),
               (3, 1, "update", 10, "later", 1, T0 + dt.timedelta(days=2)),
               (4, 2, "insert", 11, "new", 1, T0 + dt.timedelta(days=2))]
    path = write_folder(spark, str(tmp_path), post_changes=changes)
    assert [tuple(r) for r in post_history_as_of(spark, path, at).collect()] == [(1, 10, "second", 1, T0)]
    rows = spark.createDataFrame([(1, None), (1, T0)], "sl_no long, process_ts timestamp_ntz")
    assert expire(rows, ntz_literal(at)).count() == 2
