"""Approximate figures stay within their stated error of the exact answer."""

import os

import pytest

from feedmill.plans import approx
from feedmill.plans.sql import ACTIVITY
from tests.compare import duckdb_rows
from tests.tables import T0, write_folder


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact + 1e-9


def test_kpis(spark, folder):
    row = approx.approx_dashboard_kpis(spark, folder).first()
    _, [(users, posts, cities)] = duckdb_rows(folder, f"""WITH {ACTIVITY}
        SELECT count(DISTINCT user_id), count(post_id), count(DISTINCT user_city) FROM activity""")
    assert row.total_posts == posts
    assert _within(row.approx_users, users) and _within(row.approx_cities, cities)


def test_users_per_city(spark, folder):
    got = {r.user_city: r.approx_users for r in approx.approx_users_per_city(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""WITH {ACTIVITY} SELECT user_city, count(DISTINCT user_id)
        FROM activity WHERE user_city IS NOT NULL GROUP BY 1""")
    assert set(got) == {c for c, _ in rows}
    assert all(_within(got[c], n) for c, n in rows)


def test_daily_active_users(spark, folder):
    got = {r.day: r for r in approx.approx_daily_active_users(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """SELECT CAST(process_ts AS DATE), count(*), count(DISTINCT user_id)
        FROM post_fact GROUP BY 1""")
    assert set(got) == {d for d, _, _ in rows}
    for day, n, users in rows:
        assert got[day].row_count == n and _within(got[day].approx_users, users)


def test_load_delay_quantiles_are_observed_values_of_the_right_rank(spark, folder):
    got = approx.approx_load_delay_quantiles(spark, folder).collect()
    _, rows = duckdb_rows(folder, """SELECT CAST(insert_ts AS DATE) AS d,
          (epoch_us(insert_ts) - TRY_CAST(regexp_extract(filename, 'data_([0-9]+)\\.json$', 1) AS BIGINT) * 1000000) / 1e6
        FROM raw_docs WHERE regexp_extract(filename, 'data_([0-9]+)\\.json$', 1) <> ''""")
    by_day = {}
    for d, v in rows:
        by_day.setdefault(d, []).append(v)
    assert {r.load_date for r in got} == set(by_day)
    for r in got:
        delays = sorted(by_day[r.load_date])
        assert r.documents == len(delays)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert any(abs(v - d) < 1e-6 for d in delays)
            frac = sum(d <= v + 1e-9 for d in delays) / len(delays)
            lower = sum(d < v - 1e-9 for d in delays) / len(delays)
            assert lower - 0.01 <= q <= frac + 0.01


def test_heavy_posters_on_the_tables(spark, folder):
    got = {r.user_id: r.est_posts for r in approx.approx_heavy_posters(spark, folder).collect()}
    _, [(n,)] = duckdb_rows(folder, "SELECT count(*) FROM post_fact")
    _, counts = duckdb_rows(folder, "SELECT user_id, count(*) FROM post_fact WHERE user_id IS NOT NULL GROUP BY 1")
    for user, c in counts:
        if c >= 0.01 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
        if user in got:
            assert abs(got[user] - c) <= 0.001 * n


def test_heavy_posters_keep_large_ids_exact_beside_nulls(spark, tmp_path):
    big = 9007199254740993  # not a float
    posts = [(n, n, "title", user, T0) for n, user in enumerate([big] * 5 + [None] * 3 + [7])]
    path = write_folder(spark, str(tmp_path), post_fact=posts)
    got = {tuple(r) for r in approx.approx_heavy_posters(spark, path, share=0.5).collect()}
    assert got == {(big, 5)}
