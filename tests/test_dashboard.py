"""Dashboard figures on small tables with hand-written results.

All names, cities and titles are made up for the tests.
"""

import datetime as dt

import pytest

from feedmill.plans import operations
from tests.tables import T0, write_folder

HOUR = dt.timedelta(hours=1)


@pytest.fixture
def folder(spark, tmp_path):
    users = [(1, "Ann", "Oslo"), (2, "Bo", "Rome"), (3, "Ann", None), (4, "Cy", "Rome"), (None, "Di", "Bonn")]
    posts = [(1, 10, "a", 1, T0), (2, 11, "b", 1, T0 + 10 * HOUR), (3, 12, "c", 3, T0 + 5 * HOUR),
             (4, 13, "d", 2, None), (5, 14, "e", 9, T0 - 99 * HOUR), (6, 15, "f", None, T0)]
    return write_folder(spark, str(tmp_path), user_dim=users, post_fact=posts)


def test_schedule_gaps(spark, tmp_path):
    def start(n, minute, name="load", status="STARTED"):
        return (n, name, T0 + dt.timedelta(minutes=minute), None, status, None, None, None)

    log = [start(1, 0), start(2, 1), start(3, 15), start(4, 7, status="SUCCESS"), start(5, 20),
           start(6, 29, "late"), start(7, 31, "later")]
    path = write_folder(spark, str(tmp_path), run_log=log)
    got = {tuple(r) for r in operations.run_gaps(spark, path, T0 + dt.timedelta(minutes=34)).collect()}
    assert got == {("load", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10), 2, False),
                   ("load", T0 + dt.timedelta(minutes=25), T0 + dt.timedelta(minutes=25), 1, True)}
