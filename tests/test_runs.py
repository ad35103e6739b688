"""Run-log views over a small made-up log with interleaved instances, idle
runs, null errors and a streak still open, against their statements."""

import datetime as dt

import pytest

from feedmill.catalog import QUERIES
from feedmill.plans.sql import reference_sql
from tests.compare import assert_same
from tests.tables import write_folder

T = dt.datetime(2024, 5, 31, 23, 0)


def _log():
    # Made-up run log: instance a fails twice, recovers, then fails for good;
    # instance b has an idle run and one failure with no message.
    events = [("a", "STARTED"), ("b", "STARTED"), ("a", "FAILED", "SQLSTATE: 1 | Error: x"),
              ("b", "SUCCESS"), ("a", "STARTED"), ("a", "FAILED", "SQLSTATE: 1 | Error: y"),
              ("b", "STARTED"), ("a", "STARTED"), ("a", "SUCCESS"), ("b", "STARTED"),
              ("b", "FAILED", None), ("a", "STARTED"), ("a", "FAILED", "SQLSTATE: 2 | Error: z"),
              ("a", "STARTED"), ("a", "FAILED", "SQLSTATE: 2 | Error: z")]
    rows = []
    for i, event in enumerate(events):
        name, status = f"post_loader_{event[0]}", event[1]
        closing = status != "STARTED"
        rows.append((i + 1, name, T + dt.timedelta(minutes=3 * i), 2 if closing else None, status,
                     event[2] if len(event) > 2 else None,
                     [10, 11, 10] if status == "SUCCESS" else None,
                     1.0 if closing else None))
    return rows


@pytest.mark.parametrize("name", ["failure_streaks", "run_summary_daily", "failure_alerts",
                                  "run_messages"])
def test_run_views_on_interleaved_instances(spark, scratch_dir, name):
    folder = write_folder(spark, f"{scratch_dir}/base", run_log=_log())
    assert_same(QUERIES[name](spark, folder), folder, reference_sql(name))
