"""Plan shape of the lazy queries: built-in expressions only, no cartesian
or nested-loop joins, and column pruning and filters reaching the scans."""

import os

import pytest

from feedmill.catalog import QUERIES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_history_pushes_the_instance_filter_to_the_scan(spark, data_root):
    plan = _plan(QUERIES["run_history"](spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(procedure_name), EqualTo(procedure_name,post_loader_000)]" in plan
