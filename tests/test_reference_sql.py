"""Each query with a reference statement returns what the statement returns,
on the regular tables and on the copy with nulls and repeated keys."""

import os

import pytest

from feedmill.catalog import QUERIES
from feedmill.plans.sql import available, reference_sql
from tests.compare import assert_same

CASES = [name for name in available() if name in QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same(QUERIES[name](spark, path), path, reference_sql(name))
