"""The quarantine of one clean run equals a DuckDB reading of the pending
documents; payloads are compared as JSON values, their formatting is free."""

import json
import os

import pytest

from feedmill.plans.sql import RECORDS
from feedmill.plans.transform import process_pending_rejects
from tests.compare import duckdb_rows

REJECTS_SQL = f"""WITH {RECORDS}
SELECT raw_id, pos, filename,
       CASE WHEN NOT is_object THEN 'not_object' WHEN post_bad THEN 'bad_post_id'
            WHEN post_id IS NULL THEN 'null_post_id' WHEN user_bad THEN 'bad_user_id'
            ELSE 'null_user_id' END AS reason,
       CAST(e AS VARCHAR) AS payload
FROM records
WHERE sync_ind IN ('N', 'P')
  AND NOT (is_object AND castable AND post_id IS NOT NULL AND user_id IS NOT NULL)
UNION ALL
SELECT id, NULL, filename, 'not_array', json_file FROM raw_docs
WHERE sync_ind IN ('N', 'P') AND coalesce(json_type(CAST(json_file AS JSON)), '') <> 'ARRAY'"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_rejects_match(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = sorted((r.raw_id, r.pos, r.filename, r.reason, json.loads(r.payload))
                 for r in process_pending_rejects(spark, path).collect())
    _, rows = duckdb_rows(path, REJECTS_SQL)
    want = sorted((a, b, c, d, json.loads(e)) for a, b, c, d, e in rows)
    assert got == want
