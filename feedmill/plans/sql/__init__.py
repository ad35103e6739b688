"""Reference SQL, one file per query, stating in plain SQL what the query
returns.  The statements run on DuckDB over the same tables (registered as
views under their table names) and the tests compare each query with its
statement."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared definition of the dashboard's analysis frame.
ACTIVITY = """activity AS (
  SELECT u.user_id, u.user_name, u.user_city, p.post_id, p.post_title, p.process_ts
  FROM user_dim u JOIN post_fact p ON u.user_id = p.user_id)"""


# Every top-level element of every raw document that is a JSON array, typed
# with the feed's casting rules.
RECORDS = """elements AS (
  SELECT d.id AS raw_id, CAST(e.key AS INTEGER) AS pos, e.value AS e,
         d.sync_ind, d.insert_ts, d.filename
  FROM raw_docs d, json_each(CAST(d.json_file AS JSON)) e
  WHERE json_type(CAST(d.json_file AS JSON)) = 'ARRAY'),
records AS (
  SELECT raw_id, pos, sync_ind, insert_ts, filename, e,
         coalesce(json_type(e) = 'OBJECT', false) AS is_object,
         json_type(e, '$.postId') AS pt, json_type(e, '$.user.userId') AS ut,
         json_extract_string(e, '$.postId') AS ps, json_extract_string(e, '$.user.userId') AS us,
         CASE WHEN pt = 'VARCHAR' THEN CASE WHEN regexp_full_match(ps, '-?[0-9]+') THEN TRY_CAST(ps AS BIGINT) END
              WHEN pt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ps AS BIGINT)
              WHEN pt = 'DOUBLE' THEN TRY_CAST(round(CAST(ps AS DOUBLE)) AS BIGINT) END AS post_id,
         CASE WHEN ut = 'VARCHAR' THEN CASE WHEN regexp_full_match(us, '-?[0-9]+') THEN TRY_CAST(us AS BIGINT) END
              WHEN ut IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(us AS BIGINT)
              WHEN ut = 'DOUBLE' THEN TRY_CAST(round(CAST(us AS DOUBLE)) AS BIGINT) END AS user_id,
         coalesce(pt <> 'NULL' AND post_id IS NULL, false) AS post_bad,
         coalesce(ut <> 'NULL' AND user_id IS NULL, false) AS user_bad,
         NOT (post_bad OR user_bad) AS castable,
         json_extract_string(e, '$.title') AS post_title,
         json_extract_string(e, '$.user.name') AS user_name,
         json_extract_string(e, '$.user.city') AS user_city
  FROM elements),
accepted AS (
  SELECT * FROM records
  WHERE is_object AND castable AND post_id IS NOT NULL AND user_id IS NOT NULL)"""


# One clean run over the pending documents of the records above: the title
# each delivered key takes, the post table and the user table afterwards.
CLEAN_RUN = """pending_accepted AS (SELECT * FROM accepted WHERE sync_ind IN ('N', 'P')),
keys AS (
  SELECT post_id, user_id, post_title, count(*) OVER (PARTITION BY post_id, user_id) AS records
  FROM pending_accepted
  QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) = 1),
fresh_keys AS (
  SELECT * FROM keys k
  WHERE NOT EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = k.post_id AND p.user_id = k.user_id)),
posts_after AS (
  SELECT p.sl_no, p.post_id, CASE WHEN k.post_id IS NULL THEN p.post_title ELSE k.post_title END AS post_title,
         p.user_id, CASE WHEN k.post_id IS NULL THEN p.process_ts ELSE TIMESTAMP '2024-06-01 00:00:00' END AS process_ts
  FROM post_fact p LEFT JOIN keys k ON p.post_id = k.post_id AND p.user_id = k.user_id
  UNION ALL
  SELECT (SELECT coalesce(max(sl_no), 0) FROM post_fact) + row_number() OVER (ORDER BY post_id, user_id),
         post_id, post_title, user_id, TIMESTAMP '2024-06-01 00:00:00'
  FROM fresh_keys),
first_seen AS (
  SELECT user_id, user_name, user_city FROM pending_accepted
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raw_id, pos) = 1),
new_users AS (
  SELECT * FROM first_seen f WHERE NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_id = f.user_id)),
users_after AS (
  SELECT user_id, user_name, user_city FROM user_dim
  UNION ALL SELECT user_id, user_name, user_city FROM new_users)"""

# Raw table after one load of the landed files not loaded yet.
RAW_AFTER_LOAD = """raw_new AS (
  SELECT id, json_file, filename, sync_ind, insert_ts FROM raw_docs
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM raw_docs) + row_number() OVER (ORDER BY file_path),
         content, file_path, 'N', TIMESTAMP '2024-06-01 00:00:00'
  FROM landed_files l
  WHERE NOT EXISTS (SELECT 1 FROM raw_docs r WHERE r.filename = l.file_path)
    AND coalesce(json_valid(content), false))"""


def reference_sql(name: str) -> str:
    """The reference statement for query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    text = text.replace("{RECORDS_AFTER_LOAD}", RAW_AFTER_LOAD + ",\n"
                        + RECORDS.replace("FROM raw_docs d", "FROM raw_new d"))
    return (text.replace("{ACTIVITY}", ACTIVITY).replace("{RECORDS}", RECORDS)
            .replace("{CLEAN_RUN}", CLEAN_RUN))


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
