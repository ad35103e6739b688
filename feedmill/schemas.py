"""Schemas of the pipeline's tables.

Every column is nullable and no key is enforced by storage; the logical keys
are ``user_id`` for users and ``(post_id, user_id)`` for posts.
"""

from pyspark.sql import types as T

LANDED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("modified_ts", T.TimestampNTZType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("polled_ts", T.TimestampNTZType()),
    T.StructField("status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

LOAD_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
])

RAW_DOCS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("json_file", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("sync_ind", T.StringType()),
    T.StructField("insert_ts", T.TimestampNTZType()),
])

USER_DIM = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_city", T.StringType()),
])

POST_FACT = T.StructType([
    T.StructField("sl_no", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("process_ts", T.TimestampNTZType()),
])

POST_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("sl_no", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("process_ts", T.TimestampNTZType()),
])

RUN_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("procedure_name", T.StringType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("affected_post_ids", T.ArrayType(T.LongType())),
    T.StructField("duration_seconds", T.DoubleType()),
])

REJECTS = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("filename", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "landed_files": LANDED_FILES,
    "feed_responses": FEED_RESPONSES,
    "load_attempts": LOAD_ATTEMPTS,
    "raw_docs": RAW_DOCS,
    "user_dim": USER_DIM,
    "post_fact": POST_FACT,
    "post_changes": POST_CHANGES,
    "run_log": RUN_LOG,
}

# Document status values in the raw table: loaded, claimed by a run, done.
NEW, CLAIMED, DONE = "N", "P", "Y"
PENDING = (NEW, CLAIMED)

# Run log status values.
STARTED, SUCCESS, FAILED = "STARTED", "SUCCESS", "FAILED"
