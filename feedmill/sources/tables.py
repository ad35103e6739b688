"""Reading the pipeline's tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table.  Reads apply the declared
schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_responses")


def load_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_attempts")


def raw_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_docs")


def user_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_dim")


def post_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_fact")


def post_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_changes")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")
