"""Reading the corpus tables and keeping intermediate results.

Intermediate results are written as Parquet below ``spark.checkpoint.dir``, so
a lost executor costs a re-read and never a change in row order or numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import scratch_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (documents, labels, benchmark) of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
