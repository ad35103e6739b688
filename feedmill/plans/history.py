"""Table history: the post table as of a past time, retention expiry, and
the snapshot export for outside consumers.

History is kept as versions: every stored post row is a version of its
serial, valid from its ``process_ts`` until the serial's next version.  The
post table holds each serial's latest version and the change table all of them;
a table store keeps the versions that each run replaced as well
(``TableStore.post_changes``).  All go through the same operators.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.batches import Folder
from feedmill.functions.times import ntz_literal
from feedmill.operators.ordered import global_row_number
from feedmill.pipeline import run_transform
from feedmill.schemas import POST_CHANGES
from feedmill.session import scratch_path
from feedmill.sources.tables import post_changes, post_fact
from feedmill.store import TableStore

POST_COLUMNS = ["sl_no", "post_id", "post_title", "user_id", "process_ts"]
RETENTION_DAYS = 90
RUN_TIME = dt.datetime(2024, 6, 1)
EXPIRY_TIME = dt.datetime(2024, 7, 15)
AS_OF = dt.datetime(2024, 5, 1)
NEXT_DELIVERY = dt.datetime(2024, 5, 8)


def as_of(versions: DataFrame, at: Column, key: str = "sl_no",
          ts: str = "process_ts", tie: str | None = None) -> DataFrame:
    """The latest version of each key with ``ts <= at``, among equal times that
    with the greatest ``tie``; keys first written after ``at`` are absent."""
    cols = [c for c in versions.columns if c != key]
    latest = (versions.where(F.col(ts) <= at).groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(*filter(None, [ts, tie]))).alias("v")))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in cols])


def expire(versions: DataFrame, cutoff: Column, key: str = "sl_no",
           ts: str = "process_ts", tie: str | None = None) -> DataFrame:
    """Versions to keep under a retention cutoff: every version after it or
    without a time, plus each key's last version at or before it (so the table as of any
    retained time can still be rebuilt)."""
    recent = versions.where((F.col(ts) > cutoff) | F.col(ts).isNull())
    anchor = as_of(versions, cutoff, key, ts, tie).select(*versions.columns)
    return recent.unionByName(anchor)


def post_history_as_of(spark: SparkSession, folder: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The post table as it stood at ``at``, from its stored changes."""
    changes = post_changes(spark, folder).select(*POST_COLUMNS, "change_id")
    return as_of(changes, ntz_literal(at), tie="change_id").select(*POST_COLUMNS)


def history_retention_expiry(spark: SparkSession, folder: str,
                             retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Post versions kept after dropping history older than the retention
    window before the newest stored time, each serial's last older version
    kept.  The user dimension is insert-only and carries no change times, so
    all of its rows stay."""
    changes = post_changes(spark, folder)
    newest = changes.select(F.max("process_ts")).scalar()
    cutoff = F.timestamp_add("DAY", F.lit(-retention_days), newest)
    return expire(changes, cutoff, tie="change_id").select(*POST_COLUMNS)


class PostHistory:
    """Stored versions of the post table, in a folder for each month.

    Months are written whole.  Those that change are first staged beside the history,
    so a job that dies while it replaces them is finished by the next one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.folder = Folder(spark, self.root)
        for name in self.folder.names("staged"):
            if self.folder.exists(f"staged/{name}/_SUCCESS") and not self.folder.exists(f"replaced/{name}"):
                self._replace(name)

    def add(self, versions: DataFrame) -> None:
        """Add versions (``change_id`` and so on); a version that is there already stays as it is."""
        months = versions.withColumn("month", F.date_format("process_ts", "yyyy-MM"))
        if self.folder.names("versions"):
            months = months.join(self.versions().select("change_id"), "change_id", "left_anti").select(*months.columns)
        months.write.mode("append").partitionBy("month").parquet(f"{self.root}/versions")

    def versions(self) -> DataFrame:
        return self._months().drop("month")

    def _months(self) -> DataFrame:
        schema = T.StructType([*POST_CHANGES, T.StructField("month", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/versions")

    def expire(self, cutoff: dt.datetime) -> None:
        """Remove every version that a later one up to ``cutoff`` replaced.  Only the
        months that hold such versions are written again."""
        old = self._months().where(F.col("month") <= cutoff.strftime("%Y-%m"))
        at = ntz_literal(cutoff)
        last = as_of(old.select("sl_no", "change_id", "process_ts"), at, tie="change_id").select("sl_no", F.col("change_id").alias("last"))
        judged = old.join(last, "sl_no", "left").withColumn("expired", (F.col("process_ts") <= at) & (F.col("change_id") != F.col("last")))
        # As many rows as there are months.
        months = [r.month for r in judged.where("expired").select("month").distinct().collect()]
        if not months:
            return
        name = uuid.uuid4().hex
        kept = judged.where(F.col("month").isin(months) & ~F.coalesce("expired", F.lit(False))).select(*old.columns)
        for month in months:
            self.folder.create(f"staged/{name}-months/{month}")
        kept.write.partitionBy("month").parquet(f"{self.root}/staged/{name}")
        self._replace(name)
        # Both were made just now.
        for made in (name, f"{name}-months"):
            self.folder.fs.delete(self.folder.path(f"staged/{made}"), True)

    def _replace(self, name: str) -> None:
        schema = T.StructType([*POST_CHANGES, T.StructField("month", T.StringType())])
        kept = self.spark.read.schema(schema).parquet(f"{self.root}/staged/{name}")
        for month in self.folder.names(f"staged/{name}-months"):
            kept.where(F.col("month") == month).drop("month").write.mode("overwrite").parquet(f"{self.root}/versions/month={month}")
        self.folder.create(f"replaced/{name}")


def maintain_post_history(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TIME, now: dt.datetime = EXPIRY_TIME,
                          retention_days: int = RETENTION_DAYS, history_dir: str | None = None) -> DataFrame:
    """Keep the post table's history going: run the clean transform, add what it
    changed to the stored history, and remove what is older than the retention
    window but for each serial's last version before it; returns the history."""
    history = PostHistory(spark, history_dir or scratch_path(spark, "post-history"))
    changes = post_changes(spark, folder)
    history.add(changes)
    store = TableStore(spark, scratch_path(spark, "store"), base_folder=folder)
    message = run_transform(store, run_ts)
    if message.startswith("Failed:"):
        raise RuntimeError(message)
    last = changes.select(F.coalesce(F.max("change_id"), F.lit(0))).scalar()
    written = store.post_changes().withColumnRenamed("op", "change").drop("batch_id")
    history.add(global_row_number(written, [F.col("sl_no")], "change_id", start=last).select(*POST_CHANGES.fieldNames()))
    history.expire(now - dt.timedelta(days=retention_days))
    return history.versions().select(*POST_CHANGES.fieldNames())


def changed_since(changes: DataFrame, since: Column, until: Column) -> DataFrame:
    """One row for each serial with a version after ``since`` and up to
    ``until``: the latest of them, and ``action``, which is ``update`` if the
    serial was there at ``since``.  Put over the table as of ``since`` by serial,
    these rows give the table as of ``until``."""
    written = changes.where(F.col("process_ts") <= until)
    latest = F.max_by(F.struct(*POST_COLUMNS[1:]), F.when(F.col("process_ts") > since, F.struct("process_ts", "change_id")))
    rows = written.groupBy("sl_no").agg(latest.alias("v"), F.min("process_ts").alias("first"), F.max("process_ts").alias("last"))
    action = F.when(F.col("first") <= since, "update").otherwise("insert")
    return rows.where(F.col("last") > since).select("sl_no", action.alias("action"), "v.*")


def publish_posts_delta(spark: SparkSession, folder: str, since: dt.datetime = AS_OF, until: dt.datetime = NEXT_DELIVERY,
                        export_dir: str | None = None) -> DataFrame:
    """Export the post rows inserted or updated since a consumer's last delivery,
    so that it need not take the whole table again; returns the export."""
    target = export_dir or scratch_path(spark, "posts-delta")
    changed_since(post_changes(spark, folder), ntz_literal(since), ntz_literal(until)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def publish_posts_snapshot(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Export the post table's five columns (no user names or cities),
    replacing the previous snapshot in ``export_dir``; returns the export."""
    target = export_dir or scratch_path(spark, "posts-export")
    post_fact(spark, folder).select(*POST_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
