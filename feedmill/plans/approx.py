"""Approximate dashboard and operations figures for tables too large for
exact distinct counts: HyperLogLog++ distinct counts (``approx_count_distinct``
at 1% relative standard deviation) and Greenwald-Khanna quantiles
(``percentile_approx``).  Each runs in a single scan with map-side partial
aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators import activity as act
from feedmill.operators.loading import load_delays
from feedmill.sources.tables import post_fact, raw_docs, user_dim

RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total posts with approximate distinct users and cities."""
    counted = act.per_author(post_fact(spark, folder), post_ids=F.count("post_id"))
    joined = act.with_users(counted, user_dim(spark, folder))
    return joined.agg(
        F.coalesce(F.sum("post_ids"), F.lit(0)).cast("bigint").alias("total_posts"),
        F.approx_count_distinct("user_id", RSD).cast("double").alias("approx_users"),
        F.approx_count_distinct("user_city", RSD).cast("double").alias("approx_cities"))


def approx_users_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per city among users who have posts."""
    authors = act.per_author(post_fact(spark, folder), rows=F.count(F.lit(1)))
    joined = act.with_users(authors, user_dim(spark, folder)).where(
        F.col("user_city").isNotNull())
    return joined.groupBy("user_city").agg(
        F.approx_count_distinct("user_id", RSD).cast("double").alias("approx_users"))


def approx_load_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of load delay per load day."""
    delays = load_delays(raw_docs(spark, folder))
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = delays.groupBy("load_date").agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
    return out.select("load_date", "documents", F.col("q")[0].alias("p50_s"),
                      F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))


def approx_heavy_posters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Authors holding at least ``share`` of all post rows.

    The counts are exact: they combine in the tasks before the shuffle, so a
    sketch would save nothing."""
    posts = post_fact(spark, folder)
    counts = posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("est_posts"))
    return counts.where(F.col("est_posts") >= F.lit(share) * posts.count())


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors and exact rows per processing day."""
    posts = post_fact(spark, folder).where(F.col("process_ts").isNotNull())
    return posts.groupBy(F.to_date("process_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("user_id", RSD).cast("double").alias("approx_users"))
