"""Dashboard reports over a DataFrame of stored posts or stored alerts.

Every report is a distributed aggregate or a bounded top-k; nothing is
collected.  "Now" is an ``as_of`` parameter that defaults to the latest time
in the data, evaluated as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import (
    NEGATIVE_ALERT_TYPE,
    POSITIVE_ALERT_TYPE,
    french_label,
    percent_text,
    share_rounded,
)
from ..functions.timeparse import display_time
from ..schemas import ALERT_COLUMNS, LABELS, POST_COLUMNS
from .alerts import FIGURES, NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, label_counts, with_shares_and_flags

SNAPSHOT_SIZE = 100_000


def _as_of(df: DataFrame, as_of, col: str = "timestamp") -> Column:
    if as_of is None:
        return df.select(F.max(col)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def kpis(posts: DataFrame) -> DataFrame:
    """One row: total posts, the three exact-label counts and their shares."""
    s = F.col("sentiment")
    counts = posts.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
    )
    total = F.col("total_posts")
    return counts.select(
        "total_posts", "positive_count", "negative_count", "neutral_count",
        share_rounded(F.col("positive_count"), total).alias("positive_pct"),
        share_rounded(F.col("negative_count"), total).alias("negative_pct"),
        share_rounded(F.col("neutral_count"), total).alias("neutral_pct"),
    )


def label_distribution(posts: DataFrame) -> DataFrame:
    """Posts per non-null label, the most frequent first, with the French display name."""
    return (
        posts.where(F.col("sentiment").isNotNull())
        .groupBy("sentiment")
        .count()
        .select("sentiment", french_label(F.col("sentiment")).alias("label_fr"), "count")
        .orderBy(F.desc("count"), "sentiment")
    )


def timeline_counts(posts: DataFrame, minutes: int = 5) -> DataFrame:
    """Posts per tumbling bucket and non-null label; empty buckets have no row."""
    bucket = F.window("timestamp", f"{minutes} minutes").start
    return (
        posts.where(F.col("sentiment").isNotNull())
        .groupBy(bucket.alias("bucket_start"), "sentiment")
        .count()
    )


def timeline_pivot(posts: DataFrame, minutes: int = 5) -> DataFrame:
    """One row per bucket holding one of the three labels; a column per label."""
    bucket = F.window("timestamp", f"{minutes} minutes").start
    s = F.col("sentiment")
    return (
        posts.where(s.isin(*LABELS))
        .groupBy(bucket.alias("bucket_start"))
        .agg(*[F.count_if(s == label).alias(label) for label in LABELS])
    )


def newest_posts(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest posts by (timestamp, id), ranked from 1 (a bounded top-k)."""
    top = posts.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(int(n))
    rank = F.row_number().over(Window.orderBy(F.col("timestamp").desc(), F.col("id").desc()))
    return top.select(rank.cast("int").alias("rank"), *[c for c in posts.columns])


def snapshot(posts: DataFrame, n: int = SNAPSHOT_SIZE, as_of=None, minutes: int | None = None) -> DataFrame:
    """The newest ``n`` posts, optionally only those newer than ``as_of - minutes``."""
    if minutes is not None:
        posts = posts.where(F.col("timestamp") > _as_of(posts, as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    return newest_posts(posts.select(*POST_COLUMNS), n)


def recent_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest posts listed oldest first: time text, user, text, French label."""
    top = posts.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(int(n))
    rank = F.row_number().over(Window.orderBy(F.col("timestamp").asc(), F.col("id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        display_time(F.col("timestamp")).alias("time"),
        "user",
        "text",
        french_label(F.col("sentiment")).alias("label_fr"),
    )


def posts_with_label(posts: DataFrame, label: str = "negative") -> DataFrame:
    """Posts whose label equals ``label`` exactly."""
    return posts.where(F.col("sentiment") == F.lit(label))


def live_status(
    posts: DataFrame,
    as_of=None,
    minutes: int = 30,
    negative: int = NEGATIVE_THRESHOLD,
    positive: int = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Counts, shares and flags over posts newer than ``as_of - minutes``
    (strict, no upper bound); no row when that window is empty."""
    since = _as_of(posts, as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    window = posts.where(F.col("timestamp") > since)
    counts = window.agg(*label_counts()).where(F.col("total_count") > 0)
    return with_shares_and_flags(counts, negative, positive).select(*FIGURES)


def alert_rows(alert_log: DataFrame) -> DataFrame:
    """Alert-store rows with counts as bigint and shares as double."""
    casts = {
        "total_count": "bigint", "negative_count": "bigint", "positive_count": "bigint",
        "neutral_count": "bigint", "negative_pct": "double", "positive_pct": "double",
    }
    return alert_log.select(
        "alert_id", "timestamp",
        *[F.col(c).cast(t).alias(c) for c, t in casts.items()],
        "negative_alert", "positive_alert",
    )


def stored_alerts(alert_log: DataFrame) -> DataFrame:
    """Alerts that flagged something."""
    return alert_rows(alert_log).where(F.col("negative_alert") | F.col("positive_alert"))


def recent_alerts(alert_log: DataFrame, as_of=None, minutes: int = 30, limit: int = 100) -> DataFrame:
    """Flagged alerts at or after ``as_of - minutes``, newest first, up to ``limit``."""
    if not 5 <= int(minutes) <= 120:
        raise ValueError("minutes must lie between 5 and 120")
    rows = alert_rows(alert_log)
    since = _as_of(rows, as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    recent = rows.where((F.col("timestamp") >= since) & (F.col("negative_alert") | F.col("positive_alert")))
    order = [F.col("timestamp").desc(), F.col("alert_id").desc()]
    top = recent.orderBy(*order).limit(int(limit))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *rows.columns)


def alert_history(alert_log: DataFrame, as_of=None, minutes: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` latest flagged alerts as a display table, newest first."""
    top = recent_alerts(alert_log, as_of, minutes).where(F.col("rank") <= n)
    return top.select(
        "rank",
        display_time(F.col("timestamp")).alias("time"),
        F.when(F.col("negative_alert"), F.lit(NEGATIVE_ALERT_TYPE)).otherwise(F.lit(POSITIVE_ALERT_TYPE)).alias("alert_type"),
        percent_text(F.col("negative_pct")).alias("negative_share"),
        percent_text(F.col("positive_pct")).alias("positive_share"),
        "total_count",
    )
