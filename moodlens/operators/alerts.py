"""Threshold alerts over groups of labelled posts (batches, buckets, windows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import reaches, share

NEGATIVE_THRESHOLD = 60
POSITIVE_THRESHOLD = 80
WINDOW = "5 minutes"
SLIDE = "1 minute"
WATERMARK = "10 minutes"


def label_counts() -> list:
    """The count columns of one evaluated group: all rows and the three labels."""
    s = F.col("sentiment")
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
    ]


def with_shares_and_flags(
    counts: DataFrame, negative: int = NEGATIVE_THRESHOLD, positive: int = POSITIVE_THRESHOLD
) -> DataFrame:
    """Unrounded shares and the two flags (exact integer comparison, inclusive)."""
    total = F.col("total_count")
    return counts.withColumns(
        {
            "negative_pct": share(F.col("negative_count"), total),
            "positive_pct": share(F.col("positive_count"), total),
            "negative_alert": reaches(F.col("negative_count"), total, negative),
            "positive_alert": reaches(F.col("positive_count"), total, positive),
        }
    )


def any_flag() -> Column:
    """True when either alert flag is set."""
    return F.col("negative_alert") | F.col("positive_alert")


FIGURES = [
    "total_count", "negative_count", "positive_count", "neutral_count",
    "negative_pct", "positive_pct", "negative_alert", "positive_alert",
]


def threshold_alerts(
    posts: DataFrame,
    by: list,
    negative: int = NEGATIVE_THRESHOLD,
    positive: int = POSITIVE_THRESHOLD,
    min_count: int = 1,
    extra: list | None = None,
    flagged_only: bool = True,
) -> DataFrame:
    """Per group of ``by``: counts, shares and flags; only flagged groups with at
    least ``min_count`` rows unless ``flagged_only`` is False."""
    grouped = posts.groupBy(*by).agg(*label_counts(), *(extra or []))
    out = with_shares_and_flags(grouped, negative, positive).where(F.col("total_count") >= max(int(min_count), 1))
    return out.where(any_flag()) if flagged_only else out


def sliding_window(ts: Column, window: str = WINDOW, slide: str = SLIDE) -> Column:
    return F.window(ts, window, slide)


def window_counts(posts: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Count per sliding window and label; each post lands in window/slide windows."""
    return (
        posts.groupBy(sliding_window(F.col("timestamp"), window, slide).alias("w"), "sentiment")
        .count()
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "count")
    )


def window_alerts(
    posts: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    negative: int = NEGATIVE_THRESHOLD,
    positive: int = POSITIVE_THRESHOLD,
    min_count: int = 1,
) -> DataFrame:
    """Sliding windows whose negative or positive share reaches its threshold."""
    out = threshold_alerts(
        posts, [sliding_window(F.col("timestamp"), window, slide).alias("w")], negative, positive, min_count
    )
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *FIGURES)


def bucket_alerts(
    posts: DataFrame, minutes: int = 5, negative: int = NEGATIVE_THRESHOLD, positive: int = POSITIVE_THRESHOLD
) -> DataFrame:
    """Tumbling buckets whose negative or positive share reaches its threshold."""
    bucket = F.window(F.col("timestamp"), f"{minutes} minutes").start.alias("bucket_start")
    return threshold_alerts(posts, [bucket], negative, positive).select("bucket_start", *FIGURES)


def batch_alerts(
    posts: DataFrame,
    batch_col: str = "load_batch",
    negative: int = NEGATIVE_THRESHOLD,
    positive: int = POSITIVE_THRESHOLD,
    min_count: int = 1,
) -> DataFrame:
    """Alerts per batch; the alert time is the batch's latest post time."""
    out = threshold_alerts(
        posts, [batch_col], negative, positive, min_count, extra=[F.max("timestamp").alias("alert_time")]
    )
    return out.select(batch_col, "alert_time", *FIGURES)


def flagged(alerts: DataFrame) -> DataFrame:
    """Alert rows with at least one flag set."""
    return alerts.where(F.coalesce(F.col("negative_alert"), F.lit(False)) | F.coalesce(F.col("positive_alert"), F.lit(False)))
