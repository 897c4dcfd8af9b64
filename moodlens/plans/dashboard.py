"""Dashboard refresh: every report recomputed from the two stores at a fixed interval.

One refresh takes a snapshot of all posts (the shared input of every post
report), writes it to the refresh's own folder so the reports read a fixed,
lineage-free input, then writes every
post report and the alert history beside it.  A refresh folder is complete
once its ``_manifest`` is written; readers take the newest complete one.

The interval is a number of seconds from 5 to 60 (default 10); a refresh
that takes longer than the interval starts the next one at once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import hashtag_stats, reports
from ..operators.alerts import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from ..schemas import POST_COLUMNS
from ..session import run_dir
from . import alert_jobs, inputs

MIN_INTERVAL = 5
MAX_INTERVAL = 60
DEFAULT_INTERVAL = 10

MANIFEST_SCHEMA = "cycle int, report string, rows bigint, refreshed_at timestamp, interval_seconds int, path string"


def check_interval(seconds: int) -> int:
    if not MIN_INTERVAL <= int(seconds) <= MAX_INTERVAL:
        raise ValueError(f"refresh interval must be {MIN_INTERVAL} to {MAX_INTERVAL} seconds, not {seconds}")
    return int(seconds)


@dataclass(frozen=True)
class Options:
    """What a viewer can set: how far back the live reports look, and the shares of
    negative and positive posts, in percent, from which the status is an alert."""

    minutes: int = 30
    negative: int = NEGATIVE_THRESHOLD
    positive: int = POSITIVE_THRESHOLD


def post_reports(snap: DataFrame, options: Options = Options()) -> dict[str, DataFrame]:
    """The post reports over one snapshot."""
    return {
        "kpis": reports.kpis(snap),
        "label_distribution": reports.label_distribution(snap),
        "timeline": reports.timeline_pivot(snap),
        "top_hashtags": hashtag_stats.top_hashtags(snap),
        "recent_posts": reports.recent_posts(snap),
        "live_status": reports.live_status(
            snap, minutes=options.minutes, negative=options.negative, positive=options.positive
        ),
    }


def refresh(
    spark: SparkSession,
    posts: DataFrame,
    alerts: DataFrame,
    folder: str,
    cycle: int,
    interval: int,
    options: Options = Options(),
) -> DataFrame:
    """Recomputes every report into ``folder`` and returns the manifest rows."""
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    snap_path = f"{folder}/snapshot"
    posts.select(*POST_COLUMNS).write.parquet(snap_path)
    snap = spark.read.parquet(snap_path)
    history = reports.alert_history(alerts, minutes=options.minutes)
    outputs = dict(post_reports(snap, options), alert_history=history)
    manifest = []
    for name, df in outputs.items():
        path = f"{folder}/{name}"
        df.write.parquet(path)
        manifest.append((cycle, name, spark.read.parquet(path).count(), stamp, interval, path))
    table = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    table.coalesce(1).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def run(
    spark: SparkSession,
    read_posts: Callable[[], DataFrame],
    read_alerts: Callable[[], DataFrame],
    folder: str,
    interval: int = DEFAULT_INTERVAL,
    cycles: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    options: Options = Options(),
) -> DataFrame:
    """Refreshes every ``interval`` seconds, ``cycles`` times (forever when
    None); each cycle re-reads both stores.  Returns the last manifest."""
    interval = check_interval(interval)
    cycle = 0
    last = None
    while cycles is None or cycle < cycles:
        started = time.monotonic()
        last = refresh(spark, read_posts(), read_alerts(), f"{folder}/cycle={cycle}", cycle, interval, options)
        cycle += 1
        if cycles is None or cycle < cycles:
            sleep(max(0.0, interval - (time.monotonic() - started)))
    return last


def dashboard_refresh(spark: SparkSession, data_dir: str, interval: int = DEFAULT_INTERVAL) -> DataFrame:
    """One refresh cycle over the bulk post store and the alert store."""
    return run(
        spark,
        lambda: inputs.stored_posts(spark, data_dir),
        lambda: alert_jobs.read_alert_log(spark, data_dir),
        run_dir(spark, "dashboard"),
        interval=interval,
        cycles=1,
    )
