"""Dashboard refresh: the interval bounds, the cycle loop and the written reports."""

import pytest

from moodlens.operators import hashtag_stats, reports
from moodlens.plans import alert_jobs, dashboard, inputs

from helpers import rows


def test_interval_bounds():
    assert dashboard.check_interval(5) == 5
    assert dashboard.check_interval(60) == 60
    for bad in (4, 61, 0):
        with pytest.raises(ValueError):
            dashboard.check_interval(bad)


def test_viewer_options_reach_the_reports(spark, odd, scratch):
    posts, log = inputs.stored_posts(spark, odd), alert_jobs.read_alert_log(spark, odd)
    options = dashboard.Options(minutes=120, negative=30, positive=90)
    manifest = dashboard.refresh(spark, posts, log, f"{scratch}/one", 0, 5, options)
    got = {r["report"]: spark.read.parquet(r["path"]) for r in manifest.collect()}
    assert rows(got["live_status"]) == rows(reports.live_status(posts, minutes=120, negative=30, positive=90))
    assert rows(got["live_status"]) != rows(reports.live_status(posts))
    assert rows(got["alert_history"]) == rows(reports.alert_history(log, minutes=120))


def test_labels_come_by_frequency(spark, odd):
    counts = [r["count"] for r in reports.label_distribution(inputs.stored_posts(spark, odd)).collect()]
    assert len(counts) > 2 and counts == sorted(counts, reverse=True)


def test_two_cycles_write_every_report(spark, odd, scratch):
    pauses = []
    manifest = dashboard.run(
        spark,
        lambda: inputs.stored_posts(spark, odd),
        lambda: alert_jobs.read_alert_log(spark, odd),
        f"{scratch}/dash",
        interval=5,
        cycles=2,
        sleep=pauses.append,
    )
    assert len(pauses) == 1 and 0 <= pauses[0] <= 5
    got = {r["report"]: r for r in manifest.collect()}
    assert set(got) == {"kpis", "label_distribution", "timeline", "top_hashtags", "recent_posts", "live_status", "alert_history"}
    assert all(r["cycle"] == 1 and r["interval_seconds"] == 5 for r in got.values())
    posts = inputs.stored_posts(spark, odd)
    assert rows(spark.read.parquet(got["kpis"]["path"])) == rows(reports.kpis(posts))
    assert rows(spark.read.parquet(got["top_hashtags"]["path"])) == rows(hashtag_stats.top_hashtags(posts))
    assert rows(spark.read.parquet(got["timeline"]["path"])) == rows(reports.timeline_pivot(posts))
    assert rows(spark.read.parquet(got["alert_history"]["path"])) == rows(alert_jobs.alert_history(spark, odd))
    assert got["timeline"]["rows"] == reports.timeline_pivot(posts).count()
