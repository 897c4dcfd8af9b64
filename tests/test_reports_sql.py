"""Store and alert reports against their SQL statements, run by DuckDB."""

import pytest

from moodlens.plans import alert_jobs, store_jobs

from helpers import duck, rows

CASES = {
    "load_report": (store_jobs.load_report, store_jobs.LOAD_REPORT_SQL),
    "direct_load_posts": (store_jobs.direct_load_posts, store_jobs.STORED_POSTS_SQL),
    "load_visibility": (store_jobs.load_visibility, store_jobs.LOAD_VISIBILITY_SQL),
    "kpis": (store_jobs.kpis, store_jobs.KPIS_SQL),
    "label_distribution": (store_jobs.label_distribution, store_jobs.LABEL_DISTRIBUTION_SQL),
    "timeline_counts": (store_jobs.timeline_counts, store_jobs.TIMELINE_COUNTS_SQL),
    "timeline_pivot": (store_jobs.timeline_pivot, store_jobs.TIMELINE_PIVOT_SQL),
    "post_snapshot": (store_jobs.post_snapshot, store_jobs.POST_SNAPSHOT_SQL),
    "recent_posts": (store_jobs.recent_posts, store_jobs.RECENT_POSTS_SQL),
    "posts_with_label": (store_jobs.posts_with_label, store_jobs.POSTS_WITH_LABEL_SQL),
    "live_status": (store_jobs.live_status, store_jobs.LIVE_STATUS_SQL),
    "hashtag_counts": (store_jobs.hashtag_counts, store_jobs.HASHTAG_COUNTS_SQL),
    "top_hashtags": (store_jobs.top_hashtags, store_jobs.TOP_HASHTAGS_SQL),
    "top_hashtags_normalized": (store_jobs.top_hashtags_normalized, store_jobs.TOP_HASHTAGS_NORMALIZED_SQL),
    "bucket_alerts": (store_jobs.bucket_alerts, store_jobs.BUCKET_ALERTS_SQL),
    "batch_alerts": (store_jobs.batch_alerts, store_jobs.BATCH_ALERTS_SQL),
    "stored_alerts": (alert_jobs.stored_alerts, alert_jobs.STORED_ALERTS_SQL),
    "recent_alerts": (alert_jobs.recent_alerts, alert_jobs.RECENT_ALERTS_SQL),
    "alert_history": (alert_jobs.alert_history, alert_jobs.ALERT_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    assert rows(df) == expected
