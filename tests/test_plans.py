"""Physical-plan properties: scans read only the columns a job uses."""

import re

import pytest

from moodlens.plans import message_jobs, store_jobs


def scanned_columns(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(c.strip().split("#")[0] for c in cols.split(",")) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


@pytest.mark.parametrize("job", [store_jobs.kpis, store_jobs.timeline_pivot, store_jobs.bucket_alerts, store_jobs.label_distribution])
def test_label_reports_never_read_the_post_text(spark, tiny, job):
    scans = scanned_columns(job(spark, tiny))
    assert scans
    for cols in scans:
        assert "text" not in cols and "user" not in cols and "hashtags" not in cols, cols


@pytest.mark.parametrize("job", [store_jobs.top_hashtags, store_jobs.hashtag_counts])
def test_tag_reports_read_only_ids_batches_and_tags(spark, tiny, job):
    for cols in scanned_columns(job(spark, tiny)):
        assert cols <= {"id", "load_batch", "hashtags"}, cols


@pytest.mark.parametrize("job", [message_jobs.decode_posts, message_jobs.label_posts, message_jobs.window_alerts])
def test_message_jobs_skip_key_and_topic(spark, tiny, job):
    for cols in scanned_columns(job(spark, tiny)):
        assert not cols & {"key", "topic", "timestampType"}, cols
