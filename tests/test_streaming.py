"""Stream jobs give the batch results, and survive stops, restarts and replays."""

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodlens.operators import hashtag_stats, reports
from moodlens.plans import inputs, message_jobs, stream_jobs
from moodlens.plans.stream_jobs import StreamFolders

from helpers import rows


def stage_topic(data_dir: str, folder: str, pieces: int) -> list:
    """Splits the topic file into ``pieces`` files by offset range, in broker order."""
    table = pq.read_table(os.path.join(data_dir, "post_messages.parquet"))
    top = pc.max(table["offset"]).as_py() + 1
    step = -(-top // pieces)
    paths = []
    for i in range(pieces):
        mask = pc.and_(pc.greater_equal(table["offset"], i * step), pc.less(table["offset"], (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_label_store_equals_upsert(spark, tiny):
    assert rows(stream_jobs.stream_label_store(spark, tiny)) == rows(message_jobs.upsert_posts(spark, tiny))


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_rejects_equal_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(stream_jobs.stream_rejected_posts(spark, data_dir)) == rows(message_jobs.rejected_posts(spark, data_dir))


def test_kpis_count_every_labelled_message(spark, tiny):
    expected = reports.kpis(inputs.labelled(spark, tiny))
    assert rows(stream_jobs.stream_kpis(spark, tiny)) == rows(expected)


def test_top_hashtags_count_every_valid_message(spark, tiny):
    expected = hashtag_stats.top_hashtags(inputs.decoded(spark, tiny))
    assert rows(stream_jobs.stream_top_hashtags(spark, tiny)) == rows(expected)


def test_timeline_keeps_late_rows(spark, tiny):
    labelled = inputs.labelled(spark, tiny)
    expected = labelled.groupBy(F.window("timestamp", "5 minutes").start.alias("bucket_start"), "sentiment").count()
    assert rows(stream_jobs.stream_timeline_counts(spark, tiny)) == rows(expected)


def test_window_alerts_match_batch(spark, tiny):
    # One micro-batch holds every row, so no row is late.
    got = rows(stream_jobs.stream_window_alerts(spark, tiny))
    assert got and got == rows(message_jobs.window_alerts(spark, tiny))


def test_restart_and_replay_give_one_run(spark, tiny, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    parts = stage_topic(tiny, staged, 4)
    scorer = inputs.scorer(spark, tiny)

    # Two runs with a stop in between, sharing one checkpoint.
    interrupted = StreamFolders(os.path.join(scratch, "interrupted"))
    for path in parts[:2]:
        os.link(path, os.path.join(topic, os.path.basename(path)))
    stream_jobs.run_label_store(spark, topic, scorer, interrupted, max_files_per_trigger=1)
    for path in parts[2:]:
        os.link(path, os.path.join(topic, os.path.basename(path)))
    store = stream_jobs.run_label_store(spark, topic, scorer, interrupted, max_files_per_trigger=1)
    after_restart = rows(store.read())
    versions = store.versions().count()

    # Forget the last commit: the last micro-batch runs again on restart.
    commits = sorted(glob.glob(os.path.join(interrupted.checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) == 4
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    store = stream_jobs.run_label_store(spark, topic, scorer, interrupted, max_files_per_trigger=1)
    assert rows(store.read()) == after_restart
    assert store.versions().count() == versions

    uninterrupted = stream_jobs.run_label_store(spark, topic, scorer, StreamFolders(os.path.join(scratch, "one")))
    assert rows(uninterrupted.read()) == after_restart
    assert after_restart == rows(message_jobs.upsert_posts(spark, tiny))


def test_kpis_resume_from_checkpoint(spark, tiny, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    parts = stage_topic(tiny, os.path.join(scratch), 3)
    scorer = inputs.scorer(spark, tiny)
    folders = StreamFolders(os.path.join(scratch, "kpis"))
    for path in parts:
        os.link(path, os.path.join(topic, "t-" + os.path.basename(path)))
        posts = stream_jobs.pipeline.labelled_stream(stream_jobs.topic(spark, topic), scorer)
        table = stream_jobs.run_aggregate(stream_jobs.kpi_stream(posts), [], folders, "kpis")
    got = rows(stream_jobs.kpi_figures(table.read()))
    assert got == rows(reports.kpis(inputs.labelled(spark, tiny)))


def test_fanout_fills_store_and_alerts(spark, tiny, scratch):
    folders = StreamFolders(os.path.join(scratch, "fanout"))
    store, alerts = stream_jobs.run_fanout(spark, stream_jobs.topic_path(tiny), inputs.scorer(spark, tiny), folders)
    assert rows(store.read()) == rows(message_jobs.upsert_posts(spark, tiny))
    labelled = inputs.labelled(spark, tiny)
    total = labelled.count()
    negative = labelled.where("sentiment = 'negative'").count()
    positive = labelled.where("sentiment = 'positive'").count()
    flagged = 100 * negative >= 60 * total or 100 * positive >= 80 * total
    assert alerts.read().count() == (1 if flagged else 0)


def test_new_checkpoint_keeps_stored_posts(spark, tiny, scratch):
    """Two queries, each with its own checkpoint, fill one store from two halves of the topic."""

    class SharedTables(StreamFolders):
        def table(self, name: str) -> str:
            return f"{scratch}/shared/{name}"

    for half in ("first", "second"):
        os.makedirs(f"{scratch}/{half}")
    halves = stage_topic(tiny, f"{scratch}/first", 2)
    os.rename(halves[1], f"{scratch}/second/part-001.parquet")
    scorer = inputs.scorer(spark, tiny)
    for half in ("first", "second"):
        store = stream_jobs.run_label_store(spark, f"{scratch}/{half}", scorer, SharedTables(f"{scratch}/run-{half}"))
    assert rows(store.read()) == rows(message_jobs.upsert_posts(spark, tiny))
