"""Streams read in several bounded micro-batches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodlens.operators.store import AlertStore, path_exists
from moodlens.plans import inputs, message_jobs, stream_jobs
from moodlens.plans.stream_jobs import StreamFolders
from moodlens.schemas import MESSAGE_SCHEMA
from moodlens.session import run_dir
from moodlens.sources.topic import file_stream, write_segments
from moodlens.streaming import pipeline
from moodlens.streaming.sinks import computed_once

from helpers import rows


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_restarted_store_equals_one_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(stream_jobs.stream_restart_store(spark, data_dir)) == rows(message_jobs.upsert_posts(spark, data_dir))


def test_first_run_stops_midway(spark, tiny):
    folders = StreamFolders(run_dir(spark, "midway-test"))
    sink = stream_jobs.label_store_sink(spark, inputs.scorer(spark, tiny), folders, ledger=True)
    messages = stream_jobs.segmented_topic(spark, tiny, micro_batches=8)
    pipeline.run_until(messages.writeStream.foreachBatch(sink), folders.checkpoint, batches=1)
    total = inputs.messages(spark, tiny).count()
    read = sink.ledger.read().agg(F.sum("messages")).first()[0]
    assert 0 < read < total and 0 < sink.store.read().count()
    pipeline.run_available(messages.writeStream.foreachBatch(sink), folders.checkpoint)
    assert sink.ledger.read().agg(F.sum("messages")).first()[0] == total
    assert sink.ledger.read().select("batch_id").distinct().count() >= 8


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_ledger_accounts_for_every_message(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = {(r.partition, r.offset): r.sentiment for r in message_jobs.label_posts(spark, data_dir).collect()}
    offsets = [(r.partition, r.offset) for r in inputs.messages(spark, data_dir).select("partition", "offset").collect()]
    got = sorted(stream_jobs.stream_batch_ledger(spark, data_dir).collect(), key=lambda r: (r.partition, r.batch_id))
    batches = {r.batch_id for r in got}
    assert len(batches) >= 2
    for a, b in zip(got, got[1:]):
        assert a.partition != b.partition or a.last_offset < b.first_offset
    found = {(r.batch_id, r.partition): [o for o in offsets if o[0] == r.partition and r.first_offset <= o[1] <= r.last_offset] for r in got}
    assert sum(map(len, found.values())) == len(offsets)
    for batch in batches:
        mine = [r for r in got if r.batch_id == batch]
        all_labels = []
        for r in mine:
            read = found[batch, r.partition]
            seen = [labels[o] for o in read if o in labels]
            all_labels += seen
            counts = (len(read), len(seen), seen.count("negative"), seen.count("positive"))
            assert (r.messages, r.accepted, r.negative_count, r.positive_count) == counts
        n = len(all_labels)
        flags = (n > 0 and 100 * all_labels.count("negative") >= 60 * n, n > 0 and 100 * all_labels.count("positive") >= 80 * n)
        assert {(r.negative_alert, r.positive_alert) for r in mine} == {flags}


def made_up_topic(spark, posts, path, size):
    """Messages made up for a test: ``(event time, text)`` at rising offsets of one partition."""
    rows_ = []
    for i, (time, text) in enumerate(posts):
        value = json.dumps({"id": str(i), "text": text, "timestamp": time.isoformat()}).encode()
        rows_.append((None, value, "t", 0, i, dt.datetime(2024, 3, 1, 12), 0))
    write_segments(spark.createDataFrame(rows_, MESSAGE_SCHEMA), path, size)
    return file_stream(spark, path, max_files_per_trigger=1)


def test_segments_are_read_in_offset_order(spark):
    # Made-up messages, in no order and with a gap as after old ones were removed.
    offsets = [*range(1_000_000, 1_000_040), *range(5, 25), *range(70, 81)]
    sent = [(None, b"{}", "t", p, o, dt.datetime(2024, 3, 1, 12), 0) for o in offsets for p in (1, 0)]
    root = run_dir(spark, "order-test")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("order-test", "order-test")
    write_segments(spark.createDataFrame(sent, MESSAGE_SCHEMA), f"{root}/topic", size=10)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("order-test")) <= 3  # not one for each segment
    seen = []
    writer = file_stream(spark, f"{root}/topic", max_files_per_trigger=1).writeStream.foreachBatch(
        lambda batch, _: seen.append(sorted((r.partition, r.offset) for r in batch.collect()))
    )
    pipeline.run_available(writer, f"{root}/checkpoint")
    slices = [range(i * 10, i * 10 + 10) for i in sorted({o // 10 for o in offsets})]
    assert seen == [[(p, o) for p in (0, 1) for o in part if o in offsets] for part in slices]


def test_micro_batches_fill_all_cores_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    sent = spark.range(0, 100, 1, cores + 1).selectExpr("0 partition", "id offset")
    assert pipeline.spread_batch(sent).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, 4 * cores).selectExpr("0 partition", "id offset")
    assert pipeline.spread_batch(many).rdd.getNumPartitions() == 4 * cores


def test_scored_micro_batch_has_a_short_plan(spark, tiny):
    scored = pipeline.processed(pipeline.classify(inputs.read_table(spark, tiny, "post_messages")), inputs.scorer(spark, tiny))
    with computed_once(scored) as messages:
        assert messages.schema.names == scored.schema.names
        assert rows(messages, ["partition", "offset", "sentiment"]) == rows(scored, ["partition", "offset", "sentiment"])
        plan = messages._jdf.queryExecution().analyzed().toString()
        assert "transform" not in plan and len(plan) < 2_000
        folder = messages.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
        assert path_exists(spark, folder)
    assert not path_exists(spark, folder)


def test_alerts_of_single_micro_batches(spark, tiny):
    time = dt.datetime(2024, 3, 1, 10)
    texts = ["good"] * 4 + ["bad", "bad", "bad", "good"] + ["bad", "bad", "good", "good"] + ["the"] * 4
    root = run_dir(spark, "alert-test")
    messages = made_up_topic(spark, [(time, t) for t in texts], f"{root}/topic", size=4)
    scorer = inputs.scorer(spark, tiny)
    folders = StreamFolders(f"{root}/run")
    alerts = stream_jobs.run_batch_alerts(spark, messages, scorer, folders)
    columns = ["negative_count", "positive_count", "negative_alert", "positive_alert"]
    want = [(0, 4, False, True), (3, 1, True, False)]
    assert rows(alerts.read(), columns) == rows(spark.createDataFrame(want, columns))
    # Running again reads nothing new and raises nothing twice.
    assert stream_jobs.run_batch_alerts(spark, messages, scorer, folders).read().count() == 2
    assert isinstance(alerts, AlertStore)


def test_posts_behind_the_watermark_are_dropped(spark, tiny):
    at = lambda minute: dt.datetime(2024, 3, 1, 10, minute)
    # One post for each micro-batch: the first bad one comes 29 minutes after its time, the
    # last only 5.  A watermark counts from the second micro-batch after the one that set it.
    posts = [(at(1), "good"), (at(30), "good"), (at(30), "good"), (at(1), "bad"), (at(25), "bad")]
    root = run_dir(spark, "late-test")
    messages = made_up_topic(spark, posts, f"{root}/topic", size=1)
    labelled = pipeline.labelled_stream(messages, inputs.scorer(spark, tiny))
    table = stream_jobs.run_aggregate(
        stream_jobs.window_count_stream(labelled), ["window_start", "window_end", "sentiment"], StreamFolders(f"{root}/run"), "w"
    )
    got = {(r.window_start.minute, r.sentiment): r["count"] for r in table.read().collect()}
    assert all((minute, "positive") in got for minute in (1, 26, 30)) and (25, "negative") in got
    assert not any(label == "negative" and minute <= 1 for minute, label in got)


def test_figures_of_a_new_checkpoint_replace_old_ones(spark, tiny):
    root = run_dir(spark, "figures-test")
    time = dt.datetime(2024, 3, 1, 10)
    scorer = inputs.scorer(spark, tiny)

    class SharedTables(StreamFolders):
        def table(self, name):
            return f"{root}/shared/{name}"

    for run, texts in enumerate((["good"] * 5, ["bad"])):
        messages = made_up_topic(spark, [(time, t) for t in texts], f"{root}/topic-{run}", size=1)
        counts = stream_jobs.kpi_stream(pipeline.labelled_stream(messages, scorer))
        table = stream_jobs.run_aggregate(counts, [], SharedTables(f"{root}/run-{run}"), "kpis")
        assert table.read().first()["total_posts"] == len(texts)
