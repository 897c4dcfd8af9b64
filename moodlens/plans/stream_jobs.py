"""Jobs that read the post topic as a stream.

Each job reads ``post_messages`` of ``data_dir`` with the streaming file
source, runs until everything available has been processed, and returns its
result table read back as a batch DataFrame.  The ``run_*`` functions take a
path or any streaming DataFrame with the topic's columns, such as
``sources.topic.kafka_stream``.  Progress is checkpointed under a fresh
folder of the session's shared checkpoint folder; calling the ``run_*``
functions again with the same folders resumes after the last committed
micro-batch, so stopping and restarting neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import share_rounded
from ..operators import alerts as alert_ops
from ..operators.hashtag_stats import rank_top, tag_uses
from ..operators.store import AlertStore, PostStore, Quarantine
from ..session import run_dir, table_path, use_utc
from ..sources.tables import read_table
from ..sources.topic import file_stream, write_segments
from ..streaming import pipeline
from ..streaming.sinks import LEDGER_KEYS, BatchAlertSink, LabelStoreSink, QuarantineSink, ResultTable
from . import inputs


@dataclass
class StreamFolders:
    """Where one stream job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_folders(spark: SparkSession, name: str) -> StreamFolders:
    return StreamFolders(run_dir(spark, name))


def topic(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream itself, or the message files at a path as a stream."""
    use_utc(spark)
    if isinstance(source, DataFrame):
        return source
    return pipeline.topic_stream(spark, source, max_files_per_trigger)


def topic_path(data_dir: str) -> str:
    return table_path(data_dir, "post_messages")


#: Offsets of each topic partition that a micro-batch of a segmented topic takes at most.
#: A micro-batch costs seconds of planning and commits, however few messages it has.
SEGMENT = 500_000
#: Offsets that a file of a segmented topic has at most, so that a large micro-batch
#: is read by several tasks.
FILE_OFFSETS = 20_000
#: The fewest micro-batches in which a segmented topic is read.
MICRO_BATCHES = 4
#: The same two for alerts on single micro-batches.
ALERT_SEGMENT, ALERT_BATCHES = 100_000, 24


def segmented_topic(spark: SparkSession, data_dir: str, micro_batches: int = MICRO_BATCHES, segment: int = SEGMENT) -> DataFrame:
    """The topic as a stream of bounded micro-batches.

    The topic table may be one large file, which a file stream can only take whole.
    It is laid out as log segments first.  A micro-batch takes at most ``segment``
    offsets of each partition, and so few that at least ``micro_batches`` are needed.
    """
    messages = read_table(spark, data_dir, "post_messages")
    last = messages.agg(F.max("offset")).first()[0] or 0
    path = run_dir(spark, "topic-segments")
    offsets = max(min(segment, (last + 1) // micro_batches), 1)
    files = -(-offsets // FILE_OFFSETS)
    write_segments(messages, path, offsets // files)
    use_utc(spark)
    return file_stream(spark, path, max_files_per_trigger=files, spread=False)


# --- post store ------------------------------------------------------------


def label_store_sink(
    spark: SparkSession, scorer, folders: StreamFolders, alerts: bool = False, ledger: bool = False, console: bool = False
) -> LabelStoreSink:
    """The post store and quarantine of ``folders``, created if absent, as a sink."""
    store = PostStore(spark, folders.table("posts"))
    store.ensure()
    alert_store = AlertStore(spark, folders.table("alerts")) if alerts else None
    if alert_store:
        alert_store.ensure()
    return LabelStoreSink(
        scorer,
        store,
        Quarantine(spark, folders.table("quarantine")),
        alert_store,
        ResultTable(spark, folders.table("ledger"), LEDGER_KEYS) if ledger else None,
        console,
    )


def run_label_store(
    spark: SparkSession, source: str | DataFrame, scorer, folders: StreamFolders, console: bool = False,
    max_files_per_trigger: int | None = None,
) -> PostStore:
    """Decode, label and upsert the topic into the post store; quarantine rejects."""
    sink = label_store_sink(spark, scorer, folders, console=console)
    writer = topic(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    pipeline.run_available(writer, folders.checkpoint)
    return sink.store


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store the stream job leaves: one row per id, last write wins."""
    folders = new_folders(spark, "stream-label-store")
    store = run_label_store(spark, topic_path(data_dir), inputs.scorer(spark, data_dir), folders, console=True)
    return store.read()


def stream_restart_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store after a run that was stopped mid-topic and then started again.

    The first run stops once a micro-batch has been stored.  The second goes on from
    its checkpoint; a micro-batch that was cut short is read and stored again.
    """
    folders = new_folders(spark, "stream-restart")
    sink = label_store_sink(spark, inputs.scorer(spark, data_dir), folders)
    messages = segmented_topic(spark, data_dir)
    pipeline.run_until(messages.writeStream.foreachBatch(sink), folders.checkpoint, batches=1)
    pipeline.run_available(messages.writeStream.foreachBatch(sink), folders.checkpoint)
    return sink.store.read()


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each micro-batch read from each topic partition, and whether it raised an alert."""
    folders = new_folders(spark, "stream-ledger")
    sink = label_store_sink(spark, inputs.scorer(spark, data_dir), folders, alerts=True, ledger=True)
    pipeline.run_available(segmented_topic(spark, data_dir).writeStream.foreachBatch(sink), folders.checkpoint)
    return sink.ledger.read().select(
        "batch_id", "partition", "first_offset", "last_offset", "messages", "accepted",
        "negative_count", "positive_count", "negative_alert", "positive_alert",
    )


def run_rejects(spark: SparkSession, source: str | DataFrame, folders: StreamFolders, max_files_per_trigger: int | None = None) -> Quarantine:
    quarantine = Quarantine(spark, folders.table("quarantine"))
    writer = topic(spark, source, max_files_per_trigger).writeStream.foreachBatch(QuarantineSink(quarantine))
    pipeline.run_available(writer, folders.checkpoint)
    return quarantine


def stream_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table after the topic has been read as a stream."""
    return run_rejects(spark, topic_path(data_dir), new_folders(spark, "stream-rejects")).read()


# --- alerts ----------------------------------------------------------------


def run_batch_alerts(spark: SparkSession, source: str | DataFrame, scorer, folders: StreamFolders, max_files_per_trigger: int | None = None) -> AlertStore:
    store = AlertStore(spark, folders.table("alerts"))
    store.ensure()
    writer = topic(spark, source, max_files_per_trigger).writeStream.foreachBatch(BatchAlertSink(scorer, store))
    pipeline.run_available(writer, folders.checkpoint)
    return store


def stream_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised per micro-batch of the labelled stream, from the alert store.

    Opinion turns for minutes at a time, so the micro-batches are kept short.
    """
    folders = new_folders(spark, "stream-batch-alerts")
    messages = segmented_topic(spark, data_dir, micro_batches=ALERT_BATCHES, segment=ALERT_SEGMENT)
    return run_batch_alerts(spark, messages, inputs.scorer(spark, data_dir), folders).read()


def windowed_counts(posts: DataFrame, watermark: str | None = alert_ops.WATERMARK) -> DataFrame:
    """Label counts per sliding window of a labelled stream."""
    if watermark:
        posts = posts.withWatermark("timestamp", watermark)
    window = alert_ops.sliding_window(F.col("timestamp")).alias("w")
    return posts.groupBy(window).agg(*alert_ops.label_counts())


def run_window_alerts(spark: SparkSession, source: str | DataFrame, scorer, folders: StreamFolders, max_files_per_trigger: int | None = None) -> DataFrame:
    """The windows whose shares reach a threshold, by their latest counts.

    Every window that changes is stored with its new counts, and the thresholds
    are applied on reading.  Windows that are still open when the run stops
    therefore count, and one whose share falls again is no longer an alert.
    """
    posts = pipeline.labelled_stream(topic(spark, source, max_files_per_trigger), scorer)
    bounds = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    table = run_aggregate(
        windowed_counts(posts).select(*bounds, F.col("*")).drop("w"), ["window_start", "window_end"], folders, "windows"
    )
    figures = alert_ops.flagged(alert_ops.with_shares_and_flags(table.read()))
    return figures.select("window_start", "window_end", *alert_ops.FIGURES)


def stream_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of five-minute windows sliding by one minute, over the labelled stream."""
    folders = new_folders(spark, "stream-window-alerts")
    return run_window_alerts(spark, topic_path(data_dir), inputs.scorer(spark, data_dir), folders)


# --- running aggregates ------------------------------------------------------


def run_aggregate(agg: DataFrame, keys: list, folders: StreamFolders, name: str) -> ResultTable:
    """Runs an update-mode aggregation into a result table keyed by ``keys``."""
    table = ResultTable(agg.sparkSession, folders.table(name), keys)
    table.ensure(agg.schema)
    writer = agg.writeStream.outputMode("update").foreachBatch(table)
    pipeline.run_available(writer, f"{folders.checkpoint}-{name}")
    return table


def window_count_stream(posts: DataFrame) -> DataFrame:
    counts = posts.withWatermark("timestamp", alert_ops.WATERMARK).groupBy(
        alert_ops.sliding_window(F.col("timestamp")).alias("w"), "sentiment"
    ).count()
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "count")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts per sliding window; rows older than the watermark are dropped."""
    posts = pipeline.labelled_stream(topic(spark, topic_path(data_dir)), inputs.scorer(spark, data_dir))
    table = run_aggregate(window_count_stream(posts), ["window_start", "window_end", "sentiment"],
                          new_folders(spark, "stream-window-counts"), "window_counts")
    return table.read()


def timeline_stream(posts: DataFrame, minutes: int = 5) -> DataFrame:
    """Label counts per tumbling bucket, with no watermark: every row counts."""
    bucket = F.window("timestamp", f"{minutes} minutes").start.alias("bucket_start")
    return posts.groupBy(bucket, "sentiment").count()


def stream_timeline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = pipeline.labelled_stream(topic(spark, topic_path(data_dir)), inputs.scorer(spark, data_dir))
    table = run_aggregate(timeline_stream(posts), ["bucket_start", "sentiment"],
                          new_folders(spark, "stream-timeline"), "timeline_counts")
    return table.read()


def kpi_stream(posts: DataFrame) -> DataFrame:
    s = F.col("sentiment")
    return posts.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
    )


def kpi_figures(counts: DataFrame) -> DataFrame:
    total = F.col("total_posts")
    return counts.select(
        "total_posts", "positive_count", "negative_count", "neutral_count",
        *[share_rounded(F.col(f"{label}_count"), total).alias(f"{label}_pct") for label in ("positive", "negative", "neutral")],
    )


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over every labelled message of the topic."""
    posts = pipeline.labelled_stream(topic(spark, topic_path(data_dir)), inputs.scorer(spark, data_dir))
    table = run_aggregate(kpi_stream(posts), [], new_folders(spark, "stream-kpis"), "kpis")
    return kpi_figures(table.read())


def tag_count_stream(messages: DataFrame) -> DataFrame:
    decoded = pipeline.classify(messages).where(F.col("reason").isNull())
    return tag_uses(decoded).groupBy("hashtag").count()


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten tags over every valid message of the topic."""
    table = run_aggregate(tag_count_stream(topic(spark, topic_path(data_dir))), ["hashtag"],
                          new_folders(spark, "stream-top-hashtags"), "hashtag_counts")
    return rank_top(table.read(), 10)


# --- several sinks and live reports ------------------------------------------


def run_fanout(
    spark: SparkSession, source: str | DataFrame, scorer, folders: StreamFolders, console: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple:
    """One query, one read of the topic per micro-batch, three sinks: the
    labelled rows go to the console, the post store and (when a flag is set)
    the alert store."""
    sink = label_store_sink(spark, scorer, folders, alerts=True, console=console)
    writer = topic(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    pipeline.run_available(writer, folders.checkpoint)
    return sink.store, sink.alerts


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each sink after the fan-out run: posts stored and alerts raised."""
    folders = new_folders(spark, "stream-fanout")
    store, alerts = run_fanout(spark, topic_path(data_dir), inputs.scorer(spark, data_dir), folders)
    posts = store.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("posts").alias("sink"), "rows")
    raised = alerts.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("alerts").alias("sink"), "rows")
    return posts.unionByName(raised)


LIVE_REPORTS = ("kpis", "hashtag_counts", "timeline_counts")


def start_live_reports(
    spark: SparkSession, source: str | DataFrame, scorer, folders: StreamFolders, interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> tuple:
    """Starts the three running reports, each a stateful aggregation of the
    topic recomputed on a processing-time trigger; returns the queries and
    their result tables."""
    messages = topic(spark, source, max_files_per_trigger)
    posts = pipeline.labelled_stream(messages, scorer)
    plans = {
        "kpis": (kpi_stream(posts), []),
        "hashtag_counts": (tag_count_stream(messages), ["hashtag"]),
        "timeline_counts": (timeline_stream(posts), ["bucket_start", "sentiment"]),
    }
    queries, tables = [], {}
    for name, (agg, keys) in plans.items():
        table = ResultTable(spark, folders.table(name), keys)
        table.ensure(agg.schema)
        writer = agg.writeStream.outputMode("update").foreachBatch(table)
        queries.append(pipeline.run_on_interval(writer, f"{folders.checkpoint}-{name}", interval))
        tables[name] = table
    return queries, tables


def live_report_rows(tables: dict) -> DataFrame:
    """The three reports in one long table: ``report, item, label, count``."""
    kpis = tables["kpis"].read()
    kpi_rows = kpis.select(
        F.lit("kpis").alias("report"),
        F.lit(None).cast("string").alias("item"),
        F.explode(F.create_map(
            F.lit("total"), F.col("total_posts"), F.lit("positive"), F.col("positive_count"),
            F.lit("negative"), F.col("negative_count"), F.lit("neutral"), F.col("neutral_count"),
        )).alias("label", "count"),
    )
    top = rank_top(tables["hashtag_counts"].read(), 10).select(
        F.lit("top_hashtags").alias("report"), F.col("hashtag").alias("item"),
        F.col("rank").cast("string").alias("label"), "count",
    )
    timeline = tables["timeline_counts"].read().select(
        F.lit("timeline").alias("report"), F.date_format("bucket_start", "yyyy-MM-dd HH:mm:ss").alias("item"),
        F.col("sentiment").alias("label"), "count",
    )
    return kpi_rows.unionByName(top).unionByName(timeline)


def stream_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the live reports until the topic is caught up, then stops them."""
    folders = new_folders(spark, "stream-live-reports")
    queries, tables = start_live_reports(spark, topic_path(data_dir), inputs.scorer(spark, data_dir), folders)
    for query in queries:
        pipeline.drain(query)
    return live_report_rows(tables)
