"""Stateless stream stages and the helpers that run a streaming query.

The decode and scoring steps are plain column expressions, so the same
functions serve a batch DataFrame and a streaming one.  A micro-batch is
spread over the cluster before scoring because a topic partition (or a
single-row-group file) arrives as one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.labels import label_from_compound
from ..operators.decode import classify_messages, rejected_messages, valid_posts

MESSAGE_KEYS = ("partition", "offset", "broker_time")


def classify(messages: DataFrame) -> DataFrame:
    """Topic rows with decoded fields and ``reason``; the broker time is
    renamed ``broker_time`` so ``timestamp`` is the event time."""
    return classify_messages(messages.withColumnRenamed("timestamp", "broker_time"), MESSAGE_KEYS)


def rejects(classified: DataFrame) -> DataFrame:
    """Refused rows as ``partition, offset, reason, raw``."""
    return rejected_messages(classified, ("partition", "offset"))


def labelled(classified: DataFrame, scorer, components: bool = False) -> DataFrame:
    """Valid rows with ``compound`` and ``sentiment`` (``error`` for null text)."""
    posts = valid_posts(classified, MESSAGE_KEYS)
    scored = scorer.with_scores(posts, "text", components)
    return scored.withColumn("sentiment", label_from_compound(F.col("compound")))


def processed(classified: DataFrame, scorer) -> DataFrame:
    """Every message of ``classified`` with the label of its post, if it is valid.
    Only refused messages keep their raw text."""
    valid = F.col("reason").isNull()
    return scorer.with_scores(classified, "text").withColumns(
        {"sentiment": F.when(valid, label_from_compound(F.col("compound"))), "raw": F.when(~valid, F.col("raw"))}
    )


def labelled_stream(messages: DataFrame, scorer) -> DataFrame:
    """Every valid message of a topic stream, decoded and labelled."""
    return labelled(classify(messages), scorer)


#: Tasks for each core from which a micro-batch is left as it arrives.
EVEN_ENOUGH = 4


def spread_batch(batch: DataFrame) -> DataFrame:
    """Hash-partition a micro-batch on its message key over all cores when it
    arrives in few partitions (a micro-batch is a bounded batch DataFrame).
    With slightly more partitions than cores, most cores would wait for a last few tasks.
    Hashing needs no sort to stay deterministic when a task is retried."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < EVEN_ENOUGH * cores:
        return batch.repartition(cores, "partition", "offset")
    return batch


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Processes everything the source holds now, then stops.

    Progress is checkpointed under ``checkpoint``; running again with the same
    folder resumes after the last committed micro-batch.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_until(writer: DataStreamWriter, checkpoint: str, batches: int) -> None:
    """Runs a query until that many micro-batches are complete, then stops it.

    What it has read so far is checkpointed, so a later run goes on from there.
    """
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        while not any(p.batchId >= batches - 1 and p.numInputRows for p in query.recentProgress):
            if query.awaitTermination(0.1):
                break
    finally:
        query.stop()


def run_on_interval(
    writer: DataStreamWriter, checkpoint: str, interval: str, name: str | None = None
) -> StreamingQuery:
    """Starts a query on a processing-time trigger; the caller stops it."""
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def drain(query: StreamingQuery) -> None:
    """Waits until the query has processed all input available now, then stops it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from a folder (or file) of Parquet messages."""
    from ..sources.topic import file_stream

    return file_stream(spark, path, max_files_per_trigger)
