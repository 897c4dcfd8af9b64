"""The post topic: read as a batch or a stream, and publish posts to it.

With a Kafka connector on the class path the topic is read with
``format("kafka")``; without one, a folder of Parquet files with the same
columns (``key, value, topic, partition, offset, timestamp, timestampType``)
stands in for it.  Both give the same DataFrame, so the decode and scoring
steps do not care which is used.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import ISO_UTC_FORMAT
from ..schemas import MESSAGE_SCHEMA

TOPIC = "social-posts"
PUBLISHED_FIELDS = ["id", "user", "text", "hashtags", "timestamp", "location", "true_sentiment"]
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_UTC_FORMAT, "timeZone": "UTC"}


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream from a Kafka broker (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, spread: bool = True) -> DataFrame:
    """The topic as a stream from Parquet message files, oldest file first.

    ``path`` is a folder of message files, or one message file: the stream
    source watches folders, so a single file is read as its folder filtered
    to that file name.  A file is read by as many tasks as it has row groups,
    so with ``spread`` a topic of fewer files than cores is hash-partitioned
    on its message key before any parsing, letting every core decode and
    score.  (A Kafka topic gets the same through ``minPartitions``, with no
    shuffle.)
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = 0
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        reader = reader.option("pathGlobFilter", jvm_path.getName())
        path = jvm_path.getParent().toString()
        files = 1
    elif fs.exists(jvm_path):
        files = sum(1 for st in fs.listStatus(jvm_path) if st.isFile() and st.getPath().getName().endswith(".parquet"))
    stream = reader.parquet(path).select(*MESSAGE_SCHEMA.names)
    cores = spark.sparkContext.defaultParallelism
    if spread and files < cores:
        stream = stream.repartition(cores, "partition", "offset")
    return stream


def write_segments(messages: DataFrame, path: str, size: int) -> None:
    """Writes a topic's messages as log segments that a stream can take one by one.

    A file holds up to ``size`` neighbouring offsets of every topic partition.  All
    files are written in one pass, then dated in offset order.  ``file_stream`` takes
    the oldest files first, so with ``max_files_per_trigger`` a micro-batch has a
    bounded size and every partition is read in offset order, however the files are
    dealt to micro-batches.  ``path`` must be on a file system that keeps the dates
    it is given, as HDFS and local folders do.
    """
    segment = F.floor(F.col("offset") / F.lit(size)).cast("long")
    numbered = messages.withColumn("segment", segment).repartition("segment")
    numbered.sortWithinPartitions("segment", "partition", "offset").write.partitionBy("segment").parquet(path)
    spark = messages.sparkSession
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/segment=*/*.parquet")
    fs = files.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.globStatus(files)]
    found.sort(key=lambda file: int(file.getParent().getName().partition("=")[2]))
    newest = int(time.time()) * 1000
    for age, file in enumerate(reversed(found)):
        fs.setTimes(file, newest - 1000 * age, -1)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The topic's messages as a batch from Parquet message files."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def encode_posts(posts: DataFrame) -> DataFrame:
    """Posts as unkeyed UTF-8 JSON messages: ``key`` null, ``value`` the bytes.

    Nulls are kept as JSON null and times are ISO-8601 UTC with six fraction
    digits and ``Z``; ``sentiment`` and any other column are not sent.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in PUBLISHED_FIELDS]), JSON_OPTIONS)
    return posts.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def publish_to_files(messages: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Writes encoded messages as a topic folder, one partition per task.

    Offsets are numbered from 0 in each partition, in row order, and the
    broker time is the time of the write.
    """
    part = F.spark_partition_id()
    # monotonically_increasing_id is (partition << 33) + row index in the partition.
    offset = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    numbered = messages.select("key", "value", part.alias("partition"), offset.alias("offset"))
    numbered.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.mode("errorifexists").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Sends encoded messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .save()
    )
