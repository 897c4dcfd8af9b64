"""Shared inputs of the jobs: typed tables and the derived views they build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import label_from_compound
from ..operators.decode import classify_messages, valid_posts
from ..operators.lexicon import lexicon_scorer
from ..operators.store import latest_per_id, message_order
from ..schemas import POST_COLUMNS
from ..session import use_utc
from ..sources.tables import read_table

MESSAGE_KEYS = ("partition", "offset", "broker_time")


def spread(df: DataFrame, keys: tuple = ()) -> DataFrame:
    """Spreads ``df`` over the cluster when it arrives in fewer partitions than
    there are cores (a single large row group reads as one task).

    ``df`` is a plain scan: counting the partitions of a plan with a shuffle would
    run the shuffle.  With ``keys`` the rows are hash-partitioned on them, which needs no sort
    to stay deterministic on retry; otherwise they are dealt round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages with the broker time renamed to ``broker_time``."""
    use_utc(spark)
    return read_table(spark, data_dir, "post_messages").withColumnRenamed("timestamp", "broker_time")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its decoded fields and reject reason; the raw
    messages are spread first so parsing runs on every core."""
    return classify_messages(spread(messages(spark, data_dir), ("partition", "offset")), MESSAGE_KEYS)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts with ``partition, offset, broker_time``."""
    return valid_posts(classified(spark, data_dir), MESSAGE_KEYS)


def scorer(spark: SparkSession, data_dir: str):
    return lexicon_scorer(read_table(spark, data_dir, "lexicon_terms"), read_table(spark, data_dir, "modifier_terms"))


def label(posts: DataFrame, scorer_, components: bool = False) -> DataFrame:
    """Adds ``compound`` (and parts) and ``sentiment`` to posts with ``text``."""
    scored = scorer_.with_scores(posts, "text", components)
    return scored.withColumn("sentiment", label_from_compound(F.col("compound")))


def labelled(spark: SparkSession, data_dir: str, components: bool = False) -> DataFrame:
    """Every valid message, decoded and labelled."""
    return label(decoded(spark, data_dir), scorer(spark, data_dir), components)


def write_order(df: DataFrame) -> DataFrame:
    """The stream store's write-order key: broker time, partition, offset."""
    return df.withColumns(message_order())


def stream_store_view(labelled_messages: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per id, the message written last (what the stream job stores)."""
    order = [F.col("broker_time"), F.col("partition"), F.col("offset")]
    return latest_per_id(labelled_messages, order, columns=POST_COLUMNS + list(extra))


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "loaded_posts")


def stored_view(loaded_posts: DataFrame) -> DataFrame:
    """One row per id from a bulk load: the row of its largest load batch."""
    return latest_per_id(loaded_posts, [F.col("load_batch")])


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store after a reset bulk load of ``loaded_posts``."""
    return stored_view(loaded(spark, data_dir))


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "alert_log")
