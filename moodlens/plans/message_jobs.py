"""Jobs over the post topic: decode, score, label, store and report.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``post_messages``, ``lexicon_terms`` and ``modifier_terms`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashtags import merge_hashtags as merge_tags
from ..operators import accuracy, alerts, hashtag_stats, incidents, reports, revisions, vocabulary
from ..operators.decode import raw_event_times, rejected_messages
from ..operators.lexicon import load_lexicon as checked_lexicon
from ..operators.lexicon import validated
from ..operators.store import ORDER_COLUMNS, PostStore
from ..schemas import POST_COLUMNS
from ..session import run_dir
from ..sources import json_files
from ..sources.tables import read_table
from . import inputs


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as typed posts, keyed by (partition, offset)."""
    return inputs.decoded(spark, data_dir).drop("broker_time")


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused messages with the first reason that applies, written to a
    quarantine table and read back."""
    from ..operators.store import Quarantine

    rejects = rejected_messages(inputs.classified(spark, data_dir))
    quarantine = Quarantine(spark, run_dir(spark, "quarantine"))
    quarantine.append(rejects, writer="batch", batch=0)
    return quarantine.read()


def parse_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed event time of every object payload with a timestamp field."""
    return raw_event_times(inputs.messages(spark, data_dir))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked token-to-valence lookup; fails on a repeated token."""
    return validated(checked_lexicon(read_table(spark, data_dir, "lexicon_terms")))


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """compound and label of every valid message."""
    return inputs.labelled(spark, data_dir).select("partition", "offset", "id", "compound", "sentiment")


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """compound plus positive, negative and neutral proportions of every valid message."""
    return inputs.labelled(spark, data_dir, components=True).select(
        "partition", "offset", "compound", "pos", "neg", "neu"
    )


def merge_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags in the text followed by the sent tags, per valid message."""
    posts = inputs.decoded(spark, data_dir)
    return posts.select("partition", "offset", merge_tags(F.col("text"), F.col("hashtags")).alias("tags"))


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages per label in five-minute windows sliding by one minute."""
    return alerts.window_counts(inputs.labelled(spark, data_dir))


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows whose negative or positive share reaches its threshold."""
    return alerts.window_alerts(inputs.labelled(spark, data_dir))


def labelled_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times, labels and hashtags of every valid message, written once, for jobs that
    go over them several times: posts are then scored once."""
    path = run_dir(spark, "labelled")
    outline = inputs.labelled(spark, data_dir).select("timestamp", "broker_time", "sentiment", "hashtags")
    outline.write.parquet(path)
    return spark.read.schema(outline.schema).parquet(path)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waves of negative or positive opinion, made of the windows that raise an alert."""
    posts = labelled_outline(spark, data_dir)
    return incidents.alert_incidents(alerts.window_alerts(posts), posts)


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose alerts change once the posts that came too late are counted."""
    return revisions.alert_revisions(inputs.labelled(spark, data_dir))


def unlabelled_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the stream job stores, without labels, for jobs that need no score."""
    return inputs.stream_store_view(inputs.decoded(spark, data_dir).withColumn("sentiment", F.lit(None).cast("string")))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the stored posts that neither the lexicon nor the modifiers hold."""
    posts = unlabelled_store(spark, data_dir)
    modifiers = read_table(spark, data_dir, "modifier_terms")
    return vocabulary.lexicon_gaps(posts, load_lexicon(spark, data_dir), modifiers)


def rejected_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages were refused for each reason, from the quarantine."""
    return rejected_posts(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def search_bulk_files(spark: SparkSession, data_dir: str, index: str = "posts") -> DataFrame:
    """The stream's post store as bulk files for a search index, read back."""
    path = run_dir(spark, "bulk")
    json_files.export_bulk_files(json_files.post_documents(stream_store(spark, data_dir)), path, index)
    fields = F.from_json("document", json_files.DOCUMENT_FIELDS)
    return json_files.read_bulk_files(spark, path).select("index_name", "doc_id", fields.alias("d")).select(
        "index_name", "doc_id", "d.*"
    )


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the post store from the labelled messages and reads it back:
    one row per id, the message written last."""
    rows = inputs.write_order(inputs.labelled(spark, data_dir))
    store = PostStore(spark, run_dir(spark, "posts"))
    store.ensure()
    store.append(rows.select(*POST_COLUMNS, *ORDER_COLUMNS), writer="stream", batch=0)
    return store.read()


def stream_store(spark: SparkSession, data_dir: str, extra: tuple = ()) -> DataFrame:
    """The rows the stream job stores (one per id), computed without writing."""
    return inputs.stream_store_view(inputs.labelled(spark, data_dir), extra)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.confusion_matrix(stream_store(spark, data_dir))


def label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.label_accuracy(stream_store(spark, data_dir))


def mislabelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.mislabelled(stream_store(spark, data_dir, extra=("compound",)))


def messages_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis(stream_store(spark, data_dir))


def messages_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.live_status(stream_store(spark, data_dir))


def messages_timeline_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timeline_pivot(stream_store(spark, data_dir))


def messages_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_stats.top_hashtags(stream_store(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten tags of all valid messages in bounded memory (Misra-Gries)."""
    uses = hashtag_stats.tag_uses(inputs.decoded(spark, data_dir))
    return hashtag_stats.heavy_hitters(uses, k=10)


def compact_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stream store as one row per id partitioned by event date."""
    from ..operators.compaction import compact

    rows = inputs.write_order(inputs.labelled(spark, data_dir))
    source = PostStore(spark, run_dir(spark, "posts"))
    source.ensure()
    source.append(rows.select(*POST_COLUMNS, *ORDER_COLUMNS), writer="stream", batch=0)
    target = run_dir(spark, "posts-compacted")
    return compact(spark, source, target)


def learned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the stream store's posts with a classifier trained on the
    bulk-loaded posts' intended labels.

    The model is fitted on the stored bulk posts (text only), saved to a new
    folder under the shared folder and loaded back, so the labels come from
    the saved model that later runs reuse.
    """
    from ..operators import classifier

    model = classifier.fit(inputs.stored_posts(spark, data_dir))
    path = classifier.save_model(model, run_dir(spark, "classifier"))
    return classifier.predict(classifier.load_model(path), unlabelled_store(spark, data_dir))


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels every valid message with a user-supplied model in place of the
    built-in scorer: here the mean-valence model over the lexicon table, run
    as a pandas UDF.  The cut-offs and the error label are the fixed ones."""
    from ..operators.lexicon import lexicon_dict
    from ..operators.user_scorer import PandasModel, label_with, mean_valence_model

    model = PandasModel(mean_valence_model(lexicon_dict(read_table(spark, data_dir, "lexicon_terms"))))
    posts = inputs.decoded(spark, data_dir)
    return label_with(posts, model).select("partition", "offset", "id", "compound", "sentiment")
