"""Backfill of everything that a topic still holds, in one batch run.

A stream that starts at the latest offset never sees older messages.  The backfill
fills the same stores from them and says where in each partition a stream can go on.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as alert_ops
from ..operators.ledger import partition_counts
from ..operators.store import ORDER_COLUMNS, AlertStore, PostStore, Quarantine, message_order
from ..schemas import POST_COLUMNS
from ..session import run_dir
from ..sources.topic import TOPIC
from ..streaming.pipeline import processed, rejects
from . import inputs

WRITER = "backfill"


def run_backfill(classified: DataFrame, scorer, posts: PostStore, quarantine: Quarantine, alerts: AlertStore) -> DataFrame:
    """Fills the three stores from decoded messages and accounts for every message.

    Valid posts go to the post store, refused messages to the quarantine, and an
    alert for each flagged sliding window to the alert store.  All are written under
    one name, and a repeated run replaces its own rows, so it changes no store.

    Returns one row for each topic partition: its ``messages``, those ``accepted`` and
    ``rejected``, the accepted ones that are ``stored`` as the last version of their
    post or ``superseded``, and the ``next_offset`` at which a stream takes over.

    Messages are decoded and labelled once and written; everything else reads that.
    """
    spark = posts.spark
    path = run_dir(spark, "backfill")
    labelled = processed(classified, scorer)
    labelled.write.parquet(path)
    labelled = spark.read.schema(labelled.schema).parquet(path)
    valid = labelled.where(F.col("reason").isNull())

    posts.ensure()
    ordered = valid.withColumns(message_order())
    posts.append(ordered.select(*POST_COLUMNS, *ORDER_COLUMNS), WRITER, 0, replace=True)
    quarantine.append(rejects(labelled), WRITER, 0, replace=True)
    alerts.ensure()
    windows = alert_ops.window_alerts(valid)
    key = F.concat(F.lit("window="), F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss"))
    raised = windows.select(key.alias("alert_key"), F.col("window_end").alias("timestamp"), *alert_ops.FIGURES)
    alerts.append(raised, WRITER, 0, replace=True)

    last = ordered.groupBy("id").agg(F.max(F.struct("_ts", "_part", "_seq"))["_part"].alias("partition"))
    stored = last.groupBy("partition").agg(F.count(F.lit(1)).alias("kept"))
    kept = F.coalesce("kept", F.lit(0))
    return partition_counts(labelled).join(stored, "partition", "left").select(
        "partition",
        "messages",
        "accepted",
        (F.col("messages") - F.col("accepted")).alias("rejected"),
        kept.alias("stored"),
        (F.col("accepted") - kept).alias("superseded"),
        (F.col("last_offset") + 1).alias("next_offset"),
    )


def starting_offsets(report: DataFrame, topic: str = TOPIC) -> str:
    """The offsets of a backfill report as a Kafka stream takes them to start from.
    There is one row for each topic partition."""
    return json.dumps({topic: {str(r["partition"]): r["next_offset"] for r in report.collect()}})


def backfill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills new stores from the whole topic and accounts for its messages."""
    root = run_dir(spark, "backfill-stores")
    return run_backfill(
        inputs.classified(spark, data_dir),
        inputs.scorer(spark, data_dir),
        PostStore(spark, f"{root}/posts"),
        Quarantine(spark, f"{root}/quarantine"),
        AlertStore(spark, f"{root}/alerts"),
    )
