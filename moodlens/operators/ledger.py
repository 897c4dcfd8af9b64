"""Accounts of what was read from each partition of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import reaches
from .alerts import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD


def partition_counts(
    messages: DataFrame, negative: int = NEGATIVE_THRESHOLD, positive: int = POSITIVE_THRESHOLD
) -> DataFrame:
    """One row for each topic partition in a batch of labelled and refused messages.

    Gives the offsets read, the ``messages`` among them, those ``accepted``, and the
    negative and positive posts.  The alert flags judge the batch as a whole and are
    the same on all its rows; without accepted messages both are false.
    """
    counts = messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_count"),
    )
    batch = Window.partitionBy(F.lit(0))  # one row for each topic partition
    accepted = F.sum("accepted").over(batch)
    flag = lambda count, threshold: (accepted > 0) & reaches(F.sum(count).over(batch), accepted, threshold)
    return counts.withColumns(
        {"negative_alert": flag("negative_count", negative), "positive_alert": flag("positive_count", positive)}
    )
