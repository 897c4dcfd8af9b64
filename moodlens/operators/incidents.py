"""Incidents: waves of negative or positive opinion made of overlapping alert windows.

Alert windows start on every minute, so one burst of angry posts raises a whole
series of them.  An incident joins the windows of a kind that overlap or touch and
adds what happened between its first and last minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .alerts import SLIDE

KINDS = ("negative", "positive")


def merged_windows(alerts: DataFrame) -> DataFrame:
    """Stretches of time covered without a gap by flagged windows of one kind.

    A window opens a new stretch when it starts after every earlier window of its
    kind has ended.  There is at most one window for each slide, whatever the number
    of posts, so a kind's windows are few: half a million for a year of minutes.
    """
    flags = [
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_pct").alias("pct"), F.col(f"{kind}_alert").alias("raised"))
        for kind in KINDS
    ]
    flagged = alerts.select("window_start", "window_end", F.inline(F.array(*flags))).where("raised")
    in_order = Window.partitionBy("kind").orderBy("window_start")
    earlier = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("window_start") > F.col("covered_until"), F.lit(True)).cast("int")
    return (
        flagged.withColumn("covered_until", earlier)
        .withColumn("number", F.sum(opens).over(in_order))
        .groupBy("kind", "number")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.count(F.lit(1)).alias("windows"),
            F.max("pct").alias("peak_pct"),
        )
        .drop("number")
    )


def alert_incidents(alerts: DataFrame, posts: DataFrame, slide: str = SLIDE) -> DataFrame:
    """Incidents with the posts that fall into them, each post counted once.

    ``alerts`` are windows with shares and flags, starting at multiples of ``slide``;
    ``posts`` have ``timestamp``, ``sentiment`` and ``hashtags``.  ``kind_count``
    counts the posts with the incident's own label, and ``top_hashtag`` is their most
    frequent tag (ties go to the first in code-point order).

    Posts are counted per slot of one slide before they meet the incidents, which
    cover whole slots.  So the join is an equality on the slot between two small
    tables, and neither a burst nor a popular tag reaches one task row by row.
    """
    found = merged_windows(alerts)
    last_slot = F.col("incident_end") - F.expr(f"interval {slide}")
    slots = F.explode(F.sequence("incident_start", last_slot, F.expr(f"interval {slide}"))).alias("slot")
    covered = found.select("kind", "incident_start", slots)

    slotted = posts.select(F.window("timestamp", slide).start.alias("slot"), "sentiment", "hashtags")
    per_slot = slotted.groupBy("slot").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("sentiment") == kind).alias(kind) for kind in KINDS]
    )
    own = F.when(F.col("kind") == "negative", F.col("negative")).otherwise(F.col("positive"))
    totals = covered.join(per_slot, "slot").groupBy("kind", "incident_start").agg(
        F.sum("total").alias("total_count"), F.sum(own).alias("kind_count")
    )

    labelled = slotted.where(F.col("sentiment").isin(*KINDS))
    tags = labelled.select("slot", F.col("sentiment").alias("kind"), F.explode("hashtags").alias("hashtag"))
    tag_counts = tags.where(F.col("hashtag").isNotNull()).groupBy("slot", "kind", "hashtag").count()
    per_incident = (
        covered.join(tag_counts, ["slot", "kind"])
        .groupBy("kind", "incident_start", "hashtag")
        .agg(F.sum("count").alias("uses"))
    )
    leading = per_incident.groupBy("kind", "incident_start").agg(
        F.min(F.struct(-F.col("uses"), F.col("hashtag").alias("hashtag")))["hashtag"].alias("top_hashtag")
    )
    return (
        found.join(totals, ["kind", "incident_start"])
        .join(leading, ["kind", "incident_start"], "left")
        .select(
            "kind", "incident_start", "incident_end", "windows", "peak_pct", "total_count", "kind_count", "top_hashtag"
        )
    )
