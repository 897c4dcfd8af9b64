"""What late posts change: alert windows judged live and again with every post.

A post has two times.  Its event time decides which windows it belongs to.  The time
at which the broker took it decides whether a live alert could still count it there:
a window is judged once the lateness limit after its end has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import reaches
from .alerts import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, SLIDE, WATERMARK, WINDOW, sliding_window


def alert_revisions(
    posts: DataFrame,
    lateness: str = WATERMARK,
    window: str = WINDOW,
    slide: str = SLIDE,
    negative: int = NEGATIVE_THRESHOLD,
    positive: int = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Windows in which an alert flag differs between the live and the final count.

    ``posts`` have ``timestamp`` (event time), ``broker_time`` and ``sentiment``.  A
    post is on time for a window when the broker took it less than ``lateness`` after
    the window's end, so it can be late for one of its windows and not for the next.
    A window without posts on time has no live alert.
    """
    placed = posts.select("broker_time", "sentiment", sliding_window(F.col("timestamp"), window, slide).alias("w"))
    on_time = F.col("broker_time") < F.col("w.end") + F.expr(f"interval {lateness}")
    sides = {"live": F.coalesce(on_time, F.lit(False)), "final": F.lit(True)}
    labels = {"negative": negative, "positive": positive}
    counts = placed.groupBy("w").agg(
        *[F.count_if(counted).alias(f"{side}_count") for side, counted in sides.items()],
        *[
            F.count_if(counted & (F.col("sentiment") == label)).alias(f"{side}_{label}")
            for side, counted in sides.items()
            for label in labels
        ],
    )
    flags = {
        f"{side}_{label}_alert": (F.col(f"{side}_count") > 0)
        & reaches(F.col(f"{side}_{label}"), F.col(f"{side}_count"), threshold)
        for label, threshold in labels.items()
        for side in sides
    }
    changed = [F.col(f"live_{label}_alert") != F.col(f"final_{label}_alert") for label in labels]
    return (
        counts.withColumns(flags)
        .where(changed[0] | changed[1])
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "live_count", "final_count", *flags)
    )
