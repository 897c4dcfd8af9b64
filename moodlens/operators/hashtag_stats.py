"""Hashtag frequencies and top-k lists.

Counting is a grouped count with map-side partial aggregation, so a hot tag
(one tag may carry a large share of all uses) is combined inside each task
before the shuffle.  Top-k is a bounded ``TakeOrderedAndProject``, never a
global sort.  ``heavy_hitters`` gives top-k in memory bounded by a parameter,
whatever the number of distinct tags.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashtags import normalize_tag

# The summary code runs in Python workers; ship it with the task so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tag_uses(df: DataFrame, col: str = "hashtags", normalize: bool = False) -> DataFrame:
    """One row per non-null element of the tag arrays (null arrays add nothing)."""
    tag = F.explode(col).alias("hashtag")
    uses = df.select(tag).where(F.col("hashtag").isNotNull())
    if normalize:
        uses = uses.select(normalize_tag(F.col("hashtag")).alias("hashtag"))
    return uses


def hashtag_counts(df: DataFrame, col: str = "hashtags", normalize: bool = False) -> DataFrame:
    return tag_uses(df, col, normalize).groupBy("hashtag").count()


def rank_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest count, ties by hashtag ascending, ranked."""
    order = [F.col("count").desc(), F.col("hashtag").asc()]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "hashtag", "count")


def top_hashtags(df: DataFrame, k: int = 10, col: str = "hashtags", normalize: bool = False) -> DataFrame:
    return rank_top(hashtag_counts(df, col, normalize), k)


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("hashtag", T.StringType()), T.StructField("count", T.LongType())]
)


def _prune(counts, capacity: int):
    """Misra-Gries step: keep at most ``capacity`` counters, lowering all by the
    (capacity+1)-th largest so each count undercounts by at most N/(capacity+1)."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summarise(capacity: int):
    import pandas as pd

    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            if "count" in pdf.columns:
                step = pdf.groupby("hashtag")["count"].sum()
            else:
                step = pdf["hashtag"].value_counts()
            summary = _prune(summary.add(step, fill_value=0).astype("int64"), capacity)
        if len(summary):
            yield pd.DataFrame({"hashtag": summary.index.astype(object), "count": summary.values.astype("int64")})

    return run


def heavy_hitters(
    uses: DataFrame, k: int = 10, capacity: int = 2048, fan_in: int = 64
) -> DataFrame:
    """Approximate top-``k`` tags with at most ``capacity`` counters per task.

    Mergeable Misra-Gries summaries (Agarwal et al., PODS 2012): each input
    partition is summarised in bounded memory, then summaries are merged in a
    tree of ``fan_in``-way steps.  Every reported count is at most
    ``N / (capacity + 1)`` below the exact count, where N is the number of tag
    uses; with the default that is under 0.0005 N.
    """
    summary = uses.select("hashtag").mapInPandas(_summarise(capacity), _SUMMARY_SCHEMA)
    parts = max(uses.rdd.getNumPartitions(), 1)
    while parts > 1:
        parts = (parts + fan_in - 1) // fan_in
        summary = summary.repartition(parts, "hashtag").mapInPandas(_summarise(capacity), _SUMMARY_SCHEMA)
    return rank_top(summary, k)
