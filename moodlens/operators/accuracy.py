"""Label quality against the intended labels carried with each post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LABELS


def confusion_matrix(posts: DataFrame) -> DataFrame:
    """Count per observed (true_sentiment, sentiment) pair, exact strings."""
    return posts.groupBy("true_sentiment", "sentiment").count()


def label_accuracy(posts: DataFrame, predicted: str = "sentiment") -> DataFrame:
    """Rows with a known truth, how many match, and the ratio (null for none)."""
    truth = F.col("true_sentiment")
    known = truth.isin(*LABELS)
    counts = posts.agg(
        F.count_if(known).alias("compared"),
        F.count_if(known & (F.col(predicted) == truth)).alias("matches"),
    )
    return counts.withColumn("accuracy", F.try_divide(F.col("matches").cast("double"), F.col("compared").cast("double")))


def mislabelled(posts: DataFrame) -> DataFrame:
    """Posts with a known truth whose label differs from it (error included)."""
    truth = F.col("true_sentiment")
    return posts.where(truth.isin(*LABELS) & ~F.col("sentiment").eqNullSafe(truth)).select(
        "id", "true_sentiment", "sentiment", "compound"
    )
