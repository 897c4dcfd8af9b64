"""Words of posts that the scorer does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import tokens
from ..schemas import LABELS


def word_uses(posts: DataFrame) -> DataFrame:
    """One row for each word of each post, as the scorer reads words, with the post's
    intended label.  ``first`` marks one use of each word in a post, so posts can be
    counted in the same pass as uses."""
    words = F.array_sort(F.filter(F.transform(tokens(F.col("text")), F.lower), lambda w: w != ""))
    marked = lambda ws: F.transform(
        ws, lambda w, i: F.struct(w.alias("word"), F.coalesce(F.get(ws, i - 1) != w, F.lit(True)).alias("first"))
    )
    sorted_words = posts.select("true_sentiment", words.alias("words"))
    return sorted_words.select("true_sentiment", F.inline(marked(F.col("words"))))


def lexicon_gaps(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every word that neither term table holds, however rare.

    For each word: ``occurrences``, the ``posts`` that contain it, and how many of
    those are meant to be positive, negative and neutral.  Hashtags are left out.
    Words are counted before they meet the term tables, so a word that fills a third
    of all posts is one row by then.
    """
    counts = word_uses(posts).where(~F.startswith("word", F.lit("#"))).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("first").alias("posts"),
        *[F.count_if(F.col("first") & (F.col("true_sentiment") == label)).alias(f"{label}_posts") for label in LABELS],
    )
    known = lexicon.select("token").union(modifiers.select("token"))
    unknown = counts.join(known, counts["word"] == known["token"], "left_anti")
    return unknown.select("word", "occurrences", "posts", "positive_posts", "negative_posts", "neutral_posts")
