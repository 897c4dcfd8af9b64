"""Hashtag extraction, merging and the approximate top-k against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlens.functions.hashtags import extract_hashtags
from moodlens.operators import hashtag_stats
from moodlens.plans import inputs, message_jobs, store_jobs


def py_extract(text):
    return [] if text is None else [w[1:] for w in text.split() if w.startswith("#")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_extracted_tags_match_python_split(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r["id"]: r["text"] for r in inputs.stored_posts(spark, data_dir).select("id", "text").collect()}
    got = {r["id"]: list(r["tags"]) for r in store_jobs.extract_hashtags(spark, data_dir).collect()}
    assert got == {i: py_extract(t) for i, t in texts.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_merged_tags_are_text_tags_then_sent_tags(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = {(r["partition"], r["offset"]): r for r in message_jobs.decode_posts(spark, data_dir).collect()}
    got = {(r["partition"], r["offset"]): list(r["tags"]) for r in message_jobs.merge_hashtags(spark, data_dir).collect()}
    want = {k: py_extract(r["text"]) + list(r["hashtags"] or []) for k, r in posts.items()}
    assert got == want


def test_made_up_texts_with_odd_spacing(spark):
    # Made-up texts: no-break space, tabs, a lone '#', '##', punctuation kept.
    texts = ["a #x #y", "a\u00a0#nb", "#", "##double #end.", "\t#tab\n#line", "mid#word #ok", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [list(r[0]) for r in df.select(extract_hashtags(F.col("text"))).collect()]
    assert got == [py_extract(t) for t in texts]


def check_heavy_hitters(result, uses, k, tolerance):
    exact = Counter(uses)
    n = len(uses)
    rows = result.orderBy("rank").collect()
    assert len(rows) == min(k, len(exact))
    for r in rows:
        assert abs(r["count"] - exact[r["hashtag"]]) <= tolerance * n
    ordered = sorted(exact.values(), reverse=True)
    tenth = ordered[k - 1] if len(ordered) >= k else 0
    reported = {r["hashtag"] for r in rows}
    for tag, c in exact.items():
        if c > tenth + 2 * tolerance * n:
            assert tag in reported, tag
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r["count"], r["hashtag"]) for r in rows] == sorted((-r["count"], r["hashtag"]) for r in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approximate_top_ten_within_its_stated_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    uses = [t for r in message_jobs.decode_posts(spark, data_dir).select("hashtags").collect() for t in (r[0] or []) if t is not None]
    check_heavy_hitters(message_jobs.approx_top_hashtags(spark, data_dir), uses, 10, 0.001)


def test_heavy_hitters_prune_and_merge_within_bound(spark):
    # Made-up skewed tag stream: one tag holds a third of all uses, many rare tags.
    uses = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(150)] + [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(t,) for t in uses], "hashtag string").repartition(32)
    capacity = 50
    result = hashtag_stats.heavy_hitters(df, k=5, capacity=capacity, fan_in=4)
    check_heavy_hitters(result, uses, 5, 1.0 / (capacity + 1))
    assert result.orderBy("rank").first()["hashtag"] == "hot"
