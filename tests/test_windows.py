"""Sliding-window counts and alerts against a plain-Python statement of the windows."""

import datetime as dt

import pytest

from moodlens.operators import alerts

EPOCH = dt.datetime(1970, 1, 1)


def python_windows(t, window_s, slide_s):
    """Starts of the sliding windows ``[start, start + window)`` holding ``t``,
    with starts aligned to the epoch in steps of ``slide``."""
    micros = (t - EPOCH) // dt.timedelta(microseconds=1)
    step, span = slide_s * 1_000_000, window_s * 1_000_000
    first = micros - micros % step
    starts = []
    s = first
    while s > micros - span:
        starts.append(s)
        s -= step
    return [EPOCH + dt.timedelta(microseconds=x) for x in starts]


def python_counts(posts, window_s, slide_s):
    out = {}
    for t, label in posts:
        if t is None:
            continue
        for s in python_windows(t, window_s, slide_s):
            key = (s, s + dt.timedelta(seconds=window_s), label)
            out[key] = out.get(key, 0) + 1
    return sorted(((*k, v) for k, v in out.items()), key=lambda r: (r[0], str(r[2])))


def python_alerts(posts, window_s, slide_s, min_count=1):
    per = {}
    for s, e, label, n in python_counts(posts, window_s, slide_s):
        c = per.setdefault((s, e), {"total": 0, "negative": 0, "positive": 0, "neutral": 0})
        c["total"] += n
        if label in c:
            c[label] += n
    out = []
    for (s, e), c in sorted(per.items()):
        neg_flag = c["negative"] * 100 >= c["total"] * alerts.NEGATIVE_THRESHOLD
        pos_flag = c["positive"] * 100 >= c["total"] * alerts.POSITIVE_THRESHOLD
        if c["total"] >= min_count and (neg_flag or pos_flag):
            out.append((s, e, c["total"], c["negative"], c["positive"], c["neutral"], neg_flag, pos_flag))
    return out


def at(text):
    return dt.datetime.fromisoformat(text)


# Made-up labelled posts: times on and just off minute boundaries, before
# 1970, a null time, a null label and an error label.
EDGE_POSTS = [
    (at("2024-03-01 10:00:00"), "negative"),
    (at("2024-03-01 10:00:00"), "negative"),
    (at("2024-03-01 10:00:59.999999"), "positive"),
    (at("2024-03-01 10:01:00"), "negative"),
    (at("2024-03-01 10:04:59.999999"), "neutral"),
    (at("2024-03-01 10:05:00"), "positive"),
    (at("2024-03-01 10:05:00"), "positive"),
    (at("2024-03-01 10:05:00"), "positive"),
    (at("2024-03-01 10:09:30"), "error"),
    (at("2024-03-01 11:00:00"), None),
    (at("1969-12-31 23:58:30"), "negative"),
    (at("1969-12-31 23:59:59.5"), "positive"),
    (None, "negative"),
]


@pytest.fixture(scope="module")
def edge_posts(spark):
    return spark.createDataFrame(EDGE_POSTS, "timestamp timestamp, sentiment string")


SIZES = {"1 minute": 60, "2 minutes": 120, "5 minutes": 300, "10 minutes": 600}


@pytest.mark.parametrize(
    "window,slide", [("5 minutes", "1 minute"), ("10 minutes", "5 minutes"), ("2 minutes", "2 minutes"), ("5 minutes", "2 minutes")]
)
def test_counts_follow_epoch_aligned_windows(spark, edge_posts, window, slide):
    got = alerts.window_counts(edge_posts, window, slide).orderBy("window_start", "sentiment").collect()
    want = python_counts(EDGE_POSTS, SIZES[window], SIZES[slide])
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], str(r[2]))) == want


@pytest.mark.parametrize("window,slide", [("5 minutes", "1 minute"), ("10 minutes", "5 minutes")])
@pytest.mark.parametrize("min_count", [1, 3])
def test_alerts_follow_epoch_aligned_windows(spark, edge_posts, window, slide, min_count):
    got = alerts.window_alerts(edge_posts, window, slide, min_count=min_count)
    cols = ["window_start", "window_end", "total_count", "negative_count", "positive_count", "neutral_count",
            "negative_alert", "positive_alert"]
    assert [tuple(r) for r in got.select(*cols).orderBy("window_start").collect()] == python_alerts(
        EDGE_POSTS, SIZES[window], SIZES[slide], min_count
    )
