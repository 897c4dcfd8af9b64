"""Incidents and revised alerts against plain-Python statements of both."""

import datetime as dt
from collections import Counter

import pytest

from moodlens.operators import alerts
from moodlens.operators.incidents import alert_incidents
from moodlens.plans import inputs, message_jobs

MINUTE = dt.timedelta(minutes=1)


def windows_of(time):
    """The five-minute windows that hold ``time``, one for each minute."""
    first = time.replace(second=0, microsecond=0)
    return [(first - i * MINUTE, first + (5 - i) * MINUTE) for i in range(5)]


def flags(labels):
    """Negative and positive flag of a window's labels."""
    n = len(labels)
    return tuple(n > 0 and 100 * labels.count(kind) >= limit * n for kind, limit in (("negative", 60), ("positive", 80)))


def plain_incidents(posts):
    windows = {}
    for time, label, _ in posts:
        for window in windows_of(time):
            windows.setdefault(window, []).append(label)
    out = []
    for at, kind in enumerate(("negative", "positive")):
        merged = []
        for (start, end), labels in sorted(windows.items()):
            if flags(labels)[at]:
                share = 100 * labels.count(kind) / len(labels)
                if merged and start <= merged[-1][1]:
                    merged[-1] = [merged[-1][0], end, merged[-1][2] + 1, max(merged[-1][3], share)]
                else:
                    merged.append([start, end, 1, share])
        for start, end, count, peak in merged:
            inside = [p for p in posts if start <= p[0] < end]
            own = [p for p in inside if p[1] == kind]
            tags = Counter(t for _, _, tags in own for t in tags or [] if t is not None)
            top = min(tags, key=lambda t: (-tags[t], t), default=None)
            out.append((kind, start, end, count, round(peak, 9), len(inside), len(own), top))
    return sorted(out)


def rows_of(df):
    return sorted((r[0], r[1], r[2], r[3], round(r[4], 9), *r[5:]) for r in df.collect())


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_incidents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = inputs.labelled(spark, data_dir).select("timestamp", "sentiment", "hashtags").collect()
    got = rows_of(message_jobs.alert_incidents(spark, data_dir))
    assert got and got == plain_incidents([tuple(p) for p in posts])
    for a, b in zip(got, got[1:]):
        assert a[0] != b[0] or a[2] < b[1]


def test_windows_that_touch_join_and_gaps_part(spark):
    # Made-up posts: alone they flag [10:00, 10:09); the third is one minute too far to touch.
    at = lambda minute: dt.datetime(2024, 3, 1, 10, minute, 30)
    posts = [(at(4), "negative", None), (at(13), "negative", ["b", None, "a"]), (at(23), "negative", []), (at(23), "error", ["x"])]
    posts += [(at(33), "negative", ["Z", "a"]), (at(33), "negative", ["Z"])]
    df = spark.createDataFrame(posts, "timestamp timestamp, sentiment string, hashtags array<string>")
    got = rows_of(alert_incidents(alerts.window_alerts(df), df))
    assert got == plain_incidents(posts)
    assert [(r[1].minute, r[2].minute, r[3], r[5], r[7]) for r in got] == [(0, 18, 10, 2, "a"), (29, 38, 5, 2, "Z")]


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
def test_revisions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    windows = {}
    for r in inputs.labelled(spark, data_dir).select("timestamp", "broker_time", "sentiment").collect():
        for start, end in windows_of(r.timestamp):
            live, final = windows.setdefault((start, end), ([], []))
            final.append(r.sentiment)
            if r.broker_time < end + 10 * MINUTE:
                live.append(r.sentiment)
    want = []
    for (start, end), (live, final) in sorted(windows.items()):
        (ln, lp), (fn, fp) = flags(live), flags(final)
        if (ln, lp) != (fn, fp):
            want.append((start, end, len(live), len(final), ln, fn, lp, fp))
    got = sorted(tuple(r) for r in message_jobs.alert_revisions(spark, data_dir).collect())
    assert got and got == want
    final = {r.window_start: (r.negative_alert, r.positive_alert) for r in message_jobs.window_alerts(spark, data_dir).collect()}
    assert all(final.get(r[0], (False, False)) == (r[5], r[7]) for r in got)
