"""The stream post store and the label-quality reports against plain Python.

Python picks, per id, the message written last (latest broker time, then
higher partition, then higher offset) from the decoded and labelled
messages, and counts labels on that.
"""

import os
from collections import Counter

import pandas as pd
import pytest

from moodlens.plans import message_jobs

LABELS = ("positive", "negative", "neutral")
STORE_COLUMNS = ["id", "user", "text", "hashtags", "timestamp", "location", "sentiment", "true_sentiment"]


def winners(spark, data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "post_messages.parquet"), columns=["partition", "offset", "timestamp"])
    broker = {(int(p), int(o)): t.value for p, o, t in zip(raw["partition"], raw["offset"], raw["timestamp"])}
    labels = {(r["partition"], r["offset"]): r for r in message_jobs.label_posts(spark, data_dir).collect()}
    best = {}
    for r in message_jobs.decode_posts(spark, data_dir).collect():
        key = (r["partition"], r["offset"])
        order = (broker[key], r["partition"], r["offset"])
        row = dict(r.asDict(), sentiment=labels[key]["sentiment"], compound=labels[key]["compound"])
        if r["id"] not in best or order > best[r["id"]][0]:
            best[r["id"]] = (order, row)
    return {i: row for i, (_, row) in best.items()}


def as_tuple(row):
    return tuple(list(v) if isinstance(v, list) else v for v in (row[c] for c in STORE_COLUMNS))


@pytest.fixture(scope="module", params=["small", "odd"])
def case(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, winners(spark, data_dir)


def test_store_keeps_the_message_written_last(spark, case):
    data_dir, want = case
    got = {r["id"]: as_tuple(r) for r in message_jobs.upsert_posts(spark, data_dir).collect()}
    assert got == {i: as_tuple(r) for i, r in want.items()}


def test_confusion_matrix_counts_every_stored_post(spark, case):
    data_dir, want = case
    got = {(r["true_sentiment"], r["sentiment"]): r["count"] for r in message_jobs.confusion_matrix(spark, data_dir).collect()}
    assert got == dict(Counter((r["true_sentiment"], r["sentiment"]) for r in want.values()))


def test_label_accuracy(spark, case):
    data_dir, want = case
    compared = [r for r in want.values() if r["true_sentiment"] in LABELS]
    matches = sum(1 for r in compared if r["sentiment"] == r["true_sentiment"])
    row = message_jobs.label_accuracy(spark, data_dir).first()
    assert (row["compared"], row["matches"]) == (len(compared), matches)
    assert row["accuracy"] == (matches / len(compared) if compared else None)


def test_mislabelled_posts(spark, case):
    data_dir, want = case
    expected = {
        i: (r["true_sentiment"], r["sentiment"], r["compound"])
        for i, r in want.items()
        if r["true_sentiment"] in LABELS and r["sentiment"] != r["true_sentiment"]
    }
    got = {r["id"]: (r["true_sentiment"], r["sentiment"], r["compound"]) for r in message_jobs.mislabelled_posts(spark, data_dir).collect()}
    assert got == expected
