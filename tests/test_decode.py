"""Message decoding against a plain-Python decoder of the same rules.

The Python decoder reads each payload with ``json``: an object whose text
fields hold strings or numbers (kept as written), whose ``hashtags`` is absent,
null or an array of strings, whose ``id`` is a non-empty string and whose ``timestamp`` is a full ISO-8601 date and time.
"""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from moodlens.operators.decode import BAD_JSON, BAD_TIME, NO_ID, classify_messages
from moodlens.plans import message_jobs

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")
TEXT_FIELDS = ["id", "user", "text", "timestamp", "location", "true_sentiment"]


class Raw(str):
    """A JSON number kept as the text it was written with."""


def parse_time(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def py_decode(value):
    """(reason, fields) of one message value by the decoding rules."""
    if value is None:
        return BAD_JSON, None
    text = bytes(value).decode("utf-8", errors="replace")
    if not text.strip():
        return BAD_JSON, None
    try:
        obj = json.loads(text, parse_int=Raw, parse_float=Raw)
    except ValueError:
        return BAD_JSON, None
    if not isinstance(obj, dict):
        return BAD_JSON, None
    tags = obj.get("hashtags")
    if tags is not None and not isinstance(tags, list):
        return BAD_JSON, None
    if any(t is not None and (isinstance(t, Raw) or not isinstance(t, str)) for t in tags or []):
        return BAD_JSON, None
    fields = {f: obj.get(f) for f in TEXT_FIELDS}
    if any(v is not None and not isinstance(v, str) for v in fields.values()):
        return BAD_JSON, None
    fields["hashtags"] = tags
    if not fields["id"]:
        return NO_ID, None
    fields["timestamp"] = parse_time(fields["timestamp"])
    if fields["timestamp"] is None:
        return BAD_TIME, None
    return None, fields


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_valid_posts_match_the_python_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs = pd.read_parquet(os.path.join(data_dir, "post_messages.parquet"), columns=["partition", "offset", "value"])
    want = {}
    for p, o, v in zip(msgs["partition"], msgs["offset"], msgs["value"]):
        reason, fields = py_decode(v)
        if reason is None:
            want[(int(p), int(o))] = fields
    got = {(r["partition"], r["offset"]): r for r in message_jobs.decode_posts(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, fields in want.items():
        row = got[key]
        for f in ["id", "user", "text", "location", "true_sentiment", "timestamp"]:
            assert row[f] == fields[f], (key, f)
        assert (None if row["hashtags"] is None else list(row["hashtags"])) == fields["hashtags"], key


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reject_reasons_match_the_python_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs = pd.read_parquet(os.path.join(data_dir, "post_messages.parquet"), columns=["partition", "offset", "value"])
    want = {}
    for p, o, v in zip(msgs["partition"], msgs["offset"], msgs["value"]):
        reason, _ = py_decode(v)
        if reason is not None:
            want[(int(p), int(o))] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in message_jobs.rejected_posts(spark, data_dir).collect()}
    assert got == want


def test_text_around_the_object_is_refused(spark):
    # Messages made up for this test.
    one = '{"id": "a", "timestamp": "2024-05-01T10:00:00Z"}'
    good = [one, f" {one}\n"]
    bad = [f"{one} x", one + one, f"{one},{one}", one + "}", one + "]", f'{one},"q":1', f"[{one}]", "null", " ", one[:-1]]
    messages = spark.createDataFrame(
        [(0, i, p.encode()) for i, p in enumerate(good + bad)], "partition int, offset long, value binary"
    )
    got = [r["reason"] for r in classify_messages(messages).orderBy("offset").collect()]
    assert got == [None] * len(good) + [BAD_JSON] * len(bad)


def test_fields_of_the_wrong_type_are_refused(spark):
    # Messages made up for this test.
    time = '"timestamp": "2024-05-01T10:00:00Z"'
    good = [
        '{"id": 7, "user": 1.5, "text": null, "hashtags": null, %s}',
        '{"id": "[a]", "user": "true", "text": "{\\"a\\": 1}", "hashtags": ["2024", "[x]", null], %s}',
        '{"id": "a", "hashtags": [], "more": [{"x": [{}]}], "text": "}] ,", %s}',
        '{"id": "a", "hashtags": ["1", null], "more": {"id": [1]}, %s}',
    ]
    bad = [
        '{"id": {"a": 1}, %s}', '{"id": ["a"], %s}', '{"id": "a", "text": {"b": "c"}, %s}', '{"id": "a", "user": [], %s}',
        '{"id": "a", "text": true, %s}', '{"id": "a", "hashtags": [1], %s}', '{"id": "a", "hashtags": ["b", 2], %s}',
        '{"id": "a", "hashtags": [{"b": 1}], %s}', '{"id": "a", "hashtags": [["b"]], %s}', '{"id": "a", "hashtags": {}, %s}',
        '{"id": "a", "hashtags": [false], %s}', '{"id": "a", %s}],"x":[{}', '{"id": "a", %s} ] , "message":[{}',
    ]
    payloads = [p % time for p in good + bad]
    messages = spark.createDataFrame(
        [(0, i, p.encode()) for i, p in enumerate(payloads)], "partition int, offset long, value binary"
    )
    got = classify_messages(messages).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [None] * len(good) + [BAD_JSON] * len(bad)
    assert [r["reason"] for r in got] == [py_decode(p.encode())[0] for p in payloads]
    assert (got[0]["id"], got[0]["user"]) == ("7", "1.5")


def test_lenient_json_and_trailing_newlines_are_refused(spark):
    # Messages made up for this test.
    payloads = [
        '{"id": "a", "timestamp": "2024-05-01T10:00:00Z"}',
        "{'id': 'a', 'timestamp': '2024-05-01T10:00:00Z'}",
        '{"id": "a", "timestamp": "2024-05-01T10:00:00Z\\n"}',
        '{"id": "a", "timestamp": "2024-05-01T10:00:00\\n"}',
    ]
    messages = spark.createDataFrame(
        [(0, i, p.encode()) for i, p in enumerate(payloads)], "partition int, offset long, value binary"
    )
    got = {r["offset"]: r["reason"] for r in classify_messages(messages).collect()}
    assert got == {0: None, 1: BAD_JSON, 2: BAD_TIME, 3: BAD_TIME}
