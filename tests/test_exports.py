"""Exports of posts: JSON arrays, documents and bulk files, read back and replaced."""

import glob
import json
import os

import pytest

from moodlens.plans import message_jobs, store_jobs
from moodlens.schemas import POST_COLUMNS, POST_SCHEMA
from moodlens.sources import json_files

from helpers import rows


def iso(time):
    return time.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if time else None


def as_object(row):
    return row.asDict() | {"timestamp": iso(row.timestamp)}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_json_arrays_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = store_jobs.scan_json_array(spark, data_dir)
    assert got.columns == POST_COLUMNS and rows(got) == rows(store_jobs.direct_load_posts(spark, data_dir))


@pytest.mark.parametrize("files", [1, 4])
def test_each_task_writes_one_array(spark, tiny, scratch, files):
    stored = store_jobs.direct_load_posts(spark, tiny)
    json_files.write_json_arrays(stored.repartition(files), f"{scratch}/out")
    arrays = [json.load(open(p, encoding="utf-8")) for p in glob.glob(f"{scratch}/out/part-*")]
    assert len(arrays) == files and all(arrays)
    assert rows(json_files.read_json_array(spark, f"{scratch}/out")) == rows(stored)


def test_unknown_fields_are_dropped_and_missing_ones_null(spark, scratch):
    # A made-up file for the test: an extra field, missing fields and a non-ASCII text.
    with open(f"{scratch}/posts.json", "w", encoding="utf-8") as f:
        f.write('[\n{"id": "1", "text": "été ☀", "extra": 5, "timestamp": "2024-01-02T03:04:05.123456Z"},\n')
        f.write('{"id": "2", "hashtags": ["a", "b"], "sentiment": "positive"}\n]\n')
    got = {r["id"]: r for r in json_files.read_json_array(spark, f"{scratch}/posts.json").collect()}
    assert got["1"]["text"] == "été ☀" and got["1"]["user"] is None
    assert str(got["1"]["timestamp"]) == "2024-01-02 03:04:05.123456"
    assert got["2"]["hashtags"] == ["a", "b"] and got["2"]["text"] is None


def test_empty_json_array(spark, scratch):
    json_files.write_json_arrays(spark.createDataFrame([], POST_SCHEMA), f"{scratch}/out")
    assert json_files.read_json_array(spark, f"{scratch}/out").count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.doc_id: json.loads(r.document) for r in store_jobs.bulk_documents(spark, data_dir).collect()}
    assert got == {r.id: as_object(r) for r in store_jobs.direct_load_posts(spark, data_dir).collect()}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_bulk_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = message_jobs.search_bulk_files(spark, data_dir, index="i").collect()
    want = {r.id: as_object(r) for r in message_jobs.upsert_posts(spark, data_dir).collect()}
    assert len(got) == len(want)
    for r in got:
        assert r.index_name == "i" and r.doc_id == r.id
        assert {c: r[c] for c in POST_COLUMNS} == want[r.id]


def test_bulk_lines_are_pairs_and_survive_splits(spark, scratch):
    # Made-up texts with line ends, quotes and what looks like an action.
    texts = ["a\nb\r\n", '{"index":{"_id":"x"}}', '\n{"index":', "\u2028é\\n", "", None] * 40
    posts = spark.createDataFrame([(str(i), "u", t, None, None, None, None, None) for i, t in enumerate(texts)], POST_SCHEMA)
    json_files.export_bulk_files(json_files.post_documents(posts).coalesce(2), f"{scratch}/bulk", "posts")
    seen = {}
    for path in glob.glob(f"{scratch}/bulk/export=1/part-*"):
        lines = open(path, encoding="utf-8", newline="\n").read().split("\n")[:-1]
        for action, document in zip(lines[::2], lines[1::2]):
            seen[json.loads(action)["index"]["_id"]] = json.loads(document)["text"]
    assert seen == {str(i): t for i, t in enumerate(texts)}
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("97", "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            got = json_files.read_bulk_files(spark, f"{scratch}/bulk")
            assert {r.doc_id: json.loads(r.document)["text"] for r in got.collect()} == seen and got.count() == len(seen)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", default)
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_new_export_replaces_the_earlier_one(spark, tiny, scratch):
    documents = json_files.post_documents(store_jobs.direct_load_posts(spark, tiny))
    for export, read in (
        (json_files.export_documents, json_files.read_documents),
        (lambda d, p: json_files.export_bulk_files(d, p, "posts"), json_files.read_bulk_files),
    ):
        path = f"{scratch}/{export.__name__}"
        export(documents, path)
        first = rows(read(spark, path))
        export(documents, path)
        assert rows(read(spark, path)) == first and len(first) == documents.count()
        export(documents.limit(3), path)
        assert read(spark, path).count() == 3
        # An export that did not finish is passed over.
        os.makedirs(f"{path}/export=9")
        assert read(spark, path).count() == 3
    with pytest.raises(FileNotFoundError):
        json_files.read_documents(spark, f"{scratch}/none")
