"""Record files give back every document's ids, in order or at random."""

import os

import numpy as np
import pytest
from helpers_llm import SCHEMA, library_ids, odd_documents

from moodlens.llm.token_files import frame, read_documents, read_records, unframe, write_records

NAME = "byte_bpe_50k.json"


def test_round_trip(spark, scratch):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    files = write_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], NAME), scratch)
    got = sorted(read_documents(scratch, files).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts, start = {r[0]: r[1] for r in rows}, 0
    for r in got:
        assert r.start == start
        assert np.frombuffer(r.ids, "<u4").tolist() == library_ids(NAME, texts[r.doc_id]) + [0]
        start += len(r.ids) // 4


def test_reads_in_any_order(spark, scratch):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    files = write_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], NAME), scratch)
    part = files.orderBy("part").first()
    every = list(read_records(scratch, part.part))
    order = list(range(part.records))[::-2]
    for i, (doc_id, ids) in zip(order, read_records(scratch, part.part, order), strict=True):
        assert every[i][0] == doc_id and every[i][1].tolist() == ids.tolist()


def test_damage_is_found():
    record = frame(b"some payload")
    assert unframe(b"xx" + record, 2) == b"some payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
    with pytest.raises(ValueError):
        unframe(record[:-1])


def test_empty_table(spark, scratch):
    files = write_records(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], NAME), scratch)
    assert read_documents(scratch, files).count() == 0
