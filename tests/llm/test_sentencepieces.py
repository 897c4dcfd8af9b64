"""Encoding and decoding equal the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from helpers_llm import SCHEMA, odd_documents
from sentencepiece import SentencePieceProcessor

from moodlens.llm.sentencepieces import PieceEncoder, encode_and_decode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def unpack(ids):
    return np.frombuffer(ids, "<i4").tolist()


def test_documents(spark, path, library):
    rows = odd_documents()
    got = encode_and_decode(spark.createDataFrame(rows, SCHEMA), path).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.decoded == library.decode(r.ids) == texts[r.doc_id]


def test_made_up_character_mixes(path, library):
    rng = random.Random(1)
    letters = " ▁\t\n\r\x85\xa0\x1c　ab'sé1-́<|\x1fthe日本😀.\x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(20))) for _ in range(5000)]
    assert [unpack(i) for i in PieceEncoder(path).encode(texts)] == library.encode(texts)


def test_long_words(path, library):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abethins é漢😀", k=4000)), "".join(rng.choices("abethins", k=4000))]
    texts += [c * n for c in (" ", "a", "é", "\n") for n in (127, 128, 129, 1000)]
    assert [unpack(i) for i in PieceEncoder(path).encode(texts)] == library.encode(texts)


def test_rounds_and_heap_merge_alike(path):
    rng = random.Random(3)
    pieces = PieceEncoder(path).pieces
    words = [pieces.symbols[[ord(c) for c in rng.choices("▁aaabeinst", k=rng.randrange(1, 60))]] for _ in range(500)]
    merged = pieces.merge_rounds(np.concatenate(words), np.array([len(w) for w in words]))
    assert [m.tolist() for m in merged] == [pieces.merge_long(w.tolist()) for w in words]


def test_any_ids_decode_as_in_the_library(path, library):
    rng = random.Random(4)
    encoder = PieceEncoder(path)
    for _ in range(3000):
        ids = [rng.randrange(32000) if rng.random() < 0.7 else rng.randrange(259) for _ in range(6)]
        assert encoder.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids)


def test_empty_table(spark, path):
    assert encode_and_decode(spark.createDataFrame([], SCHEMA), path).count() == 0
