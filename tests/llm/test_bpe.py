"""Encoding equals the tokenizers library, and decoding gives the text back."""

import os
import random

import numpy as np
import pytest
from helpers_llm import SCHEMA, library, library_ids, odd_documents

from moodlens.llm.bpe import Bpe, TextEncoder, encode_and_decode

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], NAME)


def test_documents(spark, path):
    rows = odd_documents()
    got = encode_and_decode(spark.createDataFrame(rows, SCHEMA), path).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library_ids(NAME, texts[r.doc_id])
        assert r.decoded == library(NAME).decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_words_that_fail_the_check_are_merged(path):
    rng = random.Random(2)
    bpe = Bpe(path)
    parts = [t for t in bpe.bytes if 0 < len(t) < 5]
    words = [b"".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(5000)] + [b"a" * n for n in range(1, 40)]
    exact = [bpe.merge(w) for w in words]
    assert bpe.encode_words(words) == exact
    assert 0 < sum(bpe.propose(w) != e for w, e in zip(words, exact)) < len(words)


def test_short_and_long_words_merge_alike(path):
    rng = random.Random(3)
    bpe = Bpe(path)
    for _ in range(500):
        word = bytes(rng.choices(b"aaabeinst .-", k=rng.randrange(1, 200)))
        parts = [bpe.ids[bytes([b])] for b in word]
        assert bpe._merge_pairs(parts[:]) == bpe._merge_passes(parts[:])


def test_odd_white_space(path):
    rng = random.Random(1)
    letters = " \t\n\x85 \x1c　ab'sé1-́<|᠎​\x1f"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 14))) for _ in range(5000)]
    expected = [library_ids(NAME, t) for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in TextEncoder(path).encode(texts)] == expected


def test_empty_table(spark, path):
    assert encode_and_decode(spark.createDataFrame([], SCHEMA), path).count() == 0
