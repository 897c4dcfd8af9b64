"""Packed sequences hold every id once, in order, with little padding."""

import os
from collections import defaultdict

import numpy as np
from helpers_llm import SCHEMA, library_ids, odd_documents

from moodlens.llm.packing import CAPACITY, cuts, pack

NAME = "word_bpe_49k.json"


def test_every_id_lies_in_one_piece(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], NAME)).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        parts[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    repeats = defaultdict(int)
    for doc_id, text, _ in rows:
        repeats[doc_id] += 1
    for doc_id, text, _ in rows:
        expected = library_ids(NAME, text) + [1]
        found = sorted(parts[doc_id])
        assert sum(len(ids) for _, ids, _ in found) == len(expected) * repeats[doc_id]
        assert all(ids == expected[s : s + len(ids)] and n == len(expected) for s, ids, n in found)
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= CAPACITY
    total = sum(p.length for p in pieces)
    assert len(sequences) * CAPACITY - total < 0.02 * total + CAPACITY


def test_cuts_fill_their_class():
    for tokens in [1, 5, 63, 64, 65, 682, 683, 1024, 1025, 2047, 2048, 2049, 99_999]:
        pieces = list(cuts(tokens))
        assert sum(n for _, n in pieces) == tokens
        assert all(n == CAPACITY // k for k, n in pieces[:-1]) and all(n * k <= CAPACITY for k, n in pieces)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], NAME)).count() == 0
