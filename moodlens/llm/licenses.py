"""License notices in texts, by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words.  A block matches a template if it
holds at least THRESHOLD of the template's distinct words.  Words are ordered by
how many documents hold them, the rarest first.  A match must then share one of
the template's first words, its prefix, so only blocks around such rare words are
looked at.  Of those, blocks with too few template words, or with too few left
after the first shared one, are out before the sets are compared.

Phrases that name a license outright are found at every place where they stand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .batches import bounded
from .words import NOT_ALPHANUMERIC, word_hashes

THRESHOLD = 0.8
#: Fewest words from the start of one block to the next; longer templates take
#: their own length.  A block is twice as long, so a notice lies whole in some block.
STEP = 32
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: The opening words of common notices, by label.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files",
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


@dataclass
class _Template:
    label: str
    #: Word numbers in frequency order, and how many of them a match needs.
    words: np.ndarray
    needed: int
    #: Words from the start of one block to the next.
    step: int

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.needed + 1]


class Scanner:
    """Finds phrases and template matches in texts."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str], order: list[int] | None = None) -> None:
        hashes = lambda texts: list(word_hashes([t.encode() for t in texts], NOT_ALPHANUMERIC))
        texts = hashes(templates.values())
        sets = [np.unique(w) for w in texts]
        known = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        self.words = known if order is None else np.array(order, np.int64).view(np.uint64)
        self._sorted, self._number = np.sort(self.words), np.argsort(self.words)
        self.templates = [
            _Template(label, np.sort(self.numbers(words)), math.ceil(THRESHOLD * len(words)), max(STEP, len(text)))
            for label, words, text in zip(templates, sets, texts)
        ]
        self.phrases = [(label, words) for label, words in zip(phrases.values(), hashes(phrases))]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the order, or -1 if no template has it."""
        if not len(self._sorted):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self._sorted, words), len(self._sorted) - 1)
        return np.where(self._sorted[at] == words, self._number[at], -1)

    def places(self, words: np.ndarray) -> list[tuple[str, int]]:
        """Every place where a phrase's words stand one after the other."""
        found = []
        for label, phrase in self.phrases:
            at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for i in range(1, len(phrase)):
                at = at[words[at + i] == phrase[i]]
            found += [(label, int(i)) for i in at]
        return found

    def matches(self, words: np.ndarray) -> list[tuple[str, int, float]]:
        """``(label, first word of the block, containment)`` of every match."""
        numbers, found = self.numbers(words), []
        known = np.flatnonzero(numbers >= 0)
        for t in self.templates:
            hits = known[np.isin(numbers[known], t.prefix)]
            for block in np.unique(np.concatenate([hits // t.step, hits // t.step - 1])).tolist():
                if block < 0:
                    continue
                inside = numbers[block * t.step : (block + 2) * t.step]
                held = np.unique(inside[inside >= 0])
                if len(held) < t.needed:
                    continue
                i, j = np.flatnonzero(np.isin(t.words, held))[:1], np.flatnonzero(np.isin(held, t.words))[:1]
                if not len(i) or min(len(t.words) - i[0], len(held) - j[0]) < t.needed:
                    continue
                common = len(np.intersect1d(t.words, held, assume_unique=True))
                if common >= t.needed:
                    found.append((t.label, block * t.step, common / len(t.words)))
        return found


def _frequencies(docs: DataFrame, scanner: Scanner) -> list[int]:
    """The template words, those in the fewest documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(scanner.words) + 1, np.int64)
        for batch in bounded(batches):
            for words in word_hashes(batch.column("text").to_pylist(), NOT_ALPHANUMERIC):
                total[np.unique(scanner.numbers(words))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(scanner.words.view(np.int64)), pa.array(total[:-1])], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, n long")
    found = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return sorted(scanner.words.view(np.int64).tolist(), key=lambda w: (found.get(w, 0), w))


_FOUND = (
    "doc_id long, n_words long, places array<struct<label: string, word: long>>,"
    " matches array<struct<label: string, word: long, containment: double>>"
)


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """License phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``places`` (label and first word of every
    phrase) and ``matches`` (label, first word and containment of every block
    that matches a template).  Null and empty texts have no words and nothing
    found.  Repeated rows give repeated results, and other columns are ignored.
    """
    plain = Scanner(templates, phrases)
    scanner = Scanner(templates, phrases, _frequencies(docs, plain))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            n, places, matches = [], [], []
            for words in word_hashes(batch.column("text").to_pylist(), NOT_ALPHANUMERIC):
                n.append(len(words))
                places.append([{"label": a, "word": b} for a, b in scanner.places(words)])
                matches.append([{"label": a, "word": b, "containment": c} for a, b, c in scanner.matches(words)])
            label, word = pa.field("label", pa.string()), pa.field("word", pa.int64())
            match = pa.struct([label, word, pa.field("containment", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(places, pa.list_(pa.struct([label, word]))),
                    pa.array(matches, pa.list_(match)),
                ],
                ["doc_id", "n_words", "places", "matches"],
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, _FOUND)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of all ``documents``; the score is 1 where a phrase names one, else
    the best containment of a matching template."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.col("places.label")
    return scan(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("matches.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
    )
