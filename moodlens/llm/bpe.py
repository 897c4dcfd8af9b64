"""Byte-pair encoding that proposes tokens greedily and verifies them.

A sequence of tokens is the encoding of its word exactly if every adjacent pair
of tokens is compatible, which means that merging the pair's own bytes gives the
pair again.  So each word is first cut by greedy longest match.  One vectorised
pass then tests all adjacent pairs of all words, and only words with a failing
pair are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .batches import bounded
from .token_ids import REMEMBERED, WITH_SPACE, tokenizer_path

#: How a text is cut into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Bytes up to which a word is merged one pair at a time; longer ones merge all
#: places of a pair at once, which takes fewer passes.
SHORT_WORD = 64


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in the tokenizer file: printable
    bytes for themselves, the others for the characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Bpe:
    """A byte-level vocabulary with its merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        vocabulary = {spell(t): i for t, i in data["model"]["vocab"].items() if t not in self.special}
        self.ids = vocabulary
        self.longest = max(map(len, vocabulary))
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = token
        for text, i in self.special.items():
            self.bytes[i] = text.encode()

        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left = np.array([vocabulary[spell(a)] for a, _ in merges], np.int64)
        right = np.array([vocabulary[spell(b)] for _, b in merges], np.int64)
        made = np.array([vocabulary[spell(a) + spell(b)] for a, b in merges], np.int64)
        #: For each token the rank of the merge that made it (-1: a byte) and its halves.
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for table, values in ((self.rank, np.arange(len(made))), (self.left, left), (self.right, right)):
            table[made[::-1]] = values[::-1]
        keys = left << 32 | right
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = keys[order], order
        self._merge = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self._never = (len(made), -1)

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, at, ids, end = [], 0, self.ids, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would keep the border between tokens ``a`` and ``b``.

        Undoes the merges next to the border, the latest first.  The border
        fails if, at some point, the two tokens beside it would have merged
        before the merge that was undone.  Of equal merges the left one is first.
        """
        good = np.ones(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), len(self._pairs) + 1)
        while len(rows):
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
            failed = (self._pairs[at] == keys) & (self._pair_ranks[at] < limit)
            good[rows[failed]] = False
            left_rank, right_rank = self.rank[a], self.rank[b]
            go = ~failed & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)[go]
            a, b = np.where(undo_left, self.right[a], a)[go], np.where(undo_left, b, self.left[b])[go]
            rows = rows[go]
        return good

    def merge(self, word: bytes) -> list[int]:
        """The definition: merges the pair of lowest rank until none is left."""
        parts = [self.ids[word[i : i + 1]] for i in range(len(word))]
        return self._merge_pairs(parts) if len(word) <= SHORT_WORD else self._merge_passes(parts)

    def _merge_pairs(self, parts: list[int]) -> list[int]:
        """Merges the first best pair, and looks up only its two neighbours again."""
        find, never = self._merge.get, self._never
        ranks = [find(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) is not never:
            i = ranks.index(best)
            parts[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = find((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = find((parts[i], parts[i + 1]), never)
        return parts

    def _merge_passes(self, parts: list[int]) -> list[int]:
        """Merges all places of the best pair in one pass over the word."""
        while len(parts) > 1:
            ranks = [self._merge.get(pair) for pair in zip(parts, parts[1:])]
            best = min((r for r in ranks if r), default=None)
            if best is None:
                break
            out, i = [], 0
            while i < len(parts):
                if i < len(ranks) and ranks[i] == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        proposed = [self.propose(w) for w in words]
        sizes = np.array([len(p) for p in proposed], np.int64)
        flat = np.array([i for p in proposed for i in p], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        inner = word[1:] == word[:-1]
        good = self.compatible(flat[:-1][inner], flat[1:][inner])
        for i in np.unique(word[1:][inner][~good]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed


class TextEncoder:
    """Encodes texts with ``Bpe``, each distinct stretch of text once."""

    def __init__(self, path: str) -> None:
        self.bpe = Bpe(path)
        self._special = re.compile("(" + "|".join(map(re.escape, self.bpe.special)) + ")") if self.bpe.special else None
        self._words: dict[str, bytes] = {}
        self._stretches: dict[str, bytes] = {}

    def _split(self, stretch: str) -> list[str]:
        if self._special is None or not self._special.search(stretch):
            return WORDS.findall(stretch)
        parts = [p for p in self._special.split(stretch) if p]
        return [w for p in parts for w in ([p] if p in self.bpe.special else WORDS.findall(p))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null has none."""
        found = [WITH_SPACE.findall(text or "") for text in texts]
        for memo in (self._words, self._stretches):
            if len(memo) > 2 * REMEMBERED:
                memo.clear()
        missing = [s for s in set().union(*found) if s not in self._stretches]
        split = [self._split(s) for s in missing]
        new = [w for w in set().union(*split) if w not in self._words]
        special = self.bpe.special
        plain = [w for w in new if w not in special]
        for word, ids in zip(plain, self.bpe.encode_words([w.encode() for w in plain])):
            self._words[word] = np.array(ids, "<u4").tobytes()
        self._words |= {w: special[w].to_bytes(4, "little") for w in new if w in special}
        for stretch, words in zip(missing, split):
            self._stretches[stretch] = b"".join([self._words[w] for w in words])
        return [b"".join(map(self._stretches.__getitem__, stretches)) for stretches in found]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        tokens = map(self.bpe.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, one for each Python worker."""
    return TextEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` text
    of every document.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor
    has.  Null texts count as empty and have no ids.  Texts that hold a special
    token's string get its id there.  Repeated rows give repeated results, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in bounded(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            decoded = [encoder.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of ids and decoded texts of all ``documents``."""
    return encode_and_decode(tables.documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
