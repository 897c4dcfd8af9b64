"""SentencePiece encoding in vectorised merge rounds, and decoding.

The symbols of all new words lie in one flat array.  In each round every word
finds its best pair, which is the leftmost of those with the lowest rank, all
words merge theirs at once, and the array is compacted.  A word leaves when no
pair of its symbols makes a piece.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from . import tables
from .batches import bounded
from .token_ids import REMEMBERED, tokenizer_path

#: What stands for a blank in pieces.
BLANK = "▁"
#: Symbols up to which a word takes part in the rounds.  One long word would need
#: a round for each of its merges, so longer ones are merged from a heap.
ROUND_SYMBOLS = 128
_NEVER = np.iinfo(np.int64).max

#: Bytes that are no valid text decode to one replacement character each.
codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


class Pieces:
    """The pieces of a byte-pair model and the pairs that merge into them."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [b""] * len(ids)
        self.fallback = [model.unk_id()] * 256
        pieces: dict[str, int] = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.fallback[value], self.bytes[i] = i, bytes([value])
            elif model.is_unknown(i):
                self.bytes[i] = model.decode([i]).encode()
            elif not model.is_control(i):
                pieces[piece], self.bytes[i] = i, piece.replace(BLANK, " ").encode()
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach over the end of a word")

        self.after_blank = {i for piece, i in pieces.items() if piece.startswith(BLANK)}
        #: Characters that occur in pieces without being one get numbers above the
        #: ids, and characters that no piece holds negative ones, which never merge.
        self.unlisted = sorted(set("".join(pieces)) - pieces.keys())
        known = pieces | {character: len(ids) + i for i, character in enumerate(self.unlisted)}
        self.symbols = -1 - np.arange(0x110000)
        for piece, i in known.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        #: Characters that only ever stand alone end a word too.
        joined = set("".join(p for p in pieces if len(p) > 1))
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        border = re.escape(alone)
        self.words = re.compile(f"{BLANK}*[^{BLANK}{border}]+|{BLANK}+" + (f"|[{border}]" if alone else "")).findall

        _, rank = np.unique([-model.get_score(i) for i in pieces.values()], return_inverse=True)
        pairs = [
            (known[piece[:cut]] << 32 | known[piece[cut:]], r, i)
            for (piece, i), r in zip(pieces.items(), rank.tolist())
            for cut in range(1, len(piece))
            if piece[:cut] in known and piece[cut:] in known
        ]
        self.keys, self.ranks, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        self.find = {key: (r, i) for key, r, i in pairs}.get

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each pair makes; _NEVER if none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER), self.merged[at]

    def merge_rounds(self, flat: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Merges all words side by side until no pair remains."""
        done = [flat[:0]] * len(sizes)
        numbers = np.arange(len(sizes))
        while len(flat):
            starts = np.cumsum(sizes) - sizes
            ranks, made = np.full(len(flat), _NEVER), np.zeros(len(flat), np.int64)
            ranks[:-1], made[:-1] = self.look_up(flat[:-1], flat[1:])
            ranks[starts[1:] - 1] = _NEVER
            best = np.minimum.reduceat(ranks, starts)
            going = best != _NEVER
            left = ~going
            for number, start, size in zip(numbers[left].tolist(), starts[left].tolist(), sizes[left].tolist()):
                done[number] = flat[start : start + size]
            keep = np.repeat(going, sizes)
            places = np.flatnonzero((ranks == np.repeat(best, sizes)) & keep)
            owners = np.searchsorted(starts, places, "right")
            places = places[np.diff(owners, prepend=0) > 0]
            merged = flat.copy()
            merged[places] = made[places]
            keep[places + 1] = False
            flat, sizes, numbers = merged[keep], sizes[going] - 1, numbers[going]
        return done

    def merge_long(self, word: list[int]) -> list[int]:
        """The same merges for one long word, best pair first from a heap."""
        end = len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pair = lambda i: word[i] << 32 | word[after[i]]
        heap = [(hit[0], i, pair(i)) for i in range(end - 1) if (hit := self.find(pair(i)))]
        heapify(heap)
        while heap:
            _, i, key = heappop(heap)
            if word[i] < 0 or after[i] == end or pair(i) != key:
                continue
            gone = after[i]
            word[i], word[gone], after[i] = self.find(key)[1], -1, after[gone]
            if after[i] < end:
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] < end and (hit := self.find(pair(at))):
                    heappush(heap, (hit[0], at, pair(at)))
        return [s for s in word if s >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each word."""
        flat = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = sizes > ROUND_SYMBOLS
        merged = self.merge_rounds(flat[np.repeat(~long, sizes)], sizes[~long])
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(long).tolist():
            merged.insert(i, self._merge_known(flat[ends[i] - sizes[i] : ends[i]]))
        return self._pack(np.concatenate([flat[:0], *merged]), np.array([len(m) for m in merged], np.int64))

    def _merge_known(self, symbols: np.ndarray) -> np.ndarray:
        """Merges a long word between the characters that no piece holds."""
        parts = np.split(symbols, np.flatnonzero(np.diff(symbols < 0)) + 1)
        return np.concatenate([part if part[0] < 0 else self.merge_long(part.tolist()) for part in parts])

    def _pack(self, flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The ids of each word; characters that are no piece are spelled in bytes."""
        odd = (flat < 0) | (flat >= len(self.bytes))
        if odd.any():
            spelled = [self._spelled(symbol) for symbol in flat[odd].tolist()]
            counts = np.ones(len(flat), np.int64)
            counts[odd] = [len(s) for s in spelled]
            sizes = np.add.reduceat(counts, np.cumsum(sizes) - sizes)
            flat, odd = np.repeat(flat, counts), np.repeat(odd, counts)
            flat[odd] = [i for s in spelled for i in s]
        packed, ends = flat.astype("<i4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _spelled(self, symbol: int) -> list[int]:
        character = chr(-1 - symbol) if symbol < 0 else self.unlisted[symbol - len(self.bytes)]
        return [self.fallback[b] for b in character.encode()]


class PieceEncoder:
    """Encodes and decodes texts, each distinct word merged once."""

    def __init__(self, path: str) -> None:
        self.pieces = Pieces(path)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text; null has none."""
        found = [self.pieces.words(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self._known) > 2 * REMEMBERED:
            self._known.clear()
        new = [w for w in set().union(*found) if w not in self._known]
        self._known.update(zip(new, self.pieces.encode_words(new)))
        return [b"".join(map(self._known.__getitem__, words)) for words in found]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the blank put before it."""
        numbers = np.frombuffer(ids, "<i4").tolist()
        text = b"".join(map(self.pieces.bytes.__getitem__, numbers))
        if next(filter(self.pieces.bytes.__getitem__, numbers), None) in self.pieces.after_blank:
            text = text.removeprefix(b" ")
        return text.decode("utf-8", "replace_each_byte")


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, one for each Python worker."""
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text of every document.

    ``model`` is the path of a byte-pair SentencePiece model that every executor
    has, with byte fallback and no normalisation but the blank before a text.
    Ids have no begin or end marks.  Null and empty texts have no ids and decode
    to the empty text.  Texts of any length are encoded whole, repeated rows give
    repeated results, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in bounded(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            decoded = pa.array([encoder.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of ids and decoded texts of all ``documents``."""
    return encode_and_decode(tables.documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
