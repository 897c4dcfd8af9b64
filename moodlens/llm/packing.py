"""Packs token sequences of fixed capacity by harmonic classes.

Class ``k`` holds pieces of one ``k``-th of the capacity, and each of its
sequences takes exactly ``k`` of them.  A document gives full sequences first;
its rest is cut into the largest such piece that it fills, again and again.
What is left below the smallest class size is laid end to end.  Every task
fills its own sequences.  Only the half-filled ones that a task ends with are
joined afterwards, for a bounded number of tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .batches import bounded
from .token_ids import encoder, tokenizer_path

CAPACITY = 2048
END_ID = 1
#: Pieces shorter than one CLASSES-th of the capacity share one class.
CLASSES = 32
#: Tasks whose half-filled sequences are joined together.
JOINED_TASKS = 64

_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, task long"
)
_FIELDS = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length")]
    + [("ids", pa.binary())]
    + [(c, pa.int64()) for c in ("doc_tokens", "sequence_id", "offset", "task")]
)


def cuts(tokens: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """``(class, length)`` of the pieces of a document, in order."""
    while tokens * CLASSES >= capacity:
        k = max(1, -(-capacity // tokens))
        yield k, min(tokens, capacity // k)
        tokens -= capacity // k
    if tokens > 0:
        yield CLASSES, tokens


class _Sequences:
    """The open sequence of each class, and the rows of those that are full."""

    def __init__(self, first_id: int, task: int, capacity: int) -> None:
        self.next_id, self.task, self.capacity = first_id, task, capacity
        self.open: dict[int, list[tuple]] = {}
        self.room: dict[int, int] = {}
        self.rows: list[tuple] = []

    def add(self, k: int, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        """Places a piece; in the last class it is cut where a sequence is full."""
        while ids:
            room = self.room.get(k, self.capacity)
            part, ids = ids[: 4 * room], ids[4 * room :]
            length = len(part) // 4
            members = self.open.setdefault(k, [])
            members.append((doc_id, start, length, part, doc_tokens, self.capacity - room))
            self.room[k] = room - length
            start += length
            if self.room[k] == 0 or (k < CLASSES and len(members) == k):
                self.close(k)

    def close(self, k: int) -> None:
        self.rows += [(*m[:5], self.next_id, m[5], self.task) for m in self.open.pop(k)]
        self.next_id += 1
        del self.room[k]

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [[] for _ in _FIELDS]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], schema=_FIELDS)

    def leave_open(self) -> None:
        """Gives the pieces of half-filled sequences out without a sequence."""
        for k in sorted(self.open):
            self.rows += [(*m[:5], None, None, self.task) for m in self.open[k]]


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has.  A
    document is the ids of its text, then ``end_id``; null and empty texts are
    that id alone.  Returns one row for each piece: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Repeated rows are packed as often as they occur, null ids stay null, and
    other columns are ignored.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        task = TaskContext.get().partitionId()
        sequences = _Sequences(task << 32, task, capacity)
        for batch in bounded(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids, start = encode(text) + end, 0
                tokens = len(ids) // 4
                for k, length in cuts(tokens, capacity):
                    sequences.add(k, doc_id, start, ids[4 * start : 4 * (start + length)], tokens)
                    start += length
            yield sequences.take()
        sequences.leave_open()
        yield sequences.take()

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("task", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        first = -1 - (table.column("task")[0].as_py() // JOINED_TASKS << 32)
        sequences = _Sequences(0, 0, capacity)
        for row in table.to_pylist():
            sequences.add(CLASSES, row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
        if CLASSES in sequences.open:
            sequences.close(CLASSES)
        sequences.rows = [(*r[:5], first - r[5], *r[6:]) for r in sequences.rows]
        return pa.Table.from_batches([sequences.take()])

    pieces = tables.written(docs.select("doc_id", "text").mapInArrow(fill, _SCHEMA), "packed_pieces")
    rest = pieces.where("sequence_id is null").groupBy((F.col("task") / JOINED_TASKS).cast("long"))
    return pieces.where("sequence_id is not null").union(rest.applyInArrow(join, _SCHEMA)).drop("task")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed, with a checksum in place of each piece's ids."""
    packed = pack(tables.documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
