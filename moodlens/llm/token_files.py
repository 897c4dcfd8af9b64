"""Token ids in length-delimited binary record files with an offset index.

A record is framed as::

    payload length    unsigned 64-bit
    its checksum      unsigned 32-bit
    payload           document id (signed 64-bit), then ids (unsigned 16-bit)
    its checksum      unsigned 32-bit

All numbers are little-endian.  A checksum is a CRC-32, rotated and shifted by a
constant so that records that themselves hold checksums stay safe.  Beside each
``part-N.records`` lies ``part-N.index`` with the 64-bit offset of every record,
so a reader can take records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from . import tables
from .batches import bounded
from .token_ids import encoder, tokenizer_path

END_ID = 0
#: Stands for a missing document id in a payload.
NO_ID = -(1 << 63)
#: Bytes fetched at a time when a whole file is read.
READ_BYTES = 8 << 20


def masked(data: bytes) -> int:
    """The masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))])


def unframe(data: bytes | memoryview, at: int = 0) -> bytes:
    """The payload of the record at ``at``; raises ValueError if it is damaged."""
    size = bytes(data[at : at + 8])
    if len(size) < 8 or struct.unpack_from("<I", data, at + 8)[0] != masked(size):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", size)[0]
    payload = bytes(data[at + 12 : end])
    if len(data) < end + 4 or struct.unpack_from("<I", data, end)[0] != masked(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def read_records(folder: str, part: int, rows: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of a file's records: those numbered ``rows``, in that
    order, or all of them, read in long stretches."""
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/part-{part:06d}.index") as f:
        offsets = np.frombuffer(f.read(), "<u8").astype(np.int64)
    with system.open_input_file(f"{root}/part-{part:06d}.records") as f:
        borders = np.append(offsets, f.size())
        if rows is not None:
            spans = ((i, i + 1) for i in rows)
        else:
            cut = np.flatnonzero(np.diff(offsets // READ_BYTES)) + 1
            edges = [0, *cut.tolist(), len(offsets)]
            spans = zip(edges, edges[1:])
        for first, last in spans:
            data = memoryview(f.read_at(int(borders[last] - borders[first]), int(borders[first])))
            for at in (offsets[first:last] - offsets[first]).tolist():
                payload = unframe(data, at)
                doc_id = struct.unpack_from("<q", payload)[0]
                yield (None if doc_id == NO_ID else doc_id), np.frombuffer(payload, "<u2", offset=8)


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes all documents and writes them to ``folder`` in ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizer file with at most 65,536 ids that
    every executor has; ``folder`` is shared by the cluster.  Each document ends
    with ``end_id``, and null and empty texts are that id alone.  Missing
    document ids come first, and repeated rows are written as often as they
    occur.  A file appears under its name only when it is complete, so a task
    can be run again.  Returns ``part``, ``records`` and ``tokens`` of each file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, 2), end_id.to_bytes(2, "little")
        context = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{context.partitionId():06d}"
        own = f"{name}.{context.taskAttemptId()}"
        offsets, size, tokens, out = [], 0, 0, None
        for batch in bounded(batches):
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{own}.records")
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids)
                out.write(record)
                offsets.append(size)
                size += len(record)
                tokens += len(ids) // 2
        if out is None:
            return
        out.close()
        with system.open_output_stream(f"{own}.index") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        for kind in ("index", "records"):
            system.move(f"{own}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "records": [len(offsets)], "tokens": [tokens]})

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return tables.written(ordered.mapInArrow(write, "part long, records long, tokens long"), "record_files")


def read_documents(folder: str, files: DataFrame) -> DataFrame:
    """Every document in the files that ``write_records`` listed: ``doc_id``,
    ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                for doc_id, ids in read_records(folder, part):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += 4 * len(ids)
                    if size > READ_BYTES:
                        yield _documents(rows)
                        rows, size = [], 0
                yield _documents(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file; each file is read by a task of its own.
    placed = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"],
    )


def recorded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` written as token records and read back, with a checksum in
    place of each document's ids."""
    folder = run_dir(spark, "token_records")
    files = write_records(tables.documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), folder)
    return read_documents(folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
