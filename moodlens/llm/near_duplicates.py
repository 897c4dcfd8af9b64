"""Near-duplicate documents by circulant MinHash and exact verification.

Two random permutations give every signature coordinate.  The first places
each shingle in a fixed universe, the second ranks the universe, and coordinate
``k`` is the smallest rank after the second is shifted circularly by ``k``.  All
coordinates of a shingle are therefore one contiguous slice of a table.

Documents that agree on a band of coordinates are candidates.  Every link is
confirmed on the full shingle sets.  Linked documents form groups:

1. equal shingle sets collapse into one node,
2. each node of a bucket is checked against the bucket's hub, and the confirmed
   links are contracted into components.  The hub is the node that shares most
   buckets with others, which is near the middle of its group: the text that the
   others were copied from, if it is there,
3. within the buckets that still hold several components, pairs from different
   components are checked.  Only their nodes get a longer signature, which tells
   texts just below the threshold from those above it.

Pairs inside one component cannot change the result, so a group of many
thousand copies costs a few checks per member and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import tables
from .batches import bounded
from .components import components
from .tables import written
from .words import mix, shingles, word_hashes

SHINGLE_WORDS = 5
#: Smallest Jaccard similarity of a link, in percent.
SIMILARITY_PERCENT = 75
#: 32 bands of 4 rows miss a pair of similarity 0.75 five times in a million.
BANDS, ROWS = 32, 4
#: Coordinates whose lowest bits estimate a similarity before texts are compared.
SKETCH_BITS = 256
#: The same for texts that no hub has linked.
LONG_SKETCH_BITS = 4096
#: Size of the bitmap of wanted texts: at most 131,072 rows of 64 bits.
BITMAP_BITS = 1 << 23
#: Candidates stay down to five standard errors below the threshold.
STANDARD_ERRORS = 5
_UNIVERSE = 1 << 20


class Signer:
    """Signatures of shingle sets from two seeded permutations."""

    def __init__(self, coordinates: int = SKETCH_BITS, seed: int = 1) -> None:
        self.coordinates = coordinates
        ranks = np.random.default_rng(seed).permutation(_UNIVERSE).astype(np.uint32)
        circle = np.concatenate([ranks, ranks[:coordinates]])
        self._slices = np.lib.stride_tricks.sliding_window_view(circle, coordinates)
        self._place = np.uint64(int(np.random.default_rng(seed + 1).integers(1 << 62)))
        self._band = np.arange(1, BANDS + 1, dtype=np.uint64)

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        """The smallest shifted rank for each coordinate's shift."""
        places = (mix(shingle_set ^ self._place) & np.uint64(_UNIVERSE - 1)).astype(np.int64)
        least = np.full(self.coordinates, _UNIVERSE, np.uint32)
        step = (1 << 19) // self.coordinates
        for i in range(0, len(places), step):
            np.minimum(least, self._slices[places[i : i + step]].min(axis=0), out=least)
        return least

    def bands(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band."""
        keys = self._band.copy()
        for row in signature[: BANDS * ROWS].reshape(BANDS, ROWS).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
        return keys.view(np.int64)

    def bits(self, signature: np.ndarray) -> np.ndarray:
        """The lowest bit of every coordinate, packed into 64-bit integers."""
        return np.packbits((signature & 1).astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray | None], width: int) -> pa.Array:
    kept = [r for r in rows if r is not None]
    sizes = np.array([0] + [width if r is not None else 0 for r in rows], np.int32)
    values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(values))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signer = Signer()
    for batch in bounded(batches):
        nodes, sizes, bits, bands = [], [], [], []
        for words in word_hashes(batch.column("text").to_pylist()):
            found = shingles(words, SHINGLE_WORDS)
            sizes.append(len(found))
            if not len(found):
                nodes.append(None), bits.append(None), bands.append(None)
                continue
            signature = signer.signature(found)
            nodes.append(int(mix(found.sum(keepdims=True) + np.uint64(len(found))).view(np.int64)[0]))
            bits.append(signer.bits(signature)), bands.append(signer.bands(signature))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                pa.array(nodes, pa.int64()),
                pa.array(sizes, pa.int64()),
                _lists(bits, SKETCH_BITS // 64),
                _lists(bands, BANDS),
            ],
            ["doc", "node", "n_shingles", "bits", "bands"],
        )


def signed(docs: DataFrame) -> DataFrame:
    """Each row as struct ``doc`` with its shingle-set id and signature, written
    to the shared folder.  Texts without words have a null ``node``."""
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text").cast("binary").alias("text"))
    schema = T.StructType(
        [
            source.schema["doc"],
            T.StructField("node", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("bits", T.ArrayType(T.LongType())),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    return written(source.mapInArrow(_sign, schema), "signed_documents")


def _sign_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signer = Signer(LONG_SKETCH_BITS)
    for batch in bounded(batches):
        sets = (shingles(words, SHINGLE_WORDS) for words in word_hashes(batch.column("text").to_pylist()))
        bits = _lists([signer.bits(signer.signature(found)) for found in sets], LONG_SKETCH_BITS // 64)
        yield pa.RecordBatch.from_arrays([batch.column("node"), bits], ["node", "bits"])


def _may_link(a: str, b: str, coordinates: int = SKETCH_BITS) -> Column:
    """Whether sizes and signature bits allow the similarity of a link."""
    wanted = SIMILARITY_PERCENT / 100
    # Two sets of similarity s agree on a lowest bit with probability (1 + s) / 2.
    differ = (1 - wanted) / 2
    most = coordinates * differ + STANDARD_ERRORS * (coordinates * differ * (1 - differ)) ** 0.5
    apart = sum(
        (F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(coordinates // 64)),
        F.lit(0),
    )
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILARITY_PERCENT) & (apart <= int(most))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple[int | None, np.ndarray | None] = (None, None)
    for batch in batches:
        a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
        texts, others = batch.column("text_a"), batch.column("text_b")
        linked = np.zeros(len(a), bool)
        for i in range(len(a)):
            one = shingles(next(word_hashes([texts[i].as_py()])), SHINGLE_WORDS)
            if last[0] != b[i]:  # rows arrive sorted by b
                last = (b[i], shingles(next(word_hashes([others[i].as_py()])), SHINGLE_WORDS))
            common = len(np.intersect1d(one, last[1], assume_unique=True))
            linked[i] = 100 * common >= SIMILARITY_PERCENT * (len(one) + len(last[1]) - common)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))


def _texts(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of ``nodes``.

    A bitmap of the nodes goes to every task first, so that the texts of most other
    documents are never shuffled.  It has a fixed size: with very many nodes more
    texts pass it, and the join after it still keeps only those of ``nodes``.
    """
    nodes = written(nodes.distinct(), "wanted_nodes")
    place = F.pmod("node", F.lit(BITMAP_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bitmap = nodes.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    texts = documents.select("node", F.col("doc.text").cast("binary").alias("text"), F.floor(place / 64).alias("word"))
    passed = texts.join(F.broadcast(bitmap), "word").where(F.getbit("bits", (place % 64).cast("int")) == 1)
    return passed.select("node", "text").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full shingle sets are similar enough."""
    pairs = written(pairs, "candidate_pairs")
    texts = written(_texts(documents, pairs.select(F.col("a").alias("node")).union(pairs.select("b"))), "candidate_texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"), "links")


def groups(documents: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``signed`` that have a link."""
    nodes = written(
        documents.where("node is not null")
        .groupBy("node")
        .agg(*[F.first(c).alias(c) for c in ("n_shingles", "bits", "bands")]),
        "shingle_sets",
    )
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = written(placed.join(sizes, "bucket"), "shared_buckets")
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    middle = shared.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    shared = written(shared.select("bucket", "node").join(middle, "bucket"), "hubs")
    sketches = nodes.select("node", "n_shingles", "bits")

    stars = (
        shared.where("node != hub").select("hub", "node").distinct().alias("s")
        .join(sketches.alias("x"), F.col("s.hub") == F.col("x.node"))
        .join(sketches.alias("y"), F.col("s.node") == F.col("y.node"))
        .where(_may_link("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    near = written(components(_links(stars, documents)), "first_groups")

    members = (
        shared.select("bucket", "node")
        .join(near, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    several = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = written(members.join(several.select("bucket"), "bucket", "left_semi"), "open_buckets")
    places = members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # at most BANDS
    long = _texts(documents, members.select("node")).mapInArrow(_sign_long, "node long, bits array<long>")
    members = written(
        members.join(nodes.select("node", "n_shingles"), "node")
        .join(places, "node")
        .join(written(long, "long_signatures"), "node"),
        "open_members",
    )
    rest = (
        members.alias("x")
        .join(
            members.alias("y"),
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.component") < F.col("y.component"))
            & _may_link("x", "y", LONG_SKETCH_BITS)
            # Nodes that share several buckets meet in the first of them only.
            & (F.col("x.bucket") == F.array_min(F.array_intersect("x.buckets", "y.buckets"))),
        )
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    return components(_links(rest, documents).union(near.select("node", "component")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document.

    Returns ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself included)
    and ``kept`` (whether it is that document), one row for each input row.

    Null and empty texts, and texts of white space, have no shingles and no
    links.  Texts shorter than a shingle count as one.  Rows without a
    ``doc_id`` take part; a group of such rows alone has a null
    ``component_id`` and its rows are kept.  Other columns are ignored.
    """
    documents = signed(docs)
    rows = documents.select(F.col("doc.doc_id").alias("doc_id"), "node", "n_shingles")
    grouped = _with_group(rows, groups(documents))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(smallest, "group")
    alone = rows.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(*columns).union(alone.select(*columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _with_group(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that have a node, with the node or component they belong to."""
    return (
        rows.where("node is not null")
        .join(found, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group: that
    of the smallest ``doc_id``.  Rows without words all stay."""
    documents = signed(docs)
    grouped = _with_group(documents.select("node", F.col("doc.doc_id").alias("doc_id")), groups(documents))
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")
    winners = grouped.groupBy("group").agg(F.min(first).alias("first")).select("first.node", "first.doc_id")
    one = (
        documents.alias("d")
        .join(
            winners.alias("w"),
            (F.col("d.node") == F.col("w.node")) & F.col("d.doc.doc_id").eqNullSafe(F.col("w.doc_id")),
            "left_semi",
        )
        .dropDuplicates(["node"])
    )
    return one.select("doc.*").union(documents.where("node is null").select("doc.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(tables.documents(spark, data_dir))
