"""Shards of equal size by sampled splitters, with built-in functions only.

Documents are ordered by a hash of their text, so equal texts lie side by side.
Splitters are quantiles of a sample in which a document's chance is proportional
to its size.  They cut the order into ranges, and each splitter's own texts form
a range too.  A range that still holds too much, a text with very many copies,
is subdivided by document id.  Sizes of ranges place every range in the whole
order, and a running sum inside each range then gives every document its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tables

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Splitters for each shard, and sampled documents for each splitter.
SPLITTERS_PER_SHARD, SAMPLED_PER_SPLITTER = 8, 16


def _splitters(sized: DataFrame, total: int, shards: int) -> list[int]:
    """Quantiles of the text hashes, weighted by size; a bounded sample of keys
    reaches the driver."""
    wanted = shards * SPLITTERS_PER_SHARD
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chance = F.col("size") * (wanted * SAMPLED_PER_SPLITTER / max(total, 1))
    keys = sorted(r.key for r in sized.where(draw < chance).select("key").collect())
    return sorted({keys[i * len(keys) // wanted] for i in range(wanted)}) if keys else []


def _below(splitters: list[int], key: Column) -> Column:
    """How many of the sorted splitters are smaller than ``key``, by bisection."""
    if not splitters:
        return F.lit(0)
    table = F.array(*map(F.lit, splitters))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at)
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deals all documents into ``shards`` shards of nearly equal bytes.

    A document's size is the UTF-8 length of its text, none for a null text,
    plus OVERHEAD.  Shards differ by less than two of the largest documents, so
    a few large documents can leave shards empty.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (position in the shard,
    gapless from 0), one row for each input row, repeated rows included.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = tables.written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sized_documents",
    )
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters = _splitters(sized, total, shards)
    below = _below(splitters, F.col("key"))
    own = F.coalesce(F.get(F.array(*map(F.lit, splitters or [0])), below) == F.col("key"), F.lit(False))
    ranged = sized.withColumn("range", below * 2 + own.cast("int"))

    most = max(1, total // (shards * SPLITTERS_PER_SHARD))
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / (2 * most)).alias("parts"))
    full = {r.range: r.parts for r in parts.where("parts > 1").collect()}  # fewer than there are ranges
    count = F.coalesce(F.create_map(*[F.lit(x) for pair in full.items() for x in pair])[F.col("range")], F.lit(1)) if full else F.lit(1)
    # An open range is kept together; only copies of one text are split.
    part = F.when(F.col("range") % 2 == 1, F.pmod(F.xxhash64("doc_id"), count)).otherwise(0)
    ranged = ranged.withColumn("part", part.cast("long"))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        )
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumns(
        {"end": F.sum("size").over(inside), "nth": F.count("*").over(inside)}
    ).join(F.broadcast(starts), ["range", "part"])  # one row for each range
    middle = F.col("first_byte") + F.col("end") - F.col("size") / 2
    placed = tables.written(
        placed.select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("first_row") + F.col("nth") - 1).alias("row"),
        ),
        "placed_documents",
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in shards of nearly equal bytes."""
    return assign_shards(tables.documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
