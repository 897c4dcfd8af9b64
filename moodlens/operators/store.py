"""Keyed post store, alert store and quarantine on plain Parquet.

All writes are appends of whole batches; nothing is ever deleted:

* A replayed batch appends rows identical to the ones it wrote before, and
  every reader collapses them, so replays and restarts are harmless.
* The post store keeps every version of a post with a write-order key
  ``(_ts, _part, _seq)`` (for the stream job: broker time, topic partition and
  offset).  Readers keep the version with the largest key per ``id``, so the
  message written last wins even when its event time is earlier.
* A revision (``_rev``) ends the key.  A job that changes fields of a stored
  version writes it again with the next revision, so the change wins over that
  version and over no message written after it.
* A reset opens a new generation ``gen=N``; readers see only the newest one.
  Older generations stay on disk for a retention job to remove.

Deduplication is one hash aggregate on ``id`` with map-side partial
aggregation (``max_by``), not a sort, so repeated ids collapse before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ALERT_COLUMNS, ALERT_SCHEMA, POST_COLUMNS, POST_SCHEMA

ORDER_FIELDS = [
    T.StructField("_ts", T.TimestampType()),
    T.StructField("_part", T.IntegerType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_rev", T.IntegerType()),
]
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]
PARTITION_FIELDS = [
    T.StructField("gen", T.IntegerType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch", T.LongType()),
]
PARTITION_COLUMNS = [f.name for f in PARTITION_FIELDS]

STORED_POST_SCHEMA = T.StructType(POST_SCHEMA.fields + ORDER_FIELDS + PARTITION_FIELDS)


def message_order() -> dict[str, Column]:
    """The write-order key of posts that came with topic messages."""
    return {"_ts": F.col("broker_time"), "_part": F.col("partition"), "_seq": F.col("offset"), "_rev": F.lit(0)}


def latest_per_id(df: DataFrame, order: list, key: str = "id", columns: list = POST_COLUMNS) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Each column is its own ``max_by`` over the same order, so a reader that
    uses a few columns makes Catalyst drop the other aggregates and the scan
    reads only those columns (a report on labels never reads the post text).
    The order is unique per key, or ties only between identical copies of a
    row (a replayed batch), so every column comes from the same row.
    """
    rank = F.struct(*order)
    latest = df.groupBy(key).agg(*[F.max_by(F.col(c), rank).alias(c) for c in columns if c != key])
    return latest.select(*columns)


def _batch_writer(rows: DataFrame, replace: bool):
    """A writer that appends, or replaces only the partitions present in ``rows``."""
    if replace:
        return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return rows.write.mode("append")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made for its own use."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def child_values(spark: SparkSession, path: str, column: str) -> list:
    """Values of the partition folders ``column=value`` directly under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    return [
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(jpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]


class PostStore:
    """Labelled posts keyed by ``id`` in a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ensure(self) -> bool:
        """Creates the store when absent; returns True when it was created."""
        if path_exists(self.spark, self.path):
            return False
        empty = self.spark.createDataFrame([], STORED_POST_SCHEMA)
        empty.write.mode("ignore").partitionBy(*PARTITION_COLUMNS).parquet(self.path)
        return True

    def generation(self) -> int:
        gens = [int(g) for g in child_values(self.spark, self.path, "gen")]
        return max(gens, default=0)

    def reset(self) -> int:
        """Opens a new, empty generation and returns its number."""
        self.ensure()
        gen = self.generation() + 1
        marker = f"{self.path}/gen={gen}/_reset"
        self.spark.createDataFrame([], T.StructType([T.StructField("gen", T.IntegerType())])).write.mode(
            "ignore"
        ).parquet(marker)
        return gen

    def append(self, posts: DataFrame, writer: str, batch: int, gen: int | None = None, replace: bool = False) -> None:
        """Appends one batch of labelled posts carrying the write-order key.

        Writing the same batch again is harmless: its rows collapse on read.
        With ``replace`` the batch's folder is overwritten instead, so a
        replayed stream batch leaves exactly one copy on disk.
        """
        gen = self.generation() if gen is None else gen
        rows = posts.select(
            *POST_COLUMNS,
            F.col("_ts").cast("timestamp").alias("_ts"),
            F.col("_part").cast("int").alias("_part"),
            F.col("_seq").cast("long").alias("_seq"),
            F.col("_rev").cast("int").alias("_rev"),
            F.lit(gen).cast("int").alias("gen"),
            F.lit(writer).alias("writer"),
            F.lit(int(batch)).cast("long").alias("batch"),
        )
        _batch_writer(rows, replace).partitionBy(*PARTITION_COLUMNS).parquet(self.path)

    def versions(self) -> DataFrame:
        """Every stored version of the current generation."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED_POST_SCHEMA)
        gen = self.generation()
        return self.spark.read.schema(STORED_POST_SCHEMA).parquet(self.path).where(F.col("gen") == gen)

    def read(self, with_order: bool = False) -> DataFrame:
        """One row per id, the version written last, with the post columns and,
        if asked for, its write-order key."""
        columns = POST_COLUMNS + (ORDER_COLUMNS if with_order else [])
        return latest_per_id(self.versions(), [F.col(c) for c in ORDER_COLUMNS], columns=columns)


ALERT_STORE_SCHEMA = T.StructType(
    [T.StructField("alert_key", T.StringType())]
    + ALERT_SCHEMA.fields
    + [T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())]
)


class AlertStore:
    """Append-only alerts; ``alert_key`` names the evaluated group (a batch or
    a window), and the latest write of a key is the one that counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ensure(self) -> bool:
        if path_exists(self.spark, self.path):
            return False
        empty = self.spark.createDataFrame([], ALERT_STORE_SCHEMA)
        empty.write.mode("ignore").partitionBy("writer", "batch").parquet(self.path)
        return True

    def append(self, alerts: DataFrame, writer: str, batch: int, replace: bool = False) -> None:
        rows = alerts.select(
            F.col("alert_key").cast("string"),
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ALERT_SCHEMA.fields],
            F.lit(writer).alias("writer"),
            F.lit(int(batch)).cast("long").alias("batch"),
        )
        _batch_writer(rows, replace).partitionBy("writer", "batch").parquet(self.path)

    def read(self) -> DataFrame:
        """One row per alert key; a missing store reads as empty."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], ALERT_STORE_SCHEMA).select("alert_key", *ALERT_COLUMNS)
        rows = self.spark.read.schema(ALERT_STORE_SCHEMA).parquet(self.path)
        return latest_per_id(rows, [F.col("batch")], key="alert_key", columns=["alert_key"] + ALERT_COLUMNS)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


class Quarantine:
    """Refused messages keyed by ``(partition, offset)``; replays collapse on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rejected: DataFrame, writer: str, batch: int, replace: bool = False) -> None:
        rows = rejected.select(
            "partition", "offset", "reason", "raw",
            F.lit(writer).alias("writer"), F.lit(int(batch)).cast("long").alias("batch"),
        )
        _batch_writer(rows, replace).partitionBy("writer", "batch").parquet(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA).select("partition", "offset", "reason", "raw")
        rows = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.path)
        key = F.struct("partition", "offset")
        return (
            rows.groupBy(key.alias("k"))
            .agg(F.max_by(F.struct("reason", "raw"), F.struct("writer", "batch")).alias("r"))
            .select(F.col("k.partition"), F.col("k.offset"), F.col("r.reason"), F.col("r.raw"))
        )
