"""Compaction: rewrite a post store as one row per id, partitioned by event date.

The winning version of each id is chosen before any time filter applies, so
a superseded version can never reappear under a date filter.  The new table
is written to its own folder and the source store is left as it is; a
reader switches to the new folder once the write has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import POST_COLUMNS, POST_SCHEMA
from .store import ORDER_COLUMNS, ORDER_FIELDS, PostStore, latest_per_id

COMPACT_SCHEMA = T.StructType(POST_SCHEMA.fields + ORDER_FIELDS + [T.StructField("event_date", T.DateType())])


def compact_rows(versions: DataFrame) -> DataFrame:
    """Latest version per id, keeping its write-order key, plus ``event_date``."""
    order = [F.col(c) for c in ORDER_COLUMNS]
    latest = latest_per_id(versions, order, columns=POST_COLUMNS + ORDER_COLUMNS)
    return latest.withColumn("event_date", F.to_date(F.col("timestamp")))


def compact(spark: SparkSession, store: PostStore, target: str) -> DataFrame:
    """Writes the compacted table to ``target`` and returns it read back."""
    rows = compact_rows(store.versions())
    rows.write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return read_compacted(spark, target)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPACT_SCHEMA).parquet(path).select(*POST_COLUMNS, "event_date")


def compact_again(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compacts a compacted table (a no-op on its rows)."""
    rows = compact_rows(spark.read.schema(COMPACT_SCHEMA).parquet(source))
    rows.write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return read_compacted(spark, target)
