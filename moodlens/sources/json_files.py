"""Labelled posts in JSON files: JSON arrays, search-index documents and bulk files."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeparse import ISO_UTC_FORMAT
from ..operators.store import child_values, path_exists
from ..schemas import POST_COLUMNS, POST_SCHEMA

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_UTC_FORMAT, "timeZone": "UTC"}


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Labelled posts from files that each hold one JSON array of post objects.

    The fixed labelled-post schema is applied, never inferred: unknown fields
    are dropped and missing ones are null.  A multi-line JSON file cannot be
    split, so each file is read by one task; keep files moderate in size.
    """
    return (
        spark.read.schema(POST_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .json(path)
    )


def post_documents(posts: DataFrame) -> DataFrame:
    """One search-index document per post: ``doc_id`` and its JSON ``document``."""
    body = F.to_json(F.struct(*[F.col(c) for c in POST_COLUMNS]), JSON_OPTIONS)
    return posts.select(F.col("id").alias("doc_id"), body.alias("document"))


def next_export(spark: SparkSession, path: str) -> str:
    """A new folder under ``path`` for an export that replaces the earlier ones.

    Earlier exports stay until a retention job removes them, so a reader that has
    started on one can finish, and a failed export replaces nothing.
    """
    numbers = [int(n) for n in child_values(spark, path, "export")]
    return f"{path.rstrip('/')}/export={max(numbers, default=0) + 1}"


def latest_export(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete export under ``path``."""
    for number in sorted((int(n) for n in child_values(spark, path, "export")), reverse=True):
        folder = f"{path.rstrip('/')}/export={number}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    raise FileNotFoundError(f"no complete export under {path}")


#: The fields of a document, its time as the text it holds.
DOCUMENT_FIELDS = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType) for f in POST_SCHEMA.fields]
)
DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("document", T.StringType())])


def export_documents(documents: DataFrame, path: str) -> None:
    """Writes the documents as the newest export under ``path``.  It replaces the
    previous one as a whole, so a document is never present twice."""
    documents.write.parquet(next_export(documents.sparkSession, path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(latest_export(spark, path))


#: How the action line of a bulk record starts, after the line before it has ended.
_ACTION = '{"index":'


def export_bulk_files(documents: DataFrame, path: str, index: str) -> None:
    """Writes bulk files as the newest export under ``path``: for each document a line
    with an ``index`` action that holds its id, then a line with the document.

    Both lines are one value, so they stay neighbours in whatever file a task writes.
    """
    address = F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id"))
    lines = F.concat(F.lit(_ACTION), F.to_json(address), F.lit("}\n"), F.col("document"))
    documents.select(lines.alias("value")).write.text(next_export(documents.sparkSession, path))


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the newest bulk export: ``index_name``, ``doc_id``, ``document``.

    Records are parted where a line starts with an action and not at every line end,
    so a file can be split between tasks at any byte without tearing a pair apart.
    """
    records = spark.read.option("lineSep", "\n" + _ACTION).text(latest_export(spark, path))
    # Only the first record of a file still has its start, and only the last its end.
    value = F.regexp_replace("value", "^" + re.escape(_ACTION), "")
    address = F.from_json(F.substring_index(value, "\n", 1), "_index string, _id string")
    document = F.regexp_extract(value, r"^[^\n]*\n([^\n]*)", 1)
    return records.select(
        address["_index"].alias("index_name"), address["_id"].alias("doc_id"), document.alias("document")
    )


def _as_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The JSON objects of one partition as the lines of one JSON array."""
    start = "["
    for batch in batches:
        lines = [(start if i == 0 else ",") + line for i, line in enumerate(batch.column(0).to_pylist())]
        start = "," if lines else start
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if start == "[" else "]"])], ["value"])


def write_json_arrays(posts: DataFrame, path: str) -> None:
    """Writes labelled posts to a new folder, as one JSON array of objects per task."""
    objects = post_documents(posts).select(F.col("document").alias("value"))
    objects.mapInArrow(_as_arrays, "value string").write.text(path)
