"""Typed reads of the input tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import LEXICON_SCHEMA, LOADED_POST_SCHEMA, MESSAGE_SCHEMA, MODIFIER_SCHEMA
from ..session import table_path

ALERT_LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("negative_count", T.IntegerType()),
        T.StructField("positive_count", T.IntegerType()),
        T.StructField("neutral_count", T.IntegerType()),
        T.StructField("total_count", T.IntegerType()),
        T.StructField("negative_pct", T.FloatType()),
        T.StructField("positive_pct", T.FloatType()),
        T.StructField("negative_alert", T.BooleanType()),
        T.StructField("positive_alert", T.BooleanType()),
    ]
)
LEXICON_TABLE_SCHEMA = T.StructType(
    LEXICON_SCHEMA.fields
    + [T.StructField("std_dev", T.DoubleType()), T.StructField("ratings", T.ArrayType(T.IntegerType()))]
)

SCHEMAS = {
    "post_messages": MESSAGE_SCHEMA,
    "loaded_posts": LOADED_POST_SCHEMA,
    "alert_log": ALERT_LOG_TABLE_SCHEMA,
    "lexicon_terms": LEXICON_TABLE_SCHEMA,
    "modifier_terms": MODIFIER_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
