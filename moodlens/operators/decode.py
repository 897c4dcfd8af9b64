"""Decode raw topic messages into typed posts, or refuse them with a reason.

One pass of ``from_json`` with a fixed schema decides everything: a message
is valid when its value is a JSON object whose fields have the right shapes,
whose ``id`` is a non-empty string and whose ``timestamp`` is a full ISO-8601
date and time.  Text fields take text and numbers, which become their digits, and
``hashtags`` takes an array of text.  Unknown fields (an incoming ``sentiment`` among them) are
ignored and missing ones are null.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import let
from ..functions.timeparse import parse_instant
from ..schemas import PAYLOAD_SCHEMA

CORRUPT = "_corrupt_record"
BAD_JSON, NO_ID, BAD_TIME = "bad_json", "no_id", "bad_time"

_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("message", T.ArrayType(PAYLOAD_SCHEMA)),
        T.StructField("end", T.BooleanType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

POST_FIELDS = ["id", "user", "text", "hashtags", "location", "true_sentiment"]
TEXT_FIELDS = ["id", "user", "text", "timestamp", "location", "true_sentiment"]
_VALUE_SCHEMA = T.StructType([T.StructField("end", T.BooleanType()), T.StructField(CORRUPT, T.StringType())])


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def parse_payload(raw: Column) -> Column:
    """The payloads found in ``raw``, with a corrupt-record field.

    The parser ignores what follows the first complete value, so the text is read
    as the one element of an array, with a field behind it.  Text after the
    object then breaks the array or adds to it.
    """
    return F.from_json(F.concat(F.lit('{"message":['), raw, F.lit('],"end":true}')), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_one_object(parsed: Column) -> Column:
    """Whether the whole text was a single object of the right shape."""
    whole = parsed[CORRUPT].isNull() & parsed["end"] & (F.size(parsed["message"]) == 1)
    return F.coalesce(whole & F.get(parsed["message"], F.lit(0)).isNotNull(), F.lit(False))


def _parses_as_value(raw: Column) -> Column:
    """Whether ``raw`` also parses as the value of a single field.

    Text that closes the array of ``parse_payload`` and opens another one fits there,
    but then it cannot stand where one value has to.
    """
    parsed = F.from_json(F.concat(F.lit('{"message":'), raw, F.lit(',"end":true}')), _VALUE_SCHEMA, _PARSE_OPTIONS)
    return F.coalesce(parsed[CORRUPT].isNull() & parsed["end"], F.lit(False))


def _has_declared_types(raw: Column) -> Column:
    """Whether text fields hold text or numbers, and hashtags an array of text."""
    value = F.try_parse_json(raw)

    def type_of(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant")), F.lit("VOID"))

    texts = [type_of(f).rlike(r"^(VOID|STRING|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$") for f in TEXT_FIELDS]
    return reduce(and_, texts, type_of("hashtags").isin("VOID", "ARRAY<VOID>", "ARRAY<STRING>"))


def has_right_shape(raw: Column, post: Column) -> Column:
    """Whether every field has a type that it may have.

    The parser turns any value into text where text is declared.  A value that was no
    text starts like an object, an array, a number or a truth value, so only messages
    with such a field are parsed again with their types.
    """
    doubtful = [post[f].rlike(r"^([{\[]|true$|false$)") for f in TEXT_FIELDS]
    tags = F.exists(post["hashtags"], lambda tag: tag.rlike(r"^([-{\[0-9]|true$|false$)"))
    closes_array = raw.rlike(r"\}\s*\]")
    in_doubt = reduce(or_, [F.coalesce(d, F.lit(False)) for d in (*doubtful, tags)])
    return F.when(closes_array, _parses_as_value(raw)).otherwise(True) & F.when(
        in_doubt, _has_declared_types(raw)
    ).otherwise(True)


def reject_reason(raw: Column, parsed: Column, post: Column, event_time: Column) -> Column:
    """First reason that applies, or null for a valid message."""
    return (
        F.when(~is_one_object(parsed), F.lit(BAD_JSON))
        .when(~has_right_shape(raw, post), F.lit(BAD_JSON))
        .when(post["id"].isNull() | (post["id"] == ""), F.lit(NO_ID))
        .when(event_time.isNull(), F.lit(BAD_TIME))
    )


@cache
def decoded_fields() -> Column:
    """The post fields, ``timestamp`` and ``reason`` of the payload text ``raw``.

    Micro-batches share the expression: building it takes longer than decoding a few
    messages.
    """

    def fields(parsed: Column) -> Column:
        post = F.get(parsed["message"], F.lit(0))
        return let(
            parse_instant(post["timestamp"]),
            lambda event_time: F.struct(
                *[post[f].alias(f) for f in POST_FIELDS],
                event_time.alias("timestamp"),
                reject_reason(F.col("raw"), parsed, post, event_time).alias("reason"),
            ),
        )

    return let(parse_payload(F.col("raw")), fields)


def classify_messages(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Every message with its decoded fields and ``reason`` (null when valid).

    Output: ``keep`` columns, ``raw`` (the payload text), the post fields,
    ``timestamp`` (the parsed event time) and ``reason``.

    The payload is parsed once per message inside a generator: a filter on
    ``reason`` cannot be pushed below a generator, so splitting valid from
    refused rows never re-parses the payload (a plain projection would be
    substituted into the pushed-down filter and parsed again).
    """
    raw = payload_text(F.col("value"))
    staged = messages.select(*keep, raw.alias("raw"))
    return staged.select(*keep, "raw", F.inline(F.array(decoded_fields())))


def valid_posts(classified: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """The accepted messages as typed posts."""
    return classified.where(F.col("reason").isNull()).select(
        *keep, "id", "user", "text", "hashtags", "timestamp", "location", "true_sentiment"
    )


def rejected_messages(classified: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """The refused messages with their reason and raw text."""
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason", "raw")


def decode_posts(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Valid posts of a message DataFrame (batch or stream)."""
    return valid_posts(classify_messages(messages, keep), keep)


def raw_event_times(messages: DataFrame) -> DataFrame:
    """``raw_time`` and ``event_time`` of every object payload with a timestamp field.

    ``raw_time`` is the field as text (a number as its digits, JSON null as
    null); the time is read on its own, so a bad shape elsewhere in the
    payload does not hide it.
    """
    raw = payload_text(F.col("value"))
    staged = messages.select("partition", "offset", raw.alias("raw"))
    has_field = F.array_contains(F.json_object_keys("raw"), "timestamp")
    raw_time = F.get_json_object("raw", "$.timestamp")
    return staged.where(F.coalesce(has_field, F.lit(False))).select(
        "partition", "offset", raw_time.alias("raw_time"), parse_instant(raw_time).alias("event_time")
    )
