"""Fixed schemas of the data model. Nothing in the library infers a schema."""

from pyspark.sql import types as T

# JSON payload of one message, as the stream job decodes it.  ``timestamp`` is
# text on the wire and is parsed separately (see functions.timeparse).
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("true_sentiment", T.StringType()),
    ]
)

# Columns of a message as a topic source returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A labelled post, the logical row of the post store.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("true_sentiment", T.StringType()),
    ]
)
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Labelled posts as the bulk loader sends them.
LOADED_POST_SCHEMA = T.StructType(
    POST_SCHEMA.fields + [T.StructField("load_batch", T.LongType())]
)

# One alert: the label counts of an evaluated group and the two flags.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("negative_count", T.LongType()),
        T.StructField("positive_count", T.LongType()),
        T.StructField("neutral_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("negative_pct", T.DoubleType()),
        T.StructField("positive_pct", T.DoubleType()),
        T.StructField("negative_alert", T.BooleanType()),
        T.StructField("positive_alert", T.BooleanType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]

# Alerts as the alert store keeps them, with their document id.
ALERT_LOG_SCHEMA = T.StructType([T.StructField("alert_id", T.StringType())] + ALERT_SCHEMA.fields)

LEXICON_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
)

MODIFIER_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("kind", T.StringType())]
)

LABELS = ("positive", "negative", "neutral")
ERROR_LABEL = "error"
