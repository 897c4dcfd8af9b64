"""Jobs over the post store filled by the bulk loader.

"Stored posts" are the rows a reset bulk load of ``loaded_posts`` leaves in
the store: one per id, from its largest load batch.  The report jobs build
that view with the loader's own rule and report on it; ``direct_load_posts``
performs the load itself and reads the store back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashtags import extract_hashtags as extract_tags
from ..operators import alerts, hashtag_stats, reports
from ..operators.history import version_history
from ..operators.loader import direct_load
from ..operators.relabel import relabel
from ..operators.store import AlertStore, PostStore
from ..schemas import ALERT_COLUMNS, POST_COLUMNS
from ..session import run_dir
from ..sources import json_files, topic
from . import inputs

STORED_POSTS_SQL = """
SELECT DISTINCT ON (id) id, "user", text, hashtags, "timestamp", location, sentiment, true_sentiment
FROM loaded_posts ORDER BY id, load_batch DESC
"""


def direct_load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads ``loaded_posts`` into a reset post store and reads the store back."""
    store = PostStore(spark, run_dir(spark, "posts"))
    direct_load(store, inputs.loaded(spark, data_dir), reset=True)
    return store.read()


def load_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which version of each post readers see during a bulk load, from the loaded store.

    Each load batch is a group of rows that become visible together.
    """
    store = PostStore(spark, run_dir(spark, "posts"))
    direct_load(store, inputs.loaded(spark, data_dir), reset=True)
    return version_history(store.versions().select(*POST_COLUMNS, "_seq"), commit="_seq")


LOAD_VISIBILITY_SQL = """
SELECT *, lead(visible_from) OVER (PARTITION BY id ORDER BY visible_from) AS replaced_at
FROM (SELECT DISTINCT * RENAME (load_batch AS visible_from) FROM loaded_posts)
"""


def relabel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the loaded posts, which came with labels, and replaces the stored labels."""
    store = PostStore(spark, run_dir(spark, "posts"))
    direct_load(store, inputs.loaded(spark, data_dir), reset=True)
    return relabel(store, inputs.scorer(spark, data_dir))


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts written as JSON arrays and read back with the fixed schema."""
    path = run_dir(spark, "json-arrays")
    json_files.write_json_arrays(inputs.stored_posts(spark, data_dir), path)
    return json_files.read_json_array(spark, path)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sent and posts created by a load into an empty store."""
    store = PostStore(spark, run_dir(spark, "posts"))
    report = direct_load(store, inputs.loaded(spark, data_dir), reset=False)
    return spark.createDataFrame([(report["rows_sent"], report["rows_created"])], "rows_sent bigint, rows_created bigint")


LOAD_REPORT_SQL = "SELECT count(*) AS rows_sent, count(DISTINCT id) AS rows_created FROM loaded_posts"


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis(inputs.stored_posts(spark, data_dir))


KPIS_SQL = f"""
WITH s AS ({STORED_POSTS_SQL}), c AS (
  SELECT count(*) AS total_posts,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM s)
SELECT total_posts, positive_count, negative_count, neutral_count,
       coalesce(round_even(100.0 * positive_count / nullif(total_posts, 0), 1), 0) AS positive_pct,
       coalesce(round_even(100.0 * negative_count / nullif(total_posts, 0), 1), 0) AS negative_pct,
       coalesce(round_even(100.0 * neutral_count / nullif(total_posts, 0), 1), 0) AS neutral_pct
FROM c
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_distribution(inputs.stored_posts(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH s AS ({STORED_POSTS_SQL})
SELECT sentiment,
       CASE sentiment WHEN 'positive' THEN 'Positif' WHEN 'negative' THEN 'Négatif'
                      WHEN 'neutral' THEN 'Neutre' END AS label_fr,
       count(*) AS count
FROM s WHERE sentiment IS NOT NULL GROUP BY sentiment
"""


def timeline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timeline_counts(inputs.stored_posts(spark, data_dir))


TIMELINE_COUNTS_SQL = f"""
WITH s AS ({STORED_POSTS_SQL})
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       sentiment, count(*) AS count
FROM s WHERE sentiment IS NOT NULL GROUP BY ALL
"""


def timeline_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timeline_pivot(inputs.stored_posts(spark, data_dir))


TIMELINE_PIVOT_SQL = f"""
WITH s AS ({STORED_POSTS_SQL})
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM s WHERE sentiment IN ('positive', 'negative', 'neutral') GROUP BY ALL
"""


def post_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot(inputs.stored_posts(spark, data_dir))


POST_SNAPSHOT_SQL = f"""
WITH s AS ({STORED_POSTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, *
FROM s QUALIFY rank <= 100000
"""


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_posts(inputs.stored_posts(spark, data_dir))


RECENT_POSTS_SQL = f"""
WITH s AS ({STORED_POSTS_SQL}),
top AS (SELECT * FROM s ORDER BY "timestamp" DESC, id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY "timestamp", id) AS INTEGER) AS rank,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time, "user", text,
       CASE sentiment WHEN 'positive' THEN 'Positif' WHEN 'negative' THEN 'Négatif'
                      WHEN 'neutral' THEN 'Neutre' END AS label_fr
FROM top
"""


def posts_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.posts_with_label(inputs.stored_posts(spark, data_dir), "negative")


POSTS_WITH_LABEL_SQL = f"WITH s AS ({STORED_POSTS_SQL}) SELECT * FROM s WHERE sentiment = 'negative'"


def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.live_status(inputs.stored_posts(spark, data_dir))


def _status_sql(source: str) -> str:
    return f"""
WITH s AS ({source}),
w AS (SELECT * FROM s WHERE "timestamp" > (SELECT max("timestamp") FROM s) - INTERVAL 30 MINUTE),
c AS (SELECT count(*) AS total_count,
             count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
             count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
             count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count FROM w)
SELECT total_count, negative_count, positive_count, neutral_count,
       100.0 * negative_count / total_count AS negative_pct,
       100.0 * positive_count / total_count AS positive_pct,
       100 * negative_count >= 60 * total_count AS negative_alert,
       100 * positive_count >= 80 * total_count AS positive_alert
FROM c WHERE total_count > 0
"""


LIVE_STATUS_SQL = _status_sql(STORED_POSTS_SQL)


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = inputs.stored_posts(spark, data_dir)
    return posts.select("id", extract_tags(F.col("text")).alias("tags"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_stats.hashtag_counts(inputs.stored_posts(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""
WITH s AS ({STORED_POSTS_SQL}), u AS (SELECT unnest(hashtags) AS hashtag FROM s)
SELECT hashtag, count(*) AS count FROM u WHERE hashtag IS NOT NULL GROUP BY hashtag
"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_stats.top_hashtags(inputs.stored_posts(spark, data_dir), k=10)


def _top_sql(counts: str) -> str:
    return f"""
WITH c AS ({counts})
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag COLLATE "binary") AS INTEGER) AS rank, hashtag, count
FROM c QUALIFY rank <= 10
"""


TOP_HASHTAGS_SQL = _top_sql(HASHTAG_COUNTS_SQL)


def top_hashtags_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_stats.top_hashtags(inputs.stored_posts(spark, data_dir), k=10, normalize=True)


TOP_HASHTAGS_NORMALIZED_SQL = _top_sql(
    f"""
WITH s AS ({STORED_POSTS_SQL}), u AS (SELECT unnest(hashtags) AS tag FROM s)
SELECT lower(regexp_replace(tag, '^#', '')) AS hashtag, count(*) AS count
FROM u WHERE tag IS NOT NULL GROUP BY 1
"""
)


def bucket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.bucket_alerts(inputs.stored_posts(spark, data_dir))


def _flag_sql(group_sql: str, keys: str) -> str:
    return f"""
WITH c AS ({group_sql})
SELECT {keys}, total_count, negative_count, positive_count, neutral_count,
       100.0 * negative_count / total_count AS negative_pct,
       100.0 * positive_count / total_count AS positive_pct,
       100 * negative_count >= 60 * total_count AS negative_alert,
       100 * positive_count >= 80 * total_count AS positive_alert
FROM c WHERE total_count >= 1 AND (100 * negative_count >= 60 * total_count OR 100 * positive_count >= 80 * total_count)
"""


_COUNTS = """count(*) AS total_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count"""

BUCKET_ALERTS_SQL = _flag_sql(
    f"""WITH s AS ({STORED_POSTS_SQL})
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start, {_COUNTS}
FROM s GROUP BY 1""",
    "bucket_start",
)


def batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per load batch, appended to an alert store and read back."""
    found = alerts.batch_alerts(inputs.loaded(spark, data_dir), "load_batch")
    store = AlertStore(spark, run_dir(spark, "alerts"))
    store.ensure()
    keyed = found.select(
        F.concat(F.lit("load_batch="), F.col("load_batch").cast("string")).alias("alert_key"),
        F.col("alert_time").alias("timestamp"),
        *alerts.FIGURES,
    )
    store.append(keyed, writer="load", batch=0)
    stored = store.read()
    return stored.select(
        F.regexp_extract("alert_key", r"^load_batch=(-?\d+)$", 1).cast("long").alias("load_batch"),
        F.col("timestamp").alias("alert_time"),
        *alerts.FIGURES,
    )


BATCH_ALERTS_SQL = _flag_sql(
    f"""SELECT load_batch, max("timestamp") AS alert_time, {_COUNTS} FROM loaded_posts GROUP BY load_batch""",
    "load_batch, alert_time",
)


def bulk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts exported as one JSON document per id, and read back."""
    docs = json_files.post_documents(inputs.stored_posts(spark, data_dir))
    path = run_dir(spark, "documents")
    json_files.export_documents(docs, path)
    return json_files.read_documents(spark, path)


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded posts encoded as topic messages, written to a topic folder and read back."""
    messages = topic.encode_posts(inputs.loaded(spark, data_dir))
    path = run_dir(spark, "topic")
    topic.publish_to_files(messages, path)
    return topic.read_messages(spark, path).select("key", "value")


def ensure_stores(posts: PostStore, alert_store: AlertStore) -> None:
    """Creates each store if it is absent; one that exists keeps its rows."""
    posts.ensure()
    alert_store.ensure()


def filled_stores(spark: SparkSession, data_dir: str, root: str) -> tuple[PostStore, AlertStore]:
    """New stores under ``root`` with the loaded posts and the logged alerts."""
    posts, alert_store = PostStore(spark, f"{root}/posts"), AlertStore(spark, f"{root}/alerts")
    ensure_stores(posts, alert_store)
    direct_load(posts, inputs.loaded(spark, data_dir))
    logged = inputs.alert_log(spark, data_dir).withColumnRenamed("alert_id", "alert_key")
    alert_store.append(logged, writer="log", batch=0)
    return posts, alert_store


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the post and alert stores when absent and lists their columns.

    The stores are filled and the step runs again, as on every start of a job; what
    is listed are the stores that it then leaves.
    """
    root = run_dir(spark, "stores")
    posts, alert_store = filled_stores(spark, data_dir, root)
    ensure_stores(posts, alert_store)
    rows = []
    for name, df in (("posts", posts.read()), ("alerts", alert_store.read().drop("alert_key"))):
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def merge_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job and the bulk loader upsert into one store; last write wins."""
    from ..operators.store import ORDER_COLUMNS

    store = PostStore(spark, run_dir(spark, "posts"))
    store.ensure()
    streamed = inputs.write_order(inputs.labelled(spark, data_dir))
    store.append(streamed.select(*POST_COLUMNS, *ORDER_COLUMNS), writer="stream", batch=0)
    direct_load(store, inputs.loaded(spark, data_dir), reset=False)
    return store.read()
