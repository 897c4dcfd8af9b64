"""Idempotent micro-batch sinks for ``foreachBatch``.

Every sink writes a micro-batch into folders named by its query and batch id and
replaces them when the batch is replayed, so a restart that re-runs the last
uncommitted batch leaves exactly one copy, and a query with a new checkpoint, whose batch ids
start again at 0, replaces nothing.  An exception inside a sink fails
the micro-batch, and the query stops without committing it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.alerts import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, threshold_alerts
from ..operators.ledger import partition_counts
from ..operators.store import (
    ORDER_COLUMNS,
    AlertStore,
    PostStore,
    Quarantine,
    child_values,
    message_order,
    path_exists,
    remove_folder,
)
from ..schemas import POST_COLUMNS
from ..session import run_dir
from .pipeline import classify, labelled, processed, rejects, spread_batch

STREAM_WRITER = "stream"


def stream_writer(batch: DataFrame) -> str:
    """The name a query stores its batches under: it stays the same when the
    query restarts from its checkpoint, and a new checkpoint gets a new one."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{STREAM_WRITER}-{query}" if query else STREAM_WRITER


class ResultTable:
    """Rows of a running aggregate, keyed by ``keys``, as an update-mode query
    emits them: each micro-batch writes the rows that changed under its batch
    id, and a reader keeps each key's row from the latest batch.

    Batch ids start again with a new checkpoint, so the batches of each query have a
    numbered folder of their own, and the latest query's figures count.

    State lives in the query's checkpoint; this table only holds results, so
    its size is the number of keys times the batches that touched them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def ensure(self, schema: T.StructType) -> None:
        if not path_exists(self.spark, self.path):
            fields = [T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())]
            empty = self.spark.createDataFrame([], T.StructType(schema.fields + fields))
            empty.write.mode("ignore").partitionBy("run", "batch").parquet(self.path)

    def _run(self, rows: DataFrame) -> str:
        """The folder name of the query that writes ``rows``, numbered in order."""
        query = stream_writer(rows)
        runs = child_values(self.spark, self.path, "run")
        known = [run for run in runs if run.endswith(f"-{query}")]
        return known[0] if known else f"{len(runs) + 1:08d}-{query}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.withColumns({"run": F.lit(self._run(rows)), "batch": F.lit(int(batch_id)).cast("long")})
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run", "batch").parquet(self.path)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows, batch_id)

    def read(self) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in (*self.keys, "run", "batch")]
        latest = F.max_by(F.struct(*values), F.struct("run", "batch")).alias("__row")
        grouped = rows.groupBy(*self.keys).agg(latest) if self.keys else rows.agg(latest).where(F.col("__row").isNotNull())
        return grouped.select(*self.keys, *[F.col("__row")[c].alias(c) for c in values])


def batch_alert(posts: DataFrame, writer: str, batch_id: int, negative: int, positive: int) -> DataFrame:
    """The micro-batch's alert row when a flag is set (none for an empty batch)."""
    out = threshold_alerts(posts, [], negative, positive)
    return out.select(F.lit(f"{writer}-batch-{batch_id}").alias("alert_key"), F.current_timestamp().alias("timestamp"), "*")


def _print_rows(rows) -> None:
    for row in rows:
        print(row.value, flush=True)


def echo(posts: DataFrame) -> None:
    """Prints every post in full as a line of JSON, on the console of the task that
    holds it, so that no micro-batch is brought to one machine to be shown."""
    posts.select(F.to_json(F.struct(*POST_COLUMNS)).alias("value")).foreachPartition(_print_rows)


LEDGER_KEYS = ["batch_id", "partition"]


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` read back from a folder of their own, which is removed at the end.

    Every query on cached rows is planned with all the expressions behind them, here the
    lexicon and the scoring rules, which costs each micro-batch time.  Rows read from
    files have a short plan, and they outlive the executor that computed them.
    """
    path = run_dir(rows.sparkSession, "micro-batch")
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        remove_folder(rows.sparkSession, path)


class LabelStoreSink:
    """Labels a micro-batch once and hands it to several sinks.

    Valid posts are upserted into the post store.  Refused messages go to the
    quarantine, an alert to the alert store if the whole micro-batch reaches a
    threshold, and what was read of each topic partition to the ledger, where these
    are given.  ``console`` prints the labelled posts too.
    """

    def __init__(
        self,
        scorer,
        store: PostStore,
        quarantine: Quarantine | None = None,
        alerts: AlertStore | None = None,
        ledger: ResultTable | None = None,
        console: bool = False,
        negative: int = NEGATIVE_THRESHOLD,
        positive: int = POSITIVE_THRESHOLD,
    ):
        self.scorer = scorer
        self.store = store
        self.quarantine = quarantine
        self.alerts = alerts
        self.ledger = ledger
        self.console = console
        self.negative = negative
        self.positive = positive

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        writer = stream_writer(batch)
        with computed_once(processed(classify(spread_batch(batch)), self.scorer)) as messages:
            posts = messages.where(F.col("reason").isNull())
            if self.quarantine is not None:
                self.quarantine.append(rejects(messages), writer, batch_id, replace=True)
            stored = posts.withColumns(message_order()).select(*POST_COLUMNS, *ORDER_COLUMNS)
            self.store.append(stored, writer, batch_id, replace=True)
            if self.alerts is not None:
                alert = batch_alert(posts, writer, batch_id, self.negative, self.positive)
                self.alerts.append(alert, writer, batch_id, replace=True)
            if self.ledger is not None:
                read = partition_counts(messages, self.negative, self.positive)
                self.ledger.write(read.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
            if self.console:
                echo(posts)


class QuarantineSink:
    """Writes a micro-batch's refused messages to the quarantine table."""

    def __init__(self, quarantine: Quarantine):
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(rejects(classify(batch)), stream_writer(batch), batch_id, replace=True)


class BatchAlertSink:
    """Appends one alert row per micro-batch whose share reaches a threshold."""

    def __init__(self, scorer, alerts: AlertStore, negative: int = NEGATIVE_THRESHOLD, positive: int = POSITIVE_THRESHOLD):
        self.scorer = scorer
        self.alerts = alerts
        self.negative = negative
        self.positive = positive

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        posts = labelled(classify(spread_batch(batch)), self.scorer)
        writer = stream_writer(batch)
        alert = batch_alert(posts, writer, batch_id, self.negative, self.positive)
        self.alerts.append(alert, writer, batch_id, replace=True)
