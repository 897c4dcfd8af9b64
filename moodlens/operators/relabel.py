"""Relabelling of a post store, as after a change of the lexicon or the scoring rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import label_from_compound
from ..functions.scoring import Scorer
from ..schemas import POST_COLUMNS
from ..session import run_dir
from .store import ORDER_COLUMNS, PostStore


def relabel(store: PostStore, scorer: Scorer) -> DataFrame:
    """Scores every stored post and stores the labels that differ.

    Returns one row for each post: ``id``, ``previous_sentiment`` as it was stored,
    ``compound``, the new ``sentiment`` and whether it ``changed`` (a missing label
    always does).  All other fields stay as they are, and running it again with the
    same terms stores nothing.

    Only posts whose label changes are written again, as the next revision of the
    stored version.  A message that is newer than that version therefore still wins,
    even if it is stored while this runs.  The outcome is written first and the store
    is filled from it, so a task that runs twice does not see labels of this run.
    """
    spark = store.spark
    run = run_dir(spark, "relabelling")
    scored = scorer.with_scores(store.read(with_order=True), "text")
    label = label_from_compound(F.col("compound"))
    changed = ~F.coalesce(F.col("sentiment") == label, F.lit(False))
    outcome = scored.select(
        "id",
        F.col("sentiment").alias("previous_sentiment"),
        "compound",
        label.alias("new_sentiment"),
        changed.alias("changed"),
        F.when(changed, F.struct(*[c for c in POST_COLUMNS + ORDER_COLUMNS if c != "id"])).alias("version"),
    )
    outcome.write.parquet(run)
    outcome = spark.read.schema(outcome.schema).parquet(run)
    revised = outcome.where("changed").select("id", "new_sentiment", "version.*").withColumns(
        {"sentiment": F.col("new_sentiment"), "_rev": F.coalesce("_rev", F.lit(0)) + 1}
    )
    store.append(revised, writer=f"relabel-{run.rsplit('/', 1)[-1]}", batch=0)
    return outcome.select(
        "id", "previous_sentiment", "compound", F.col("new_sentiment").alias("sentiment"), "changed"
    )
