"""Bulk load of already labelled posts into the post store, with no scoring.

A load is a distributed write: each commit group of load batches is one
committed append, so its rows become visible together.  The write-order key
of a loaded row is ``(load time, 0, load_batch)``, so a later batch wins
within a load and a later load wins over earlier writes by any writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import POST_COLUMNS
from .store import ORDER_COLUMNS, PostStore


def load_rows(loaded_posts: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Loaded posts with the store's write-order key."""
    return loaded_posts.select(
        *POST_COLUMNS,
        F.lit(loaded_at).cast("timestamp").alias("_ts"),
        F.lit(0).alias("_part"),
        F.col("load_batch").cast("long").alias("_seq"),
        F.lit(0).alias("_rev"),
    )


def direct_load(
    store: PostStore,
    loaded_posts: DataFrame,
    reset: bool = False,
    commit_groups: int = 1,
    loaded_at: dt.datetime | None = None,
) -> dict:
    """Loads labelled posts by id; returns ``rows_sent`` and ``rows_created``.

    ``reset`` opens a new, empty generation first, so only loaded rows remain.
    ``commit_groups`` splits the load batches into that many contiguous ranges,
    each committed on its own, so readers see the load grow range by range.
    ``rows_created`` counts ids that were not in the store before the load.
    """
    spark = store.spark
    created_store = store.ensure()
    if reset:
        store.reset()
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    writer = f"load-{loaded_at:%Y%m%dT%H%M%S%f}"
    # Ids stored before this load: every version not written by it.
    before = None if (reset or created_store) else (
        store.versions().where(F.col("writer") != writer).select("id")
    )
    rows = load_rows(loaded_posts, loaded_at)
    gen = store.generation()
    if commit_groups <= 1:
        store.append(rows, writer=writer, batch=0, gen=gen)
    else:
        bounds = loaded_posts.agg(F.min("load_batch"), F.max("load_batch")).first()
        lo, hi = bounds[0], bounds[1]
        if lo is not None:
            step = max((hi - lo + 1 + commit_groups - 1) // commit_groups, 1)
            for i, start in enumerate(range(lo, hi + 1, step)):
                part = rows.where((F.col("_seq") >= start) & (F.col("_seq") < start + step))
                store.append(part, writer=writer, batch=i, gen=gen)
    sent = loaded_posts.count()
    ids = loaded_posts.select("id").distinct()
    created = ids.count() if before is None else ids.join(before.distinct(), "id", "left_anti").count()
    return {"rows_sent": sent, "rows_created": created}
