"""The history of a keyed store: from when to when a reader sees each version.

A bulk load makes its rows visible group by group.  With the validity of each version
written next to it, one distributed load serves readers of every point of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, commit: str, key: str = "id") -> DataFrame:
    """One row for each version of a ``key``, with ``visible_from`` and ``replaced_at``.

    ``commit`` is the column that numbers the groups of rows that become visible
    together.  ``replaced_at`` is the next commit that holds the same key, or null
    while a version is current.  Rows with the same key and commit are copies of one
    another; they are joined before the versions of a key are put in order.
    """
    values = [c for c in rows.columns if c not in (key, commit)]
    versions = rows.groupBy(key, F.col(commit).alias("visible_from")).agg(*[F.any_value(c).alias(c) for c in values])
    following = F.lead("visible_from").over(Window.partitionBy(key).orderBy("visible_from"))
    return versions.select(key, *values, "visible_from", following.alias("replaced_at"))


def as_of(history: DataFrame, commit: int) -> DataFrame:
    """What a reader sees after ``commit``: at most one version of each key."""
    current = F.col("replaced_at").isNull() | (F.col("replaced_at") > commit)
    return history.where((F.col("visible_from") <= commit) & current).drop("visible_from", "replaced_at")
