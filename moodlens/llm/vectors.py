"""Vector tables and block-wise search that the vector operators share.

Queries meet vectors in cells of bounded size.  A cell holds a slice of the
vectors and the queries that have to see it, and gives at most the best few of
the slice for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one cell.
CELL_VECTORS, CELL_QUERIES = 8192, 2048

FOUND = "query_id long, vec_id long, score {}"
#: Types that scores can have: the second is for whole numbers of any size.
SCORES = {"double": pa.float64(), "decimal(38,0)": pa.decimal128(38, 0)}


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part.

    Rows with a null id, a null vector, or a null or non-finite component are
    left out.  A repeated ``vec_id`` counts once, with its smallest vector.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """The lists of a column as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def in_cells(
    vectors: DataFrame, queries: DataFrame, best: Callable[[pa.Table, pa.Table], pa.Table], score: str = "double"
) -> DataFrame:
    """``best(vectors, queries)`` for every value of ``cell`` that both sides have,
    with scores of the type ``score``."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return found_table([], [], [], score)
        return best(left, right)

    left, right = vectors.select("cell", "vec_id", "vector"), queries.select("cell", "query_id", "vector", "bound")
    return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(run, FOUND.format(score))


def found_table(query_ids, vec_ids, scores, score: str = "double") -> pa.Table:
    return pa.table(
        {"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, SCORES[score])}
    )


def highest(scores: np.ndarray, ids: np.ndarray, k: int, bounds: np.ndarray, exact=None, slack=0.0) -> tuple:
    """Row indexes, column indexes and scores of each row's ``k`` highest scores
    that reach its bound; of equal scores those with smaller ids.

    If ``scores`` are off by up to ``slack``, ``exact(rows, columns)`` gives the
    scores that decide.
    """
    if scores.shape[1] > k:
        bounds = np.maximum(bounds, np.partition(scores, -k, axis=1)[:, -k])
    rows, columns = np.nonzero((scores >= (bounds - slack)[:, None]) & (scores > -np.inf))
    values = scores[rows, columns] if exact is None else exact(rows, columns)
    order = np.lexsort((ids[columns], -values, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], values[order]


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank`` from 1; of equal
    scores the smaller ``vec_id`` comes first."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_bounds(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``queries`` with ``bound``, the ``k``-th best score found so far."""
    known = top(found, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    return queries.join(known, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))


def slices(rows: Column, size: int) -> Column:
    """How many slices of at most about ``size`` hold ``rows`` rows."""
    return F.ceil(rows / size).cast("long")
