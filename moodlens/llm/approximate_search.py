"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by a pseudo-rotation, three rounds of random
signs and a fast Hadamard transform, and files a vector under the signed axis
that it is nearest to.  A query looks under its several nearest axes in every
table.  Everything it finds there is ranked by the exact inner product.  A query
that finds too few vectors there is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .vectors import CELL_QUERIES, CELL_VECTORS, found_table, highest, in_cells, matrix, slices, top, usable, with_bounds

TABLES = 12
#: Axes that a query looks under in each table.
PROBES = 12
#: Relative error allowed for products that are computed in blocks.
ROUNDING = 1e-12


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / width**0.5


def nearest_axes(vectors: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The ``axes`` nearest signed axes of each vector in a table, nearest first.
    Axis ``i`` counts as ``2 i``, its opposite as ``2 i + 1``."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs)
    signed = np.stack([turned, -turned], axis=2).reshape(len(vectors), 2 * width)
    return np.argsort(-signed, axis=1, kind="stable")[:, :axes]


def _axes(vectors: DataFrame, width: int, axes: int) -> DataFrame:
    """``vectors`` with a row for each table and each of the nearest axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            keys = [(nearest_axes(rows, t, axes) + (t << 32)).tolist() for t in range(TABLES)]
            flat = [sum(per_table, []) for per_table in zip(*keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(flat, pa.list_(pa.int64()))],
                ["vec_id", "vector", "keys"],
            )

    keyed = vectors.mapInArrow(run, "vec_id long, vector array<double>, keys array<long>")
    return keyed.select("vec_id", "vector", F.posexplode("keys").alias("position", "key")).withColumn(
        "probe", F.col("position") % axes
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector`` (doubles); a query never finds its
    own id and gets fewer than ``k`` rows only if there are fewer vectors.  Returns
    ``query_id``, ``vec_id``, ``score`` (the exact product) and ``rank``; equal
    scores go to smaller ids.  Zero vectors have no direction
    and are left out.  A frequent direction is split into slices of bounded
    size, and every slice is searched.
    """

    has_direction = F.exists("vector", lambda x: x != 0)
    vectors, queries = vectors.where(has_direction), queries.where(has_direction)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = left.column("vec_id").to_numpy(), right.column("query_id").to_numpy()
        v, q = matrix(left.column("vector"), width), matrix(right.column("vector"), width)
        scores = q @ v.T
        slack = ROUNDING * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
        scores[query_ids[:, None] == ids] = -np.inf
        # Summed pair by pair, a product is the same in every cell.
        product = lambda rows, columns: (q[rows] * v[columns]).sum(axis=1)
        rows, columns, products = highest(scores, ids, k, right.column("bound").to_numpy(), product, slack)
        return found_table(query_ids[rows], ids[columns], products)

    filed = tables.written(_axes(vectors, width, 1), "filed_vectors")
    sizes = tables.written(filed.groupBy("key").agg(slices(F.count("*"), CELL_VECTORS).alias("slices")), "axis_sizes")
    cells = filed.join(sizes, "key").withColumn("cell", F.struct("key", F.pmod(F.xxhash64("vec_id"), "slices").alias("slice")))

    asked = tables.written(_axes(queries, width, PROBES).withColumnRenamed("vec_id", "query_id"), "asked_axes")

    def ask(probes: DataFrame) -> DataFrame:
        spread = probes.join(sizes, "key").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        return in_cells(cells, spread.withColumn("cell", F.struct("key", "slice")), best)

    home = tables.written(ask(asked.where("probe = 0").withColumn("bound", F.lit(float("-inf")))), "nearest_axis")
    found = home.union(ask(with_bounds(asked.where("probe > 0"), home.distinct(), k))).distinct()
    found = tables.written(found, "near_axes")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.select(F.col("vec_id").alias("query_id"), "vector").join(enough, "query_id", "left_anti")
    short = tables.written(short, "short_queries")
    n_short = short.count()
    if not n_short:
        return top(found, k)
    blocks, groups = max(1, -(-vectors.count() // CELL_VECTORS)), -(-n_short // CELL_QUERIES)
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n).cast("long"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    everything = vectors.withColumn("block", part("vec_id", blocks)).withColumn("group", each(groups))
    again = short.withColumn("group", part("query_id", groups)).withColumn("block", each(blocks))
    again = again.withColumn("bound", F.lit(float("-inf")))
    cell = F.struct("block", "group")
    return top(found.union(in_cells(everything.withColumn("cell", cell), again.withColumn("cell", cell), best)).distinct(), k)


def approximate_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """About the ``k`` nearest other ``embeddings`` for every vector whose id is
    divisible by 20."""
    vectors = tables.written(usable(tables.embeddings(spark, data_dir)), "usable_vectors")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k).select("query_id", "rank", "vec_id", "score")
