"""Exact top-k search by inner product over all vectors of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .metric_tree import MTree
from .texts import quoted

SCALE = 256
K = 5
# Queries that are held by the driver and by each task at a time.
BLOCK_QUERIES = 4096


def _vectors(values: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows with finite components only, by their number of components: row numbers and scaled whole components."""
    flat = np.asarray(values.flatten().to_numpy(zero_copy_only=False), float)
    sizes = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(values), 0), np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    out = {}
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        block = flat[first[rows][:, None] + np.arange(size)]
        fine = np.isfinite(block).all(axis=1)
        if fine.any():
            out[int(size)] = (rows[fine], np.floor(block[fine] * scale))
    return out


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = K,
            scale: int = SCALE, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank``, the id and ``score``.

    Components are multiplied by ``scale`` and rounded down, so scores are
    whole numbers and exact.  Ties go to the smaller id, and a query never finds
    its own id.  Each batch of vectors gets its own M-tree.  Queries come in
    blocks, all of them against all vectors.  Rows whose id or vector is null or
    that hold a null or non-finite component take no part; only vectors of equal
    length are compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    pick = [F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(vector_col)).cast("array<double>").alias("vector")]
    table = vectors.select(*pick).where("id is not null and vector is not null")
    found = []
    block: list = []
    wanted = queries.select(*pick).where("id is not null and vector is not null").dropDuplicates(["id"]).toLocalIterator()
    for row in wanted:
        block.append(row)
        if len(block) == block_queries:
            found.append(materialize(_search(table, block, k, scale), "nearest"))
            block = []
    if block or not found:
        found.append(_search(table, block, k, scale))
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(table: DataFrame, block: list, k: int, scale: int) -> DataFrame:
    """The best ``k`` of every batch of vectors for each query of a block."""
    ids = np.array([r["id"] for r in block], np.int64)
    queries = {size: (ids[rows], points) for size, (rows, points) in _vectors(pa.array([r["vector"] for r in block], pa.list_(pa.float64())), scale).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for size, (rows, points) in _vectors(batch.column(1), scale).items():
                if size not in queries:
                    continue
                tree = MTree(own[rows], points)
                out = [(i, *tree.search(i, q, k)) for i, q in zip(*queries[size], strict=True)]
                columns = [np.repeat([x[0] for x in out], [len(x[1]) for x in out]), np.concatenate([x[1] for x in out]), np.concatenate([x[2] for x in out])]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "id", "score"])

    return table.mapInArrow(run, "query_id long, id long, score long")
