"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors near each other are stored in blocks, each with its forward index (the vectors
themselves) and the largest and smallest value of every component. For a query, the sum of
the best products of its components with those limits bounds every score in a block. Blocks
are scored from the highest bound down until the bounds fall below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.llm.tables import land

#: Vectors in a block, and vectors that blocks are grouped around.
BLOCK, PIVOTS = 256, 256
#: Queries that meet all blocks in one pass; more queries take more passes.
PASS_QUERIES = 20_000

_LONG = np.iinfo(np.int64)


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down (to 2**62 in size at most); null unless all of them are finite."""
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-(2.0**62)), F.least(F.lit(2.0**62), x.cast("double") * scale))))
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), whole)


def _matrix(rows: list, width: int) -> np.ndarray:
    """Rows as one array of doubles, short ones filled with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``; scores beyond 64 bits become the nearest limit."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    if most < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    exact = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
    return np.clip(exact, _LONG.min, _LONG.max).astype(np.int64)


class BlockSearch:
    """The best ``k`` of some blocks for each of many queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k

    def best(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Query position, vector ids and scores, for each query with any."""
        up, down = np.maximum(self.queries, 0), np.minimum(self.queries, 0)
        bounds = np.stack([up @ v.max(axis=0) + down @ v.min(axis=0) for _, v in blocks], axis=1)
        order = np.argsort(-bounds, axis=1, kind="stable")
        count = len(self.queries)
        top = np.full((count, self.k), _LONG.min)
        top_ids = np.full((count, self.k), _LONG.max)
        filled = np.zeros(count, dtype=np.int64)
        active = np.arange(count)
        for turn in range(len(blocks)):
            bound = bounds[active, order[active, turn]]
            # Bounds are sums of doubles: allow for their rounding, and search on at a tie.
            open_ = (filled[active] < self.k) | (bound * (1 + 1e-12 * np.sign(bound)) + 1 >= top[active, -1])
            active = active[open_]
            if not len(active):
                break
            chosen = order[active, turn]
            for b in np.unique(chosen):
                ids, vectors = blocks[b]
                some = active[chosen == b]
                scores = products(self.queries[some], vectors)
                own = ids[None, :] == self.ids[some][:, None]
                all_scores = np.concatenate([top[some], np.where(own, _LONG.min, scores)], axis=1)
                all_ids = np.concatenate([top_ids[some], np.where(own, _LONG.max, np.broadcast_to(ids, scores.shape))], axis=1)
                best = np.lexsort((all_ids, ~all_scores), axis=1)[:, : self.k]
                top[some] = np.take_along_axis(all_scores, best, axis=1)
                top_ids[some] = np.take_along_axis(all_ids, best, axis=1)
                filled[some] += (~own).sum(axis=1)
        for q in range(count):
            n = min(self.k, int(filled[q]))
            if n:
                yield q, top_ids[q, :n], top[q, :n]


def top_k(vectors: DataFrame, queries: DataFrame, *, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``.
    Returns ``query_id, rank, vec_id, score``, with ties going to the smaller id and fewer rows
    where there are fewer candidates. A vector never matches a query of the same id.

    Vectors that are null, or hold null, NaN or infinite components, take no part, nor do rows
    without an id; missing last components count as 0. Of
    queries that repeat an id, one is searched; repeated vectors are candidates each. Empty
    tables give an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), scale).alias("v")).where("vec_id is not null and v is not null")

    all_vectors = usable(vectors)
    asked = land(usable(queries).dropDuplicates(["vec_id"]), "search-queries")
    count, width = asked.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = max(width or 1, all_vectors.agg(F.max(F.size("v"))).first()[0] or 1)
    pivots = _matrix([r["v"] for r in all_vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], width)
    pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)

    @F.pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        return pd.Series((_matrix(list(v), width) @ pivots.T).argmax(axis=1).astype(np.int32))

    # A pivot near very many vectors is dealt to several tasks.
    near = all_vectors.withColumn("pivot", nearest("v")).repartition("pivot", F.pmod(F.xxhash64("vec_id"), F.lit(4)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                block = _matrix(part.column(1).to_pylist(), width)
                ids = np.array(part.column(0).to_pylist(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([block.tobytes()])], names=["ids", "block"])

    index = land(near.sortWithinPartitions("pivot").select("vec_id", "v").mapInArrow(packed, "ids binary, block binary"), "vector-blocks")
    passes = max(1, -(-count // PASS_QUERIES))
    found = None
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).collect()
        shared = spark.sparkContext.broadcast(
            BlockSearch(np.array([r["vec_id"] for r in rows], dtype=np.int64), _matrix([r["v"] for r in rows], width), k)
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = [
                    (np.frombuffer(a, dtype=np.int64), np.frombuffer(b).reshape(-1, width))
                    for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                ]
                if blocks and len(shared.value.ids):
                    for q, ids, scores in shared.value.best(blocks):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), shared.value.ids[q])), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"]
                        )

        part = index.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
