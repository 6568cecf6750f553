"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.llm.common import saved, ship_code

#: Queries sent to all tasks at once; more are searched in further passes.
QUERIES = 4096
#: Segments of each resolution, coarse to fine.
SEGMENTS = (1, 4, 16)
#: Vectors compared at once.
ROWS = 2048


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that inner products of two such rows bound those of the vectors.

    In a segment of n components the product is n times the means' product
    plus the deviations' inner product, which is n times the product of the
    standard deviations at most. So it also bounds the distance from below:
    |x - y|^2 = |x|^2 + |y|^2 - 2 xy.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([part.shape[1] for part in parts])
    return np.hstack([np.stack([part.mean(axis=1) for part in parts], 1) * root, np.stack([part.std(axis=1) for part in parts], 1) * root])


class Search:
    """The best `k` rows seen so far for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, n) for n in SEGMENTS if n < vectors.shape[1]]
        self.least = np.full(len(ids), -np.inf)
        self.best = np.empty((0, 3), np.int64)  # query, row id, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        query, row = np.nonzero(self.ids[:, None] != ids[None, :])
        for level, n in zip(self.levels, SEGMENTS, strict=False):
            if not np.isfinite(self.least).any():
                break
            own = segment_statistics(vectors, n)
            if len(query) * 4 > len(self.ids) * len(ids):
                bound = (level @ own.T)[query, row]
            else:
                bound = np.einsum("ij,ij->i", level[query], own[row])
            # The slack covers rounding; a bound equal to the least score may still win by its id.
            alive = bound * (1 + 1e-9) + 1e-3 + 1e-9 * np.abs(bound) >= self.least[query]
            query, row = query[alive], row[alive]
        if len(query) * 4 > len(self.ids) * len(ids):
            score = (self.vectors @ vectors.T)[query, row]
        else:
            score = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", self.vectors[query[i:i + 65536]], vectors[row[i:i + 65536]]) for i in range(0, len(query), 65536))])
        alive = score >= self.least[query]
        found = np.stack([query[alive], ids[row[alive]], score[alive].astype(np.int64)], 1)
        every = np.concatenate([self.best, found])
        every = every[np.lexsort((every[:, 1], -every[:, 2], every[:, 0]))]
        starts = np.searchsorted(every[:, 0], every[:, 0])
        self.best = every[np.arange(len(every)) - starts < self.k]
        full = np.arange(len(every)) - starts == self.k - 1
        self.least[every[full, 0]] = every[full, 2]


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The `k` rows with the highest integer inner product for every query, ties to the smaller id.

    Components are scaled and rounded down to integers. Bounds from segment
    means and deviations, coarse to fine, discard rows that can't reach a
    query's k-th score so far; the rest are scored exactly. Queries are
    sent to the tasks in blocks of `QUERIES`.

    Returns `query_id`, `rank` (from 1), the id column and `score`. A query
    never finds rows of its own id. Vectors that are null or hold null or
    non-finite components take no part; shorter vectors read as padded with
    zeros. Rows that repeat an id and vector count once.
    """
    ship_code(vectors.sparkSession)

    def valid(rows: DataFrame) -> DataFrame:
        numbers = F.col(vector_column).cast("array<double>")
        finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite).select(
            F.col(id_column).cast("long").alias("id"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector"))

    def matrix(column: pa.Array | list, width: int) -> np.ndarray:
        lists = column.to_pylist() if isinstance(column, pa.Array) else column
        out = np.zeros((len(lists), width))
        for place, values in enumerate(lists):
            out[place, :len(values)] = values[:width]
        return out

    rows, asked = valid(vectors), saved(valid(queries).dropDuplicates(["id"]))
    blocks = -(-asked.count() // QUERIES)
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        width = max(map(len, part["vector"]), default=0) or 1
        sent = vectors.sparkSession.sparkContext.broadcast((part["id"].to_numpy(), matrix(list(part["vector"]), width)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, width=width) -> Iterator[pa.RecordBatch]:
            search = Search(*sent.value, k)
            for batch in batches:
                for begin in range(0, batch.num_rows, ROWS):
                    rows = batch.slice(begin, ROWS)
                    search.add(rows.column(0).to_numpy(), matrix(rows.column(1), width))
            ids = sent.value[0][search.best[:, 0]]
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(search.best[:, i]) for i in (1, 2))], names=["query_id", "id", "score"])

        part = rows.mapInArrow(run, "query_id long, id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.limit(0).select(F.col("id").alias("query_id"), "id", F.col("id").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
