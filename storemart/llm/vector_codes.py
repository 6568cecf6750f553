"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import remove_own_table, ship_code
from storemart.sources.layers import work_root

#: Scaled components beyond this size would overflow exact 64-bit distances and sums.
LARGEST = 2**26

#: A row is a vector with its codes, or one task's totals over the vectors it coded (then all other columns are null).
STATE = "id long, label string, vector array<int>, codes binary, error long, totals array<long>"


def squared(rows: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = rows - entry
    return np.einsum("ij,ij->i", apart, apart)


class Codebook:
    """The entries of one part, their distances from each other, and the balls that need no work.

    `radii` are the greatest squared distances of an entry's members in the
    last round, and `moved` tells which entries changed since then.
    """

    def __init__(self, entries: np.ndarray, radii: np.ndarray | None = None, moved: np.ndarray | None = None):
        self.entries = entries
        self.apart = np.stack([squared(entries, entry) for entry in entries])
        self.near = [np.array([j for j in np.argsort(row, kind="stable") if j != i], np.int64) for i, row in enumerate(self.apart)]
        self.stable = np.zeros(len(entries), bool)
        if moved is not None:
            reached = self.apart <= 4 * radii[:, None]
            self.stable = ~moved & ~(reached & moved[None, :]).any(axis=1)

    def assign(self, rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the nearest entries and the squared distances to them, given the last round's codes.

        An entry can only win a row from the row's present one if it is at
        most twice as far from that one as the row is. So the ball's radius
        names the entries to look at, a row closer than half the way to the
        nearest of them is in the stable core, and a row in the k-th ring is
        compared with the k nearest entries. Comparisons are exact integers;
        a tie goes to the lower code.
        """
        best, error = codes.copy(), np.empty(len(rows), np.int64)
        order = np.argsort(codes, kind="stable")
        cuts = np.searchsorted(codes[order], np.arange(len(self.entries) + 1))
        for own in range(len(self.entries)):
            ball = order[cuts[own]:cuts[own + 1]]
            if not len(ball):
                continue
            members, near = rows[ball], self.near[own]
            least = squared(members, self.entries[own])
            if not self.stable[own]:
                ring = np.searchsorted(self.apart[own][near], 4 * least, side="right")
                code = np.full(len(ball), own)
                for k in range(ring.max()):
                    inside = np.flatnonzero(ring > k)
                    away = squared(members[inside], self.entries[near[k]])
                    wins = (away < least[inside]) | ((away == least[inside]) & (near[k] < code[inside]))
                    least[inside[wins]], code[inside[wins]] = away[wins], near[k]
                best[ball] = code
            error[ball] = least
        return best, error


def code_rows(state: DataFrame, codebooks: list[Codebook]) -> DataFrame:
    """The rows with new codes and, last of each task, its totals: each entry's members, their sum and the ball's radius."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, (entries, width) = len(codebooks), codebooks[0].entries.shape
        counts, radii = np.zeros((2, parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        names = ["id", "label", "vector", "codes", "error", "totals"]
        kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            error = np.zeros(len(rows), np.int64)
            for part, codebook in enumerate(codebooks):
                codes[:, part], away = codebook.assign(rows[:, part], codes[:, part])
                error += away
                for entry in range(entries):
                    own = codes[:, part] == entry
                    if own.any():
                        counts[part, entry] += own.sum()
                        sums[part, entry] += rows[own, part].sum(axis=0)
                        radii[part, entry] = max(radii[part, entry], away[own].max())
            coded = pa.array([row.tobytes() for row in codes.astype(np.uint8)], kinds[3])
            columns = [*(column.cast(kind) for column, kind in zip(batch.columns[:3], kinds, strict=False)), coded, pa.array(error), pa.nulls(len(rows), kinds[5])]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if counts.any():
            together = np.concatenate([counts.ravel(), sums.ravel(), radii.ravel()])
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, kind) for kind in kinds[:5]), pa.array([together.tolist()], kinds[5])], names=names)

    return state.filter("codes is not null").mapInArrow(run, STATE)


def next_codebooks(state: DataFrame, books: np.ndarray) -> list[Codebook]:
    """Entries moved to their members' means, worked out from the totals of all tasks; Spark adds them up place by place."""
    size = books.shape[0] * books.shape[1]
    places = state.filter("totals is not null").select(F.posexplode("totals").alias("place", "value"))
    is_radius = F.col("place") >= size + books.size
    found = places.groupBy("place").agg(F.coalesce(F.sum(F.when(~is_radius, F.col("value"))), F.max("value")).alias("value"))
    totals = np.array([value for _, value in sorted(found.collect())], np.int64)
    counts, sums, radii = totals[:size].reshape(books.shape[:2]), totals[size:-size].reshape(books.shape), totals[-size:].reshape(books.shape[:2])
    moved = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
    return [Codebook(new, far, (new != old).any(axis=1)) for new, old, far in zip(moved, books, radii, strict=True)]


def smallest_ids(rows: DataFrame, count: int) -> list[int]:
    """The smallest distinct ids; each task names its own first, so that no other id is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.empty(0, np.int64)
        for batch in batches:
            least = np.unique(np.concatenate([least, batch.column(0).to_numpy()]))[:count]
        yield pa.RecordBatch.from_arrays([pa.array(least)], names=["id"])

    found = rows.filter("id is not null").select("id").mapInArrow(run, "id long")
    return [row.id for row in found.distinct().orderBy("id").limit(count).collect()]


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    Components are scaled and rounded down to integers, and each vector is
    cut into equal parts. A part's codebook starts as that part of the
    vectors with the smallest ids; each round assigns every part to its
    nearest entry and moves the entry to its members' mean, rounded down.
    Entries without members stay. Every round reads the vectors once and
    writes them with their new codes, so a lost executor repeats tasks of one
    round only; what reaches the driver is as large as the codebooks.

    The rows hold the id column, the label column as text, `codes` (one byte
    a part) and `error`, the sum of squared distances. Vectors that are null
    or hold null or non-finite components are left out. Shorter vectors, and
    lengths that the parts don't divide, read as padded with zeros. Repeated
    rows all count; of different vectors with one id, the smallest starts an
    entry, and a null id never does. With fewer ids than entries the codebook
    is shorter, and without any vector that has an id there are no codes. A component above
    `LARGEST` after scaling is an error.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    numbers = F.col(vector_column).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = F.when(F.forall(numbers, lambda x: F.abs(x * scale) < LARGEST), numbers).otherwise(F.raise_error(F.lit("a component is too large to compress")))
    whole = vectors.filter(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.transform(small, lambda x: F.floor(x * scale).cast("int")).alias("vector"))
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    first = whole.filter(F.col("id").isin(smallest_ids(whole, entries))).groupBy("id").agg(F.min(padded).alias("vector")).orderBy("id").collect()
    books = np.array([row.vector for row in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    renamed = [F.col("id").alias(id_column), F.col("label").alias(label_column), "codes", "error"]
    state = whole.select(
        "id", "label", padded.alias("vector"), F.lit(bytes(parts)).alias("codes"), F.lit(0).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("totals"))
    if not first:
        return state.limit(0).select(*renamed), books
    root = work_root(spark, "codes", uuid.uuid4().hex)
    codebooks = [Codebook(book) for book in books]
    for turn in range(rounds + 1):
        code_rows(state, codebooks).write.option("compression", "zstd").parquet(f"{root}/{turn}")
        if turn:
            remove_own_table(spark, f"{root}/{turn - 1}")
        state = spark.read.schema(STATE).parquet(f"{root}/{turn}")
        if turn < rounds:
            codebooks = next_codebooks(state, books)
            books = np.stack([codebook.entries for codebook in codebooks])
    return state.filter("codes is not null").select(*renamed), books
