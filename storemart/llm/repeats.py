"""Find passages that an earlier document already holds, in any unit: words or bytes.

Every window of a text picks one landmark inside it by content alone, so
equal windows pick equal landmarks. Neighbouring windows with the same
landmark form a block. Only blocks whose landmark occurs in several
documents can hold a repeated window; equal blocks are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import new_path, remove_own_table, ship_code, small_batches, written

#: Units of a window.
WINDOW = 50

#: Different blocks around one landmark that one task may compare.
CROWD = 10_000

WEIGHT = np.uint64(0x9E3779B97F4A7C15)

#: Units of several texts that are cut in one go; a longer text is cut alone.
TOGETHER = 250_000

BLOCKS = "id long, start int, n int, landmark long, block long"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def least_values(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of `width` values."""
    best, size = values, 1
    while size < width:
        step = min(size, width - size)
        best, size = np.minimum(best[:-step], best[step:]), size + step
    return best


def prints(units: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint for each run of units: their hashes, summed with a weight for each place in the run."""
    weights = np.full(len(units) + 1, WEIGHT)
    weights[0] = 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(units.astype(np.uint64)) * np.cumprod(weights)[:-1])))
    weights[1:] = pow(int(WEIGHT), -1, 2**64)
    return mixed((sums[ends] - sums[begins]) * np.cumprod(weights)[begins] + (ends - begins).astype(np.uint64))


def blocks(sizes: np.ndarray, marks: np.ndarray, first: int, width: int) -> tuple[np.ndarray, ...]:
    """The blocks of several texts, laid end to end, as arrays: text, start, end, landmark.

    A block's windows start from its start on and before its end.

    `marks` ranks the possible landmarks; a window sees those from `first`
    places after its start, `width` places wide. So no window of one text
    sees what another text changed. A landmark that returns within a window's
    length would make longer blocks; these are cut after `width` windows.
    """
    windows = sizes.sum() - WINDOW + 1
    text, limits = np.repeat(np.arange(len(sizes)), sizes)[:windows], np.cumsum(sizes)
    landmarks = least_values(marks[first:first + windows + width - 1], width)
    inside = np.arange(windows) + WINDOW <= limits[text]
    changes = (landmarks[1:] != landmarks[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(np.concatenate(([True], changes)))
    ends = np.append(starts[1:], windows)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    pieces = -(-(ends - starts) // width)
    piece = counting_up(pieces)
    starts = np.repeat(starts, pieces) + piece * width
    ends = np.minimum(starts + width, np.repeat(ends, pieces))
    return text[starts], starts, ends, landmarks[starts]


def struct_fields(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A column of lists of structs as the length of each list and, for all lists end to end, one array per field."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    items = column.flatten()
    return lengths, {field.name: values.to_numpy(zero_copy_only=False) for field, values in zip(items.type, items.flatten(), strict=True)}


def counting_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, from the start again for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def with_texts(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """One row for each document (id, text, parts) that holds some of the blocks."""
    parts = parts.groupBy("id").agg(F.collect_list(F.struct("landmark", "block", "last", "start", "n")).alias("parts"))
    return parts.join(docs.select("id", "text"), "id").select("id", "text", "parts")


def compare_prints(parts: DataFrame, docs: DataFrame, units_of: Callable[[str | None], np.ndarray]) -> DataFrame:
    """The smallest id for the windows of the blocks, by landmark and fingerprint: 128 bits for each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lengths, parts = struct_fields(batch.column(2))
            ends = np.cumsum(lengths)
            for id_, text, begin, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends - lengths, ends, strict=True):
                landmark, block, last, start, n = (parts[name][begin:end] for name in ("landmark", "block", "last", "start", "n"))
                place = counting_up(n)
                begins = np.repeat(start, n) + place
                window = prints(units_of(text), begins, begins + WINDOW)
                columns = np.repeat(landmark, n), window.view(np.int64), np.repeat(block, n), np.repeat(last, n), np.full(len(place), id_), place.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["landmark", "window", "block", "last", "id", "place"])

    windows = written(with_texts(parts, docs).mapInArrow(run, "landmark long, window long, block long, last long, id long, place int"))
    firsts = windows.groupBy("landmark", "window").agg(F.min("id").alias("first"))
    return windows.join(firsts, ["landmark", "window"]).filter("first < last").groupBy("block", "first").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("windows"))


def repeated_windows(
    docs: DataFrame, units_of: Callable[[str | None], np.ndarray], marks_of: Callable[[np.ndarray], np.ndarray], first: int, width: int,
    compare: Callable[[DataFrame, DataFrame], DataFrame] | None = None, crowd: int = CROWD,
) -> DataFrame:
    """For each document (id, text) with repeats, its repeated windows as (id, spans of start and windows).

    `windows` has one bit for each window from `start` on. `units_of` splits a text and `marks_of` ranks the landmarks of such
    units; see `blocks` for `first` and `width`, 63 at most. All windows of a block that is the only one
    around its landmark first start where the block does. Other blocks may
    share a part of their windows. `compare` takes those (landmark, block,
    id of the first document, `last` of the last one, start, n) with the
    documents and returns (block, first, windows): the smallest id that
    holds each of its windows, if that is smaller than `last`.
    Fingerprints of windows do so without it, and for landmarks with more
    than `crowd` different blocks. A window is repeated where that id is
    smaller than the document's.

    Each step is written and its shuffles are dropped, so the disk holds one
    step at a time.
    """
    spark = docs.sparkSession
    ship_code(spark)

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
        """Ids, sizes, units and blocks of several texts at a time."""
        ids, waiting, size = [], [], 0
        for batch in small_batches(batches):
            for id_, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids.append(id_)
                waiting.append(units_of(text))
                size += len(waiting[-1])
                if size >= TOGETHER:
                    yield cut(ids, waiting)
                    ids, waiting, size = [], [], 0
        if size >= WINDOW:
            yield cut(ids, waiting)

    def cut(ids: list[int], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        units, sizes = np.concatenate(texts), np.array([len(own) for own in texts])
        return np.array(ids), sizes, units, blocks(sizes, marks_of(units), first, width)

    def landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, (text, _, _, landmark) in cuts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(landmark.view(np.int64))], names=["id", "landmark"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, units, (text, start, end, landmark) in cuts(batches):
            inside = start - (np.cumsum(sizes) - sizes)[text]
            block = prints(units, start, end + WINDOW - 1)
            columns = ids[text], inside.astype(np.int32), (end - start).astype(np.int32), landmark.view(np.int64), block.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["id", "start", "n", "landmark", "block"])

    holders = docs.select("id", "text").mapInArrow(landmarks, "id long, landmark long")
    found = docs.select("id", "text").mapInArrow(run, BLOCKS)
    # Written first, so that the join reads both sides from plain shuffles and Spark can split a very common landmark.
    several = new_path(spark)
    shared = written(holders.groupBy("landmark").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("landmark"), several)
    found = written(found.join(shared, "landmark"))
    remove_own_table(spark, several)
    distinct = found.groupBy("landmark", "block").agg(F.min(F.struct("id", "start", "n")).alias("first"), F.max("id").alias("last"))
    uncounted = new_path(spark)
    distinct = written(distinct.select("landmark", "block", "last", "first.*"), uncounted)
    distinct = written(distinct.join(distinct.groupBy("landmark").agg(F.count("*").alias("different")), "landmark"))
    remove_own_table(spark, uncounted)
    firsts = distinct.filter("different = 1 and id < last").select("block", F.col("id").alias("first"), F.expr("shiftleft(1L, n) - 1").alias("windows"))
    if compare:
        firsts = firsts.union(written(compare(distinct.filter(F.col("different").between(2, crowd)), docs)))
    crowded = distinct.filter(F.col("different") > (crowd if compare else 1))
    if not crowded.isEmpty():
        firsts = firsts.union(written(compare_prints(crowded, docs, units_of)))
    return written(
        found.select("id", "start", "block").join(firsts, "block").filter("first < id")
        .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    )


def covered(length: int, begins: np.ndarray) -> np.ndarray:
    """Which units of a text lie inside a repeated window; `begins` are the places where those start."""
    change = np.zeros(length + WINDOW + 1, np.int32)
    change[begins] = 1
    change[WINDOW:] -= change[:-WINDOW].copy()
    return np.cumsum(change[:length]) > 0


def window_starts(column: pa.ListArray) -> list[np.ndarray]:
    """For each list of spans, where its repeated windows start."""
    lengths, spans = struct_fields(column)
    windows = np.ascontiguousarray(spans["windows"], "<i8")
    span, place = np.nonzero(np.unpackbits(windows.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    ends = np.searchsorted(span, np.cumsum(lengths))
    return np.split(spans["start"][span] + place, ends)[:len(lengths)]


def without_repeats(docs: DataFrame, spans: DataFrame, rest: Callable[[str | None, np.ndarray], tuple], schema: str) -> DataFrame:
    """Apply `rest` to every whole text and the starts of its repeated windows; `schema` names what it returns after the id."""
    names = ["id", *(field.split()[0] for field in schema.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = [(id_, *rest(text, own)) for id_, text, own in zip(ids, texts, window_starts(batch.column(2)), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names) if rows else batch.slice(0, 0)

    return docs.select("id", "text").join(spans, "id", "left").select("id", "text", "spans").mapInArrow(run, f"id long, {schema}")
