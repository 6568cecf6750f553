"""Remove long byte strings that an earlier document already holds, found with suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import small_batches
from storemart.llm.repeats import CROWD, WINDOW, counting_up, covered, mixed, repeated_windows, struct_fields, with_texts, without_repeats

#: Bytes whose hash ranks a landmark.
GRAM = 16
#: Bytes in one suffix array; a shard's blocks are sorted in such portions, whole landmarks together.
PORTION = 1_000_000
#: Longest common prefix that is measured; no block is longer.
LONGEST = 2 * WINDOW + GRAM


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def byte_units(text: str | None) -> np.ndarray:
    return np.frombuffer(bytes_of(text), np.uint8)


def rank_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each place."""
    eight = np.ndarray(len(data) - 7, np.dtype("<u8"), data, strides=(1,))
    return mixed(mixed(eight[:-8]) * np.uint64(31) + eight[8:])


def induce(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], upward: bool) -> list[np.ndarray]:
    """Sort the wanted suffixes by inducing each from the one after it, bucket by bucket.

    Buckets hold suffixes by first symbol. `seeds` are sorted suffixes of the
    other type. A whole bucket is handled at once; only suffixes that start
    with a repeated symbol need further turns.
    """
    pending: list[list[np.ndarray]] = [[] for _ in seeds]
    done = []

    def before(places: np.ndarray) -> np.ndarray:
        places = places[places > 0] - 1
        return places[wanted[places]]

    def deal(places: np.ndarray) -> None:
        if not len(places):
            return
        symbols = text[places]
        order = np.argsort(symbols, kind="stable")
        symbols, places = symbols[order], places[order]
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        for part in np.split(places, cuts):
            pending[text[part[0]]].append(part)

    for symbol in range(len(seeds)) if upward else reversed(range(len(seeds))):
        own = []
        while pending[symbol]:
            places = np.concatenate(pending[symbol])
            pending[symbol] = []
            own.append(places)
            deal(before(places))
        deal(before(seeds[symbol]))
        done.append(np.concatenate(own) if own else np.empty(0, np.int64))
    return done if upward else done[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes of a text in order; its last symbol must be its only 0."""
    size, alphabet = len(text), int(text.max()) + 1
    # A suffix is small if it comes before the next one. Equal neighbours take the type of the end of their run.
    rises = np.sign(np.diff(text.astype(np.int32)))
    ends = np.where(rises != 0, np.arange(size - 1), size)
    ends = np.minimum.accumulate(ends[::-1])[::-1]
    small = np.append(rises[np.minimum(ends, size - 2)] > 0, True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    def by_symbol(places: np.ndarray) -> list[np.ndarray]:
        order = places[np.argsort(text[places], kind="stable")]
        return np.split(order, np.searchsorted(text[order], np.arange(1, alphabet)))

    def induced(seeds: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        large = induce(text, ~small, by_symbol(seeds), True)
        return large, [part[::-1] for part in induce(text, small, [part[::-1] for part in large], False)]

    # Inducing from unsorted leftmost small suffixes sorts the strings between them.
    _, sorted_ = induced(leftmost)
    sorted_ = np.concatenate([[size - 1], *sorted_])
    is_leftmost = np.zeros(size, bool)
    is_leftmost[leftmost] = True
    sorted_ = sorted_[is_leftmost[sorted_]]
    names = np.zeros(size, np.int64)
    names[sorted_] = _names(text, sorted_, leftmost)
    rank = names[leftmost]
    # Then pairs of names, pairs of pairs and so on are sorted until all differ.
    step = 1
    while rank.max() + 1 < len(rank):
        key = rank * (len(rank) + 1) + np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(key, return_inverse=True)[1]
        step *= 2
    large, small_ = induced(leftmost[np.argsort(rank)])
    return np.concatenate([[size - 1], *(part for pair in zip(large, small_, strict=True) for part in pair)])


def _names(text: np.ndarray, ordered: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Numbers for the strings from each leftmost small suffix to the next, given in order; equal strings share one."""
    lengths = np.zeros(len(text), np.int64)
    lengths[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    left, right = ordered[:-1], ordered[1:]
    same = lengths[left] == lengths[right]
    alive, offset = np.flatnonzero(same), 0
    while len(alive):
        equal = text[left[alive] + offset] == text[right[alive] + offset]
        same[alive[~equal]] = False
        offset += 1
        alive = alive[equal & (lengths[left[alive]] > offset)]
    return np.concatenate(([0], np.cumsum(~same)))


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each place, the symbols that its suffix shares with the one sorted before it, in text order.

    If the symbols before both suffixes agree, the value is that of the place
    before less one. So only the other places, and `starts`, are compared.
    """
    size = len(text)
    previous = np.full(size, size - 1)
    previous[order[1:]] = order[:-1]
    heads = np.ones(size, bool)
    heads[1:] = text[:-1] != text[previous[1:] - 1]
    heads[starts] = True
    heads = np.flatnonzero(heads)
    values, alive, offset = np.zeros(len(heads), np.int64), np.arange(len(heads)), 0
    while len(alive) and offset < LONGEST:
        one, two = heads[alive] + offset, previous[heads[alive]] + offset
        inside = (one < size) & (two < size)
        alive = alive[inside][text[one[inside]] == text[two[inside]]]
        offset += 1
        values[alive] = offset
    nearest = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, size)))
    return values[nearest] - (np.arange(size) - heads[nearest])


def first_holders(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every 50-byte window of each content, the smallest id of a content that holds the same bytes.

    The contents lie end to end in `data`, and so do their windows in the result.
    """
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.ones(starts[-1] + 1, np.int16)
    text[np.repeat(starts[:-1], sizes) + counting_up(sizes)] = data.astype(np.int16) + 2
    text[-1] = 0
    order = suffix_array(text)
    common = permuted_common_prefixes(text, order, starts[:-1])
    holders = np.append(np.repeat(ids, sizes + 1), np.iinfo(np.int64).max)
    groups = np.flatnonzero(common[order] < WINDOW)
    groups = np.union1d(groups, [0])
    least = np.minimum.reduceat(holders[order], groups)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(least, np.diff(np.append(groups, len(text))))
    windows = sizes - WINDOW + 1
    return first[np.repeat(starts[:-1], windows) + counting_up(windows)]


def may_share_windows(data: np.ndarray, sizes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Which contents, laid end to end, can hold a 50-byte window of another one with the same landmark.

    Such a window has 34 bytes beside the landmark, so the two contents agree
    on 16 bytes at least before or after it.
    """
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ranks = rank_grams(data)
    places = np.flatnonzero(ranks == landmarks.view(np.uint64)[owner[:len(ranks)]])
    keys, owners = [], []
    for side, step in enumerate((-GRAM, GRAM)):
        inside = (places + step >= (ends - sizes)[owner[places]]) & (places + step + GRAM <= ends[owner[places]])
        own = places[inside]
        keys.append(mixed(mixed(ranks[own] + np.uint64(side)) * np.uint64(31) + ranks[own + step]))
        owners.append(owner[own])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    met = (keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])
    possible = np.zeros(len(sizes), bool)
    # Equal keys lie together; all their owners count if any two differ.
    groups = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))[:len(keys)]
    shared = np.zeros(len(keys), bool)
    shared[groups[1:][met]] = True
    possible[owners[shared[groups]]] = True
    return possible


def compare_bytes(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """The smallest id for each window of the blocks, from suffix arrays over shards that share landmarks."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 250):
            texts = [bytes_of(text) for text in batch.column(1).to_pylist()]
            lengths, parts = struct_fields(batch.column(2))
            text_sizes = np.array([len(text) for text in texts], np.int64)
            begins = np.repeat(np.cumsum(text_sizes) - text_sizes, lengths) + parts["start"]
            sizes = parts["n"].astype(np.int64) + WINDOW - 1
            data = np.frombuffer(b"".join(texts), np.uint8)[np.repeat(begins, sizes) + counting_up(sizes)]
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            content = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())
            ids = np.repeat(batch.column(0).to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column) for column in (parts["landmark"], parts["block"], parts["last"], ids)), content],
                names=["landmark", "block", "last", "id", "content"],
            )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += pc.sum(pc.binary_length(batch.column(4))).as_py() or 0
            if size > PORTION:
                # The last landmark may go on in the next batch.
                landmarks = np.concatenate([part.column(0).to_numpy() for part in waiting])
                whole = int(np.flatnonzero(landmarks != landmarks[-1])[-1]) + 1 if landmarks[0] != landmarks[-1] else 0
                if whole:
                    table = pa.Table.from_batches(waiting)
                    yield answered(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
                    size = sum(pc.sum(pc.binary_length(part.column(4))).as_py() for part in waiting)
        if sum(map(len, waiting)):
            yield answered(pa.Table.from_batches(waiting))

    def answered(rows: pa.Table) -> pa.RecordBatch:
        landmarks, prints, lasts, ids = (rows.column(i).to_numpy() for i in range(4))
        contents = rows.column(4)
        lengths = pc.binary_length(contents).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(contents.to_pylist()), np.uint8)
        sizes = lengths - WINDOW + 1
        owner, place = np.repeat(np.arange(len(sizes)), sizes), counting_up(sizes)
        first = ids[owner]
        compared = may_share_windows(data, lengths, landmarks)
        if compared.any():
            first[compared[owner]] = first_holders(data[np.repeat(compared, lengths)], lengths[compared], ids[compared])
        wanted = first < lasts[owner]
        columns = prints[owner[wanted]], first[wanted], np.int64(1) << place[wanted]
        # One row for each run of windows with the same first holder.
        heads = np.flatnonzero(np.concatenate(([True], (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])))[:len(columns[0])])
        windows = np.bitwise_or.reduceat(columns[2], heads) if len(heads) else columns[2]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (columns[0][heads], columns[1][heads], windows)], names=["block", "first", "windows"])

    cut = with_texts(parts, docs).mapInArrow(contents, "landmark long, block long, last long, id long, content binary")
    shards = cut.repartition("landmark").sortWithinPartitions("landmark")
    return shards.mapInArrow(sort, "block long, first long, windows long")


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD) -> DataFrame:
    """Remove each byte inside a 50-byte string that also starts in a document with a smaller id.

    Texts are read as UTF-8 and matches never cross documents. Strings are
    judged on the input, not on what is left. Returns the id column,
    `n_bytes`, `n_removed`, `n_spans` (maximal removed runs), `kept` (the
    other bytes) and `kept_sha256`. A null text is an empty one. Ids must be
    unique integers; rows that repeat one are judged as its copies, so none
    is removed for another. Other columns are ignored. Landmarks with more
    than `crowd` different surroundings are compared by fingerprints instead
    of one suffix array, with the same result.
    """
    def rest(text: str | None, repeated: np.ndarray) -> tuple:
        data = byte_units(text)
        gone = covered(len(data), repeated)
        kept = data[~gone].tobytes()
        runs = int((gone & ~np.concatenate(([False], gone))[:-1]).sum())
        return len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_windows(rows, byte_units, rank_grams, 0, WINDOW - GRAM + 1, compare_bytes, crowd)
    schema = "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return without_repeats(rows, spans, rest, schema).withColumnRenamed("id", id_column)
