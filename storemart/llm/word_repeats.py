"""Remove long word passages that an earlier document already holds, found by recompression."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.repeats import WINDOW, covered, mixed, repeated_windows, without_repeats

#: Rounds that name pairs. A symbol then spans 8 words at most, and its limits depend on 8 words to either side.
ROUNDS, REACH = 2, 8


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_names(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def recompress(names: np.ndarray) -> np.ndarray:
    """The high-level symbol that starts at each word; places inside a symbol hold the greatest value.

    First a run of two equal words gets one name, longer runs stay as they
    are. Then each round puts every symbol on the left or right side by its
    own name and joins each left one with a right one after it. A name is a
    hash of what it stands for, so all tasks give equal passages equal
    symbols, but for those near a passage's ends. Symbols of more words come
    first in the order of marks, since short ones are common everywhere.
    """
    places = np.arange(len(names))
    same = np.concatenate(([False], names[1:] == names[:-1], [False]))  # place i: word i equals the one before
    first = np.flatnonzero(same[1:-1] & ~same[:-2] & ~same[2:])
    symbols = names.copy()
    symbols[first] = mixed(symbols[first] + np.uint64(2))
    keep = np.ones(len(symbols), bool)
    keep[first + 1] = False
    symbols, places = symbols[keep], places[keep]
    for turn in range(1, ROUNDS + 1):
        right = (mixed(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
        first = np.flatnonzero(~right[:-1] & right[1:])
        symbols[first] = mixed(mixed(symbols[first]) * np.uint64(31) + symbols[first + 1])
        keep = np.ones(len(symbols), bool)
        keep[first + 1] = False
        symbols, places = symbols[keep], places[keep]
    marks = np.full(len(names), np.iinfo(np.uint64).max)
    spans = np.diff(np.append(places, len(names))).astype(np.uint64)
    marks[places] = np.uint64(8) - spans << np.uint64(60) | mixed(symbols) >> np.uint64(4)
    return marks


def remove_repeated_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word inside a 50-word passage that also starts in a document with a smaller id.

    Passages are judged on the input, not on what is left. Returns the id
    column, `n_words`, `n_removed`, `kept` (the other words, joined by one
    space) and `kept_sha256`. Null and empty texts have no words. Ids must
    be unique integers; rows that repeat one are judged as its copies, so
    none is removed for another. Other columns are ignored.
    """
    def rest(text: str | None, repeated: np.ndarray) -> tuple:
        words = words_of(text)
        gone = covered(len(words), repeated)
        kept = b" ".join(word for word, out in zip(words, gone.tolist(), strict=True) if not out)
        return len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_windows(rows, word_names, recompress, REACH, WINDOW - 3 * REACH + 1)
    return without_repeats(rows, spans, rest, "n_words long, n_removed long, kept string, kept_sha256 string").withColumnRenamed("id", id_column)
