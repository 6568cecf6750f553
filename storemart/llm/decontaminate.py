"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.llm.common import broadcast_if_small, saved

#: Letters, digits and everything outside ASCII; other ASCII characters separate words.
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def _tiles(words: Column, sizes: list[int]) -> Column:
    """Hashes of the word runs that lie side by side from the text's start, for each run length."""
    def side_by_side(size: int) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(words) / size).cast("int") - 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i * size + 1, size)))
        return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<bigint>"))

    return F.concat(*map(side_by_side, sizes))


def _runs(words: Column, size: int | Column) -> Column:
    """Every run of `size` consecutive words as (place, text)."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.struct(i.alias("place"), F.array_join(F.slice(words, i + 1, size), " ").alias("gram")),
    ))


def benchmark_windows(benchmark: DataFrame, size: int = 10, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Each item's windows of `size` words (item, length, gram); a shorter item is one window, one without words none."""
    words = _tokens(F.translate(F.col(text_column), UPPER, LOWER))
    return (
        benchmark.select(F.col(item_column).alias("item"), words.alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(size)))
        .select("item", "length", F.explode(_runs(F.col("words"), F.col("length"))).alias("run"))
        .select("item", "length", F.col("run.gram").alias("gram"))
        .distinct()
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
) -> tuple[DataFrame, DataFrame]:
    """Word counts of all documents, and every place where a benchmark window occurs in one.

    A window of n words always holds a whole tile of (n + 1) // 2 words, when
    tiles lie side by side from the document's start. So one scan looks up
    only the tiles in a hash set of the benchmark's runs of that length, and
    only documents with a hit are scanned word by word and verified on the
    words themselves. Tiles compare in upper case, which can only add
    documents to verify. The benchmark's hash sets are broadcast when their
    counted size allows it and joined by shuffle otherwise.

    Returns (id, n_words) and (id, place, length, item). Null and empty texts
    have no words. Rows that repeat an id count as one document. An empty
    benchmark gives no hits.
    """
    windows = saved(benchmark_windows(benchmark, size, item_column))
    n_windows = windows.count()
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    tiles = sorted({(n + 1) // 2 for n in lengths})
    keys = None
    for n in lengths:
        run = (n + 1) // 2
        part = windows.filter(F.col("length") == n).select(
            F.explode(_runs(F.split(F.upper("gram"), " "), run)).alias("run")
        ).select(F.xxhash64(F.split("run.gram", " ")).alias("tile"))
        keys = part if keys is None else keys.union(part)
    # One lambda variable holds the words, so that they are extracted once for both columns.
    scanned = F.transform(
        F.array(_tokens(F.upper(F.coalesce(F.col(text_column), F.lit(""))))),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"),
                               (_tiles(words, tiles) if tiles else F.array().cast("array<bigint>")).alias("tiles")),
    )
    scan = docs.select(F.col(id_column).alias("_id"), F.explode(scanned).alias("_scan")).select(
        "_id", "_scan.n_words", F.explode_outer("_scan.tiles").alias("tile")
    )
    if keys is None:
        counts = scan.groupBy("_id").agg(F.max("n_words").alias("n_words"))
        none = counts.limit(0).select("_id", F.lit(0).alias("place"), F.lit(0).alias("length"), F.lit(0).alias("item"))
        return counts.withColumnRenamed("_id", id_column), none.withColumnRenamed("_id", id_column)
    keys = saved(keys.distinct().withColumn("_known", F.lit(1)))
    found = saved(
        scan.join(broadcast_if_small(keys, keys.count()), "tile", "left")
        .groupBy("_id").agg(F.max("n_words").alias("n_words"), F.max("_known").alias("_known"))
    )
    suspects = saved(found.filter("_known = 1").select("_id"))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        broadcast_if_small(suspects, suspects.count()), "_id", "left_semi"
    )
    words = texts.select("_id", _tokens(F.translate("_text", UPPER, LOWER)).alias("_words"))
    runs = [words.select("_id", F.lit(n).alias("length"), F.explode(_runs(F.col("_words"), n)).alias("_run")) for n in lengths]
    hits = (
        reduce(DataFrame.union, runs).select("_id", "length", "_run.*")
        .join(broadcast_if_small(windows, n_windows), ["length", "gram"])
        .select(F.col("_id").alias(id_column), "place", "length", "item")
        .distinct()
    )
    return found.select(F.col("_id").alias(id_column), "n_words"), hits


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, size: int = 10,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
) -> DataFrame:
    """Per document: `n_words`, `n_hit` (words inside any benchmark window) and `items` (sorted item ids as text)."""
    counts, hits = find_contamination(docs, benchmark, size, id_column, text_column, item_column)
    before = Window.partitionBy(id_column).orderBy("place", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("place") + F.col("length")
    items = hits.groupBy(id_column).agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    covered = (
        hits.select(id_column, "place", "length").distinct()
        .withColumn("_covered", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy(id_column)
        .agg(F.sum(F.greatest(end - F.greatest("place", "_covered"), F.lit(0))).alias("n_hit"))
    )
    hit = covered.join(items, id_column).withColumnRenamed(id_column, "_id")
    return counts.join(hit, counts[id_column].eqNullSafe(hit["_id"]), "left").select(
        id_column, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10, id_column: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark window occurs, all columns kept."""
    _, hits = find_contamination(docs, benchmark, size, id_column)
    ids = saved(hits.select(id_column).distinct())
    return docs.join(broadcast_if_small(ids, ids.count()), id_column, "left_anti")
