"""Group documents whose sets of five-word shingles are at least three quarters alike."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import TokenSets, broadcast_if_small, one_text_per_id, saved, ship_code, small_batches
from storemart.llm.components import components

SHINGLE = 5
#: Links need 100 * shared shingles >= PERCENT * shingles of either.
PERCENT = 75
#: With 28 bands of 3 hashes, a pair at the threshold shares no band once in four million times.
BANDS, ROWS = 28, 3
#: Hashes compared before each look at the posterior, and the accepted chance to prune a true link.
BATCH, MISS = 28, 1e-7
#: Members of one bucket that are compared in one task; larger buckets are compared block by block.
BLOCK = 4096
#: Shingles in such a task.
BLOCK_SHINGLES = 2_000_000
#: Pairs whose signatures are compared in one go.
TOGETHER = 100_000

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
MASKS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a whole text as 64-bit hashes; fewer words than a shingle's make one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - size + 1 + i])
    return np.unique(total)


def signature(members: np.ndarray) -> np.ndarray:
    """The least of the members' values under each hash function."""
    members = (members >> np.uint64(32)).astype(np.uint32)
    least, room = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32), np.empty((len(FACTORS), min(len(members), 1024)), np.uint32)
    for begin in range(0, len(members), 1024):
        part = members[begin:begin + 1024]
        values = np.bitwise_xor(part[None, :], MASKS[:, None], out=room[:, :len(part)])
        np.multiply(values, FACTORS[:, None], out=values)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def needed_matches() -> list[tuple[int, int]]:
    """After n hashes, the fewest matches with which a pair may still be a link.

    With an even prior, m matches in n leave the similarity a beta posterior;
    its mass above the threshold is a binomial sum. A pair is pruned where
    that mass falls below `MISS`.
    """
    looks, t = [], PERCENT / 100
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        mass, m = 0.0, -1
        while mass < MISS:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        looks.append((n, m))
    return looks


def plausible(left: np.ndarray, right: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which pairs of signatures, left[one] and right[two], no look at the posterior prunes."""
    alive, matches, seen = np.arange(len(one)), np.zeros(len(one), np.int64), 0
    for n, needed in needed_matches():
        matches = matches + (left[:, seen:n][one[alive]] == right[:, seen:n][two[alive]]).sum(axis=1)
        keep = matches >= needed
        alive, matches, seen = alive[keep], matches[keep], n
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)


def describe(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: set size, a fingerprint of the set, band keys and the signature's low 16 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                members = shingles(text)
                if not len(members):
                    rows.append((0, None, None, None))
                    continue
                least = signature(members)
                keys = np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    keys = _mixed(keys * np.uint64(31) + least[row::ROWS])
                rows.append((len(members), xxhash.xxh3_128_digest(members.tobytes()), keys.view(np.int64), least.astype(np.uint16).tobytes()))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["id", "n_shingles", "set_id", "bands", "signature"])

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        run, "id long, n_shingles long, set_id binary, bands array<long>, signature binary")


def prune(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) whose signatures leave a link possible."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if batch.num_rows:
                every = np.arange(batch.num_rows)
                kept = plausible(_signatures(batch.column(2)), _signatures(batch.column(3)), every, every)
                yield batch.select([0, 1]).take(pa.array(kept))

    one = described.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    two = described.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def verify(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs that are links on their full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, sets = [], {}
            for place, (a, b, left, right) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                for id_, text in ((a, left), (b, right)):
                    if id_ not in sets:
                        sets[id_] = shingles(text)
                one, two = sets[a], sets[b]
                both = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * both >= PERCENT * (len(one) + len(two) - both):
                    kept.append(place)
            yield batch.select([0, 1]).take(pa.array(kept, pa.int64()))

    pairs = saved(pairs)
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.join(broadcast_if_small(ids, ids.count()), "id", "left_semi")
    return pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def connect(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Links needed to join what the plausible pairs (a, b) can join.

    Each document is verified against the smallest of its partners first.
    Most classes are then whole, and only pairs that are still in different
    ones are verified too.
    """
    pairs = saved(pairs)
    tried = saved(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    links = saved(verify(tried, docs, id_column, text_column))
    roots = components(links)
    apart = (
        pairs.join(tried, ["a", "b"], "left_anti")
        .join(roots.toDF("a", "ra"), "a", "left").join(roots.toDF("b", "rb"), "b", "left")
        .filter(F.coalesce("ra", "a") != F.coalesce("rb", "b")).select("a", "b")
    )
    return saved(links.union(verify(apart, docs, id_column, text_column)))


def merge_labels(label: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Labels under which the ends of all pairs agree; a label is the first place of its class."""
    while (label[one] != label[two]).any():
        low = np.minimum(label[one], label[two])
        np.minimum.at(label, label[one], low)
        np.minimum.at(label, label[two], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def neighbours_in_buckets(members: DataFrame) -> DataFrame:
    """Documents that may have a link to another class, each beside one it hangs together with (a, b).

    Signatures are compared within each bucket, block by block. The plausible
    pairs aren't passed on: what hangs together by them is put under its first
    document, so that there is one row per member of a bucket at most. Many
    small buckets share one group of rows, so that a task compares the
    signatures of all their pairs together.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["band", "low", "high", "id"])
        band, low, high, ids, roots, blocks = (group[c].to_numpy() for c in ("band", "low", "high", "id", "root", "block"))
        marks = _signatures(pa.array(group["signature"]))
        changes = np.flatnonzero((band[1:] != band[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        cuts = np.concatenate(([0], changes, [len(ids)]))
        label, paired = np.arange(len(ids)), np.zeros(len(ids), bool)
        left, right, waiting = [], [], 0
        for place, end in enumerate(np.repeat(cuts[1:], np.diff(cuts)).tolist()):
            apart = roots[place + 1:end] != roots[place]
            if low[place] != high[place]:
                apart &= blocks[place + 1:end] != blocks[place]
            others = np.flatnonzero(apart) + place + 1
            left.append(np.full(len(others), place))
            right.append(others)
            waiting += len(others)
            if waiting > TOGETHER or place == len(ids) - 1:
                one, two = np.concatenate(left), np.concatenate(right)
                kept = plausible(marks, marks, one, two)
                one, two = one[kept], two[kept]
                paired[one] = paired[two] = True
                label = merge_labels(label, one, two)
                left, right, waiting = [], [], 0
        return pd.DataFrame({"a": ids[label[paired]], "b": ids[paired]}).drop_duplicates()

    dealt = into_blocks(members.withColumn("size", F.lit(0)), "band")
    return dealt.select("group", "band", "low", "high", "id", "root", "block", "signature").groupBy("group").applyInPandas(
        lambda group: compare(group), "a long, b long").distinct()


def into_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of each key's groups into blocks, and every two blocks into a `group` of rows for one task.

    `size` is what a member brings along, in shingles.
    """
    rows = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)
    sizes = members.groupBy(key).agg(F.count("*").alias("n"), F.sum("size").alias("_size"), F.ceil(rows).cast("int").alias("blocks"), F.min("root").alias("r1"), F.max("root").alias("r2"))
    sizes = saved(sizes.filter("r1 <> r2").drop("r1", "r2"))
    total = sizes.agg(F.sum(F.col("n") * F.col("blocks")), F.sum(F.col("_size") * F.col("blocks"))).first()
    groups = max((total[0] or 0) // BLOCK, (total[1] or 0) // BLOCK_SHINGLES) + 1
    return (
        members.join(sizes.select(key, "blocks"), key)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("group", F.pmod(F.xxhash64(key, "low", "high"), F.lit(groups)))
    )


def links_between_classes(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the classes of each cluster as far as they are linked, one for each join.

    Plausible pairs are verified on their full sets, unless a link already
    joins the two, directly or through others.
    """
    found = []
    for _, part in rows.groupby(["cluster", "low", "high"], sort=False):
        part = part.sort_values("id")
        ids, root, block = part["id"].to_numpy(), part["root"].to_numpy().copy(), part["block"].to_numpy()
        marks, sets = _signatures(pa.array(part["signature"])), TokenSets([shingles(text) for text in part["text"]])
        split = part["low"].iloc[0] != part["high"].iloc[0]
        for one in range(len(ids) - 1):
            apart = root[one + 1:] != root[one]
            if split:
                apart &= block[one + 1:] != block[one]
            others = np.flatnonzero(apart) + one + 1
            others = others[plausible(marks, marks, np.full(len(others), one), others)]
            both = sets.overlap(one, others)
            others = others[100 * both >= PERCENT * (sets.sizes[one] + sets.sizes[others] - both)]
            joined, firsts = np.unique(root[others], return_index=True)
            found += [(ids[one], ids[other]) for other in others[firsts]]
            root[np.isin(root, joined)] = root[one]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_in_clusters(neighbours: DataFrame, roots: DataFrame, described: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The links still missing between classes. Each document's text is sent to its cluster of neighbours once."""
    neighbours = saved(neighbours)
    ids = saved(neighbours.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    clusters = components(neighbours).withColumnRenamed("root", "cluster")
    members = ids.join(clusters, "id", "left").join(roots, "id", "left").join(described.select("id", "signature", F.col("n_shingles").alias("size")), "id")
    members = saved(members.select("id", F.coalesce("cluster", "id").alias("cluster"), F.coalesce("root", "id").alias("root"), "signature", "size"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.join(broadcast_if_small(ids, ids.count()), "id", "left_semi")
    dealt = into_blocks(members, "cluster").join(texts, "id")
    return dealt.select("group", "cluster", "low", "high", "id", "root", "block", "signature", "text").groupBy("group").applyInPandas(
        links_between_classes, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of near-duplicates for every document.

    Documents with equal shingle sets are one class from the start, and one
    of them stands for all. Bands of minimum hashes put the others into
    buckets. Each is first compared with the first and the last member
    of its buckets, which joins most classes without listing all pairs. Then
    the members that are still in different classes are compared within each
    bucket. Signatures are compared batch by batch and pruned by their
    posterior; documents that hang together by what survives meet once more,
    to be verified on their full sets. What is passed on grows with the
    members of the buckets, not with their pairs.

    Returns the id column, `n_shingles`, `component_id` (the smallest id
    reachable over links, itself included) and `kept` (it is its own class
    id). Null texts and texts without words have no shingles and no links.
    Ids must be integers; rows that repeat an id count as one document with
    the greatest of their texts, and rows without an id are left out.
    """
    ship_code(docs.sparkSession)
    docs = one_text_per_id(docs, id_column, text_column)
    described = saved(describe(docs, id_column, text_column))
    firsts = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first"))
    unique = saved(described.join(firsts, (described["id"] == firsts["first"]) & (described["set_id"] == firsts["set_id"]), "left_semi").select("id", "bands", "signature"))
    buckets = unique.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = saved(buckets.join(shared, "band"))
    ends = members.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")).filter("a <> b")
    pairs = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = connect(prune(pairs, unique), docs, id_column, text_column)
    roots = components(links)
    placed = members.select("band", "id").join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).filter("r1 <> r2").select("band")
    rest = neighbours_in_buckets(saved(placed.join(mixed, "band", "left_semi").join(unique.select("id", "signature"), "id")))
    roots = components(links.union(links_in_clusters(rest, roots, described, docs, id_column, text_column)))
    joined = firsts.join(roots, firsts["first"] == roots["id"], "left").select("set_id", F.coalesce("root", "first").alias("component_id"))
    return described.select("id", "n_shingles", "set_id").join(joined, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
