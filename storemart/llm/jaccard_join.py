"""Link documents whose sets of three-word shingles are at least nine tenths alike, without missing a pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import TokenSets, broadcast_if_small, new_path, one_text_per_id, remove_own_table, saved, ship_code, small_batches, written
from storemart.llm.components import components

SHINGLE = 3
#: Links need 100 * shared shingles >= PERCENT * shingles of either.
PERCENT = 90
#: The first prefix of a set grows by one token, and by one required match, for this many tokens of the set.
SPREAD = 10
#: Tokens and documents compared in one task; larger groups are compared block by block.
BLOCK_TOKENS, BLOCK_DOCUMENTS = 2_000_000, 4096


def word_shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a whole text as 64-bit hashes; fewer words than a shingle's make one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.int64)
    ends = np.cumsum([len(word) + 1 for word in words])
    line, starts = b" ".join(words), np.concatenate(([0], ends[:-1]))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(), strict=True)
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(line[a:b]) for a, b in spans), np.uint64, len(words) - size + 1).view(np.int64))


def spare(n: Column) -> Column:
    """Tokens of a set of n that a linked set may lack."""
    return n - F.ceil(n * PERCENT / 100)


def describe(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: set size, a fingerprint of the set, and the set's first tokens in the order of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, marks, firsts = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = word_shingles(text)
                n = len(tokens)
                sizes.append(n)
                marks.append(xxhash.xxh3_128_digest(tokens.tobytes()) if n else None)
                firsts.append(tokens[:n + n * -PERCENT // 100 + 1 + n // SPREAD])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_id", "prefix"])

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(run, "id long, n_shingles long, set_id binary, prefix array<long>")


def with_possible_partners(sets: DataFrame) -> DataFrame:
    """Ids of the sets that share enough prefix tokens with others to have a link.

    Two linked sets whose prefixes are m tokens longer than `spare` share at
    least m of them. The smaller one has the lower m, and at least `PERCENT`
    of the other's tokens. So their sizes fall into one class of sizes or
    into neighbouring ones, and a token counts only if it is seen there.
    """
    size_class = F.floor(F.log("n_shingles") / math.log(101 / PERCENT)).cast("int")
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(size_class + step, F.lit(63))) for step in (-1, 0, 1)]
    tokens = sets.select("id", "n_shingles", F.explode("prefix").alias("token"))
    seen = tokens.withColumn("bit", bits[1]).groupBy("token").agg(F.count("*").alias("rows"), F.bit_or("bit").alias("classes")).filter("rows > 1")
    near = (F.col("rows") > F.bit_count("classes")) | (F.col("classes").bitwiseAND(bits[0].bitwiseOR(bits[2])) != 0)
    needed = 1 + F.floor(F.ceil(F.col("n_shingles") * PERCENT / 100) / SPREAD)
    return tokens.join(seen, "token").filter(near).groupBy("id", "n_shingles").count().filter(F.col("count") >= needed).select("id")


def shared_tokens(docs: DataFrame, ids: DataFrame, id_column: str, text_column: str, path: str) -> DataFrame:
    """The tokens that each of the documents shares with another one, rarest first (id, n, common, seen).

    `seen` says in how many sets each token occurs. Tokens of one set only
    come before all of these and can't match. The result reads whole sets
    from a table at `path`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [word_shingles(text) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_column).join(broadcast_if_small(ids, ids.count()), "id", "left_semi")
    sets = written(texts.mapInArrow(run, "id long, n long, tokens array<long>"), path)
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    seen = tokens.groupBy("token").agg(F.count("*").alias("seen")).filter("seen > 1")
    common = tokens.join(seen, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("seen", "token"))).alias("common"))
    return sets.select("id", "n").join(common, "id").select("id", "n", F.col("common.token").alias("common"), F.col("common.seen").alias("seen"))


def with_prefixes(sets: DataFrame) -> DataFrame:
    """Add the tokens to meet other sets by (`buckets`) and a longer prefix with its required matches.

    The candidates that a set will meet are estimated from the frequency of
    its bucket tokens. Each doubling of that number adds a token to the
    prefix and a match to those required before a pair is verified.
    """
    alone = F.col("n") - F.size("common")
    length = F.greatest(spare(F.col("n")) + 1 - alone, F.lit(0)).cast("int")
    candidates = F.aggregate(F.slice("seen", 1, F.col("_length")), F.lit(0).cast("long"), lambda total, seen: total + seen - 1)
    matches = F.least(1 + F.floor(F.log2(1 + F.col("_candidates"))), F.ceil(F.col("n") * PERCENT / 100)).cast("int")
    return (
        sets.withColumn("_length", length).filter("_length > 0").withColumn("_candidates", candidates).withColumn("matches", matches)
        .withColumn("buckets", F.slice("common", 1, F.col("_length"))).withColumn("prefix", F.col("_length") + F.col("matches") - 1)
        .select("id", "n", "common", "buckets", "prefix", "matches")
    )


class Group:
    """The rows of a bucket and pair of blocks, by id."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values("id")
        for name in ("id", "root", "block", "n", "matches", "place", "prefix"):
            setattr(self, name, self.rows[name].to_numpy())
        self.tokens = TokenSets(list(self.rows["tokens"]))
        self.split = rows["low"].iloc[0] != rows["high"].iloc[0]

    def apart(self, one: int, root: np.ndarray) -> np.ndarray:
        """Later rows of another class, and of the other block if there are two, whose set size allows a link."""
        others = root[one + 1:] != root[one]
        if self.split:
            others &= self.block[one + 1:] != self.block[one]
        others = np.flatnonzero(others) + one + 1
        least, most = np.minimum(self.n[one], self.n[others]), np.maximum(self.n[one], self.n[others])
        return others[100 * least >= PERCENT * most]

    def candidates(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others whose prefix shares enough tokens, and none before this bucket's: earlier ones have their own bucket."""
        others = others[self.tokens.overlap(one, others, self.prefix) >= np.minimum(self.matches[one], self.matches[others])]
        return others[self.tokens.overlap(one, others, self.place) == 0]

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        both = self.tokens.overlap(one, others)
        return others[100 * both >= PERCENT * (self.n[one] + self.n[others] - both)]


def rows_with_candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows whose prefix makes a link to a row of another class possible."""
    kept = []
    for _, part in rows.groupby(["token", "low", "high"], sort=False):
        group = Group(part)
        wanted = np.zeros(len(part), bool)
        for one in range(len(part) - 1):
            others = group.candidates(one, group.apart(one, group.root))
            wanted[others] = True
            wanted[one] |= len(others) > 0
        kept.append(group.rows[wanted])
    return pd.concat(kept).drop(columns=["tokens"])


def links_between_classes(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the rows' classes as far as they are linked, one for each join.

    Sets that a link already joins, directly or through others, aren't compared.
    """
    found = []
    for _, part in rows.groupby(["token", "low", "high"], sort=False):
        group = Group(part)
        root = group.root.copy()
        for one in range(len(part) - 1):
            others = group.linked(one, group.candidates(one, group.apart(one, root)))
            joined, firsts = np.unique(root[others], return_index=True)
            found += [(group.id[one], group.id[other]) for other in others[firsts]]
            root[np.isin(root, joined)] = root[one]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


ROW = "group long, token long, low int, high int, id long, block int, root long, place int, n long, prefix int, matches int"


def compare_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the classes that meet in a bucket; `members` holds token, place, id and root.

    Prefixes are compared first, and only sets that may have a link are sent
    on whole. A bucket too large for one task is dealt into blocks by id, and
    every two blocks meet in a task of their own.
    """
    members = saved(members.join(sets.select("id", "n", "prefix", "matches", F.size("common").alias("size")), "id"))
    sizes = saved(members.groupBy("token").agg(
        F.sum("size").alias("size"), F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_TOKENS)).cast("int").alias("blocks")))
    total = sizes.agg(F.count("*"), F.sum(F.col("size") * F.col("blocks"))).first()
    groups = (total[1] or 0) // BLOCK_TOKENS + 1
    dealt = (
        members.join(broadcast_if_small(sizes.drop("size"), total[0]), "token")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("group", F.pmod(F.xxhash64("token", "low", "high"), F.lit(groups)))
    )
    names = [part.split()[0] for part in ROW.split(", ")]
    heads = dealt.join(sets.select("id", F.slice("common", 1, F.col("prefix")).alias("tokens")), "id")
    plausible = saved(heads.select(*names, "tokens").groupBy("group").applyInPandas(rows_with_candidates, ROW))
    whole = plausible.join(sets.select("id", F.col("common").alias("tokens")), "id")
    return whole.select(*names, "tokens").groupBy("group").applyInPandas(links_between_classes, "a long, b long")


def with_overlap(pairs: DataFrame, sets: DataFrame, tokens: Column) -> DataFrame:
    """Pairs (a, b) with both set sizes, the matches required of their prefixes, and how many of `tokens` they share."""
    one, two = (sets.select(F.col("id").alias(i), F.col("n").alias(f"n{i}"), F.col("matches").alias(f"m{i}"), tokens.alias(f"set{i}")) for i in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "na", "nb", F.least("ma", "mb").alias("needed"), F.size(F.array_intersect("seta", "setb")).alias("both"))


def first_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of documents to the smallest id of a bucket; of several such ids, the one that shares most of the prefix is tried."""
    pairs = members.filter("low < id").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    heads = with_overlap(pairs, sets, F.slice("common", 1, F.col("prefix")))
    heads = heads.filter((F.col("both") >= F.col("needed")) & (100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb")))
    tried = saved(heads.groupBy("b").agg(F.max_by("a", F.struct("both", -F.col("a"))).alias("a")))
    return with_overlap(tried, sets, F.col("common")).filter(100 * F.col("both") >= PERCENT * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def join_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of similar documents for every document; two are linked at a Jaccard similarity of 0.9 or more.

    A first prefix of each set shows which documents can have a partner at
    all. Of those with equal sets, which are one class from the start, one
    stands for all. Their tokens are put in order of their frequency. Sets that
    share a token of their short prefix meet in a bucket; the more
    candidates a set is expected to meet there, the longer a prefix is
    compared and the more shared tokens it must show before the whole sets
    are. Each set is first compared with the smallest id of one bucket, and
    then only sets of different classes are. No link between different texts
    is missed, and what is passed on grows with the documents, not with pairs.

    Returns the id column, `n_shingles` and `component_id` (the smallest id
    reachable over links, itself included). Null texts and texts without
    words have no shingles and no links. Ids must be integers; rows that
    repeat an id count as one document with the greatest of their texts, and
    rows without an id are left out.
    """
    ship_code(docs.sparkSession)
    docs = one_text_per_id(docs, id_column, text_column)
    path, longer = new_path(docs.sparkSession), new_path(docs.sparkSession)
    with_prefix = written(describe(docs, id_column, text_column), path)
    described = saved(with_prefix.drop("prefix"))
    firsts = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first"))
    wanted = saved(with_possible_partners(with_prefix).join(firsts.select(F.col("first").alias("id")), "id", "left_semi"))
    remove_own_table(docs.sparkSession, path)
    sets = written(with_prefixes(shared_tokens(docs, wanted, id_column, text_column, longer)))
    remove_own_table(docs.sparkSession, longer)
    members = sets.select("id", F.posexplode("buckets").alias("place", "token"))
    lows = members.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("token", "low")
    members = saved(members.join(lows, "token"))
    links = saved(first_links(members, sets))
    placed = members.select("token", "place", "id").join(components(links), "id", "left").select("token", "place", "id", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("token").agg(F.min("root").alias("r1"), F.max("root").alias("r2")).filter("r1 <> r2").select("token")
    more = compare_buckets(saved(placed.join(mixed, "token", "left_semi")), sets)
    roots = components(saved(links.union(more)))
    joined = firsts.join(roots, firsts["first"] == roots["id"], "left").select("set_id", F.coalesce("root", "first").alias("component_id"))
    return described.select("id", "n_shingles", "set_id").join(joined, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
