"""Prepare a training corpus: five stages from raw documents to equal shards.

Each stage takes what the one before it kept and returns whole documents;
the last adds `shard` and `slot`. Every stage's result is written below
`spark.checkpoint.dir` and read back, so a lost executor repeats one stage's
tasks at most. Repeated rows are one document, and documents without an id
are kept like others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.common import saved, written
from storemart.llm.decontaminate import remove_contaminated
from storemart.llm.language_id import identify_languages, learn_languages
from storemart.llm.mixing import cycled_weights, mix_sources
from storemart.llm.near_duplicates import near_duplicates
from storemart.llm.sharding import stratified_shards
from storemart.sources.layers import work_root


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `_row`, never null and the same for equal rows only: the id and a hash of all columns."""
    parts = [part for name in docs.columns for part in (F.col(name), F.col(name).isNull())]
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*parts).alias("hash")))


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """Add `_document`, the id, and keep one row of each; a document without an id is known by its text.

    Numbers made from texts start at 2**62, so documents with an id come
    first. Of different rows with one id, the one with the greatest text
    stays, so that a null text never replaces another.
    """
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(2**62))
    named = docs.withColumn("_document", F.coalesce(F.col("doc_id").cast("long"), from_text))
    repeated = saved(named.groupBy("_document").count().filter("count > 1").select("_document"))
    if repeated.isEmpty():
        return named
    rows = named.join(repeated, "_document", "left_semi").groupBy("_document").agg(
        F.max(F.struct("text", *(name for name in docs.columns if name != "text"))).alias("_kept")
    )
    firsts = rows.select(*(F.col("_kept")[name].alias(name) for name in docs.columns), "_document")
    return written(named.join(repeated, "_document", "left_anti").select(*named.columns).union(firsts))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlike every language of the labelled ones, or have no letters."""
    keyed = with_row_key(docs)
    rejected = identify_languages(keyed, learn_languages(docs), "_row").filter("rejected").select("_row")
    return keyed.join(rejected, "_row", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the document with the smallest id, one without an id last."""
    single = one_row_per_document(docs)
    kept = near_duplicates(single, "_document").filter("kept").select("_document")
    return single.join(kept, "_document", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a ten-word passage of a benchmark item occurs."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return remove_contaminated(with_row_key(docs), benchmark, id_column="_row").select(*docs.columns)


def repeat_by_source_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target share of words."""
    keyed = with_row_key(docs)
    mixed = mix_sources(keyed, cycled_weights(docs), id_column="_row").filter("copies > 0")
    copies = mixed.groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies"))
    drawn = keyed.join(copies, "_row").dropDuplicates(["_row"])
    return drawn.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every copy a shard and a slot; shards are equal in rows and alike in sources."""
    keyed = with_row_key(docs)
    places = stratified_shards(keyed, id_column="_row").groupBy("_row").agg(F.collect_list(F.struct("shard", "slot")).alias("_place"))
    placed = keyed.dropDuplicates(["_row"]).join(places, "_row").withColumn("_place", F.explode("_place"))
    return placed.select(*docs.columns, "_place.shard", "_place.slot")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", repeat_by_source_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = work_root(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{place}")
        docs = spark.read.parquet(f"{root}/{place}")
    return docs
