"""Deal documents into equal shards that all carry the corpus's source mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.common import buckets_for, group_key, running_total, saved


def stratified_shards(
    docs: DataFrame, shards: int = 16, seed: int = 17, id_column: str = "doc_id", source_column: str = "source"
) -> DataFrame:
    """Assign every row a shard and a slot by proportional stratified interleaving.

    Rows of each source are shuffled by a seeded hash and ranked; the rank
    over the source's size is the row's fraction. Sorted by fraction, the
    sources interleave in proportion, and cutting that order into `shards`
    equal runs gives every shard the same mixture.

    Returns the input's id column, `shard` (from 0) and `slot` (gapless from
    0 in each shard). Shard sizes differ by one row at most. A null source
    is a source of its own; null ids and repeated rows each keep their own
    slot; an empty input gives an empty result. Other columns are ignored.
    """
    rows = saved(
        docs.select(
            F.col(id_column).alias("_id"),
            group_key(source_column).alias("_source"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("_mix"),
        )
    )
    total = rows.count()
    buckets = buckets_for(total)
    in_source = running_total(
        rows.withColumn("_bucket", F.pmod("_mix", F.lit(buckets))).withColumn("_one", F.lit(1)),
        "_source", "_bucket", ["_mix", "_id"], "_one", "_rank",
    )
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_size"))
    spread = saved(
        in_source.join(sizes, "_source")
        .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
        .select("_id", "_mix", "_fraction", "_one", F.lit(0).alias("_all"),
                F.floor(F.col("_fraction") * buckets).alias("_bucket"))
    )
    placed = running_total(spread, "_all", "_bucket", ["_fraction", "_mix", "_id"], "_one", "_place")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)")).select(
        F.col("_id").alias(id_column), "shard", (F.col("_place") - first).cast("long").alias("slot")
    )
