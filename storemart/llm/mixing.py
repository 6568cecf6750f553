"""Mix a corpus so that each source contributes its target share of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.llm.common import WORD, buckets_for, group_key, running_total, saved

#: Permuted blocks that each source is cut into before they are split among output shards.
BLOCKS = 64

#: Single documents drawn or put back per source when its permuted run can't be continued.
CHANGES = 4


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), source_column: str = "source") -> DataFrame:
    """One row per source: sources in code point order, null last, weigh 1, 2, 3 and so on, repeating."""
    place = F.row_number().over(Window.orderBy(F.col(source_column).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select(source_column).distinct().select(source_column, weight.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, repeats: int = 3) -> DataFrame:
    """Add `target`: the words each source gives, by weight, never above `repeats` times its own size.

    What a capped source can't give is shared by weight among the others
    until none is above its cap. Sorted by cap over weight, the capped
    sources come first, so one running sum finds the common level.
    """
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_level"), F.col("_source")).rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(repeats))
    levels = (
        sizes.withColumn("_cap", cap)
        .withColumn("_level", F.col("_cap") / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / F.col("_open"))
        .withColumn("_common", F.min(F.when(F.col("_level") >= F.col("_share"),
                                            F.struct("_level", "_source", "_share"))).over(everything)["_share"])
    )
    target = F.least(F.col("_cap"), F.coalesce(F.col("_common") * F.col("weight"), F.col("_cap")))
    return levels.withColumn("target", target).select(*sizes.columns, "target")


def split_among_shards(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Send each (source, block, copy) to one of `shards` (a power of two) output shards down a binary tree.

    At each node a seeded permutation sends half of the blocks left. The
    blocks of each source that go left are then a draw from the multivariate
    hypergeometric distribution over the node's quotas, and the two halves
    add up to them exactly. The table has at most `BLOCKS` rows per source
    and copy, whatever the corpus's size.
    """
    units = units.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        order = F.xxhash64(F.lit(seed), F.lit(level), "_source", "_block", "_copy")
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(order, "_source", "_block", "_copy"))
        goes_right = (place * 2 > F.count("*").over(node) + F.col("shard") % 2).cast("int")
        units = units.withColumn("_right", goes_right).withColumn("shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    return units


def _gap(column: str) -> Column:
    """Words that a source's draws stay below its target (negative: above)."""
    return F.first("_rest") - F.sum(F.col(column) * F.col("size"))


def _continue_runs(drawn: DataFrame) -> DataFrame:
    """Fill what each source is short of, past the documents that are too long for it, until none fits.

    Each pass goes through the permuted documents that still fit, by running
    total, so what is left becomes shorter than one of them. A single
    document of just the missing length ends it. A source above its target
    puts documents back in the same way.
    """
    while True:
        gaps = drawn.groupBy("_source").agg(_gap("_extra").alias("_open"))
        room = F.abs("_open")
        fits = (room > 0.5) & (F.col("size") <= room + 0.5) & (F.col("_extra") == (F.col("_open") < 0).cast("int"))
        pool = drawn.join(gaps, "_source").withColumn("_fit", F.when(fits, F.col("size")).otherwise(0))
        last = saved(pool.filter("_fit > 0").groupBy("_source").agg(
            F.min(F.when(F.abs(room - F.col("_fit")) <= 0.5, F.col("_before"))).alias("_last")
        ))
        if last.isEmpty():
            return drawn
        passed = running_total(pool, "_source", "_bucket", ["_mix", "_id"], "_fit", "_passed").join(last, "_source", "left")
        turned = F.when(F.col("_last").isNotNull(), F.col("_before") == F.col("_last")).otherwise(F.col("_passed") + F.col("_fit") <= room + 0.5)
        drawn = saved(
            passed.withColumn("_extra", F.when((F.col("_fit") > 0) & turned, 1 - F.col("_extra")).otherwise(F.col("_extra")))
            .select(*drawn.columns)
        )


def _settle(drawn: DataFrame, repeats: int) -> DataFrame:
    """Bring each source that is still off its target nearer by single changes: one document drawn, or one put back.

    The first change draws a document even if that overshoots; then as many
    others are put back as the excess holds, which can come closer than the
    run alone. A source for which the changes don't help keeps its run.
    """
    drawn = drawn.withColumn("_run", F.col("_extra"))
    for change in range(CHANGES):
        gaps = saved(drawn.groupBy("_source").agg(_gap("_extra").alias("_open")).filter(F.abs("_open") > 0.5))
        if gaps.isEmpty():
            break
        words = F.when(F.col("_extra") == 1, -F.col("size")).otherwise(F.col("size"))
        after = F.abs(F.col("_open") - words)
        allowed = (F.col("_extra") == 0) if change == 0 else (after < F.abs("_open"))
        best = (
            drawn.filter((F.col("size") > 0) & (F.col("_whole") < repeats))
            .join(gaps, "_source").filter(allowed)
            .groupBy("_source").agg(F.min(F.struct(after, "_before")).alias("_best"))
        )
        # Documents with words start at different places of their source's permuted run.
        chosen = F.coalesce((F.col("_before") == F.col("_best._before")) & (F.col("size") > 0), F.lit(False))
        drawn = saved(
            drawn.join(best, "_source", "left")
            .withColumn("_extra", F.when(chosen, 1 - F.col("_extra")).otherwise(F.col("_extra"))).drop("_best")
        )
        if change == 0:
            drawn = _continue_runs(drawn)
    helped = drawn.groupBy("_source").agg((F.abs(_gap("_extra")) < F.abs(_gap("_run"))).alias("_helped"))
    return drawn.join(helped, "_source").withColumn("_extra", F.when(F.col("_helped"), F.col("_extra")).otherwise(F.col("_run")))


def mix_sources(
    docs: DataFrame, weights: DataFrame, repeats: int = 3, shards: int = 16, seed: int = 29,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """How often each document enters the mix, and in which output shards.

    A document's size is its number of words. A source above its own size is
    taken whole as often as it fits; the rest is drawn from its documents in
    a seeded permutation up to the target, past those too long for what is
    left, and a few single changes settle the rest. Drawn documents form permuted blocks, which a splitting
    tree sends to the output shards. No document is taken more than
    `repeats` times, and reruns agree.

    Returns the id column, `size`, `source_size`, `target` (of the source),
    `copies`, `taken` (words, repeats counted) and `shards` (one output
    shard for each copy). Null texts have size 0 and are never taken; a null
    source is a source of its own; sources without a weight weigh 1.
    Repeated rows are drawn one by one. Other columns are ignored.
    """
    rows = saved(
        docs.select(
            F.col(id_column).alias("_id"),
            group_key(source_column).alias("_source"),
            F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("_mix"),
        )
    )
    buckets = buckets_for(rows.count())
    weighed = weights.select(group_key(source_column).alias("_source"), F.col("weight").alias("_weight"))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(
        sizes.join(weighed, "_source", "left").select("_source", "source_size", F.coalesce("_weight", F.lit(1.0)).alias("weight")),
        repeats,
    ))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    drawn = saved(
        running_total(rows.withColumn("_bucket", F.pmod("_mix", F.lit(buckets))),
                      "_source", "_bucket", ["_mix", "_id"], "size", "_before")
        .join(targets, "_source")
        .withColumn("_whole", whole.cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
        .withColumn("_extra", ((F.col("size") > 0) & (F.col("_before") + F.col("size") <= F.col("_rest"))).cast("int"))
        .withColumn("_block", F.least(F.floor(F.col("_before") * BLOCKS / F.greatest("source_size", F.lit(1))), F.lit(BLOCKS - 1)).cast("int"))
    )
    settled = saved(
        _settle(_continue_runs(drawn), repeats)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("_whole") + F.col("_extra")).otherwise(0))
        .select("_id", "_source", "_block", "size", "source_size", "target", "copies")
    )
    blocks = settled.groupBy("_source", "_block").agg(F.max("copies").alias("_most")).filter("_most > 0")
    units = blocks.select("_source", "_block", F.explode(F.sequence(F.lit(1), F.col("_most"))).alias("_copy"))
    places = (
        split_among_shards(units, shards, seed)
        .groupBy("_source", "_block")
        .agg(F.sort_array(F.collect_list(F.struct("_copy", "shard"))).alias("_places"))
    )
    return settled.join(places, ["_source", "_block"], "left").select(
        F.col("_id").alias(id_column), "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        F.when(F.col("copies") > 0, F.slice("_places.shard", F.lit(1), F.col("copies").cast("int"))).otherwise(F.array().cast("array<int>")).alias("shards"),
    )
