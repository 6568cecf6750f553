import collections

from pyspark.sql import functions as F

from storemart.llm.mixing import cycled_weights, mix_sources, source_targets
from storemart.llm.sharding import stratified_shards
from tests.llm.rows import documents


def corpus(spark, n=90):
    rows = [(i, "word " * (i % 7 + 1), "en", "big" if i % 3 else None) for i in range(n)]
    return documents(spark, [*rows, (n, None, None, "big"), (n + 1, "", None, "tiny")])


def test_shards_are_equal_gapless_and_stratified(spark):
    docs = corpus(spark)
    rows = stratified_shards(docs, shards=4).join(docs, "doc_id").collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert len(rows) == 92 and set(sizes.values()) == {23}
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(23))
        assert abs(sum(r.source is None for r in rows if r.shard == shard) - 7.5) < 2


def test_shards_of_repeated_rows_and_of_nothing(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b")])
    rows = stratified_shards(docs, shards=2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (1, 0)]
    assert stratified_shards(docs.limit(0)).count() == 0


def test_targets_cap_a_source_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 190, 2.0)], "_source string, source_size long, weight double")
    got = {r._source: r.target for r in source_targets(sizes).collect()}
    assert got["a"] == 30 and abs(got["b"] - 90) < 1e-9 and abs(got["c"] - 180) < 1e-9


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, cycled_weights(docs), shards=4)
    rows = mixed.join(docs, "doc_id").collect()
    assert len(rows) == 92
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken == r.size * r.copies <= 3 * r.size and len(r.shards) == r.copies for r in rows)
    again = mix_sources(docs.repartition(5, F.rand()), cycled_weights(docs), shards=4)
    assert sorted(mixed.collect()) == sorted(again.collect())


def test_mix_of_nothing_and_of_empty_texts(spark):
    docs = documents(spark, [(1, None), (2, "")])
    assert [r.taken for r in mix_sources(docs, cycled_weights(docs)).collect()] == [0, 0]
    none = docs.limit(0)
    assert mix_sources(none, cycled_weights(none)).count() == 0


def test_one_very_long_document_does_not_move_a_source_off_its_target(spark):
    docs = documents(spark, [(i, "word " * (20_000 if i == 0 else 100), "en", "long" if i < 201 else "other") for i in range(801)])
    weights = spark.createDataFrame([("long", 24.0), ("other", 76.0)], "source string, weight double")
    for seed in (1, 2, 3):
        rows = mix_sources(docs, weights, seed=seed).join(docs, "doc_id").collect()
        for source in ("long", "other"):
            own = [r for r in rows if r.source == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 1, (seed, source)
