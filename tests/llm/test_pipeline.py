import collections

import corpus_pipeline
from tests.llm.rows import documents


def test_pipeline_keeps_clean_documents_and_deals_every_copy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf_small)
    assert rows.columns == [*docs.columns, "shard", "slot"]
    places = [(r.shard, r.slot) for r in rows.collect()]
    sizes = [sum(shard == s for s, _ in places) for shard in range(16)]
    assert len(set(places)) == len(places) and max(sizes) - min(sizes) <= 1
    assert rows.join(docs, docs.columns, "left_anti").count() == 0


def test_repeated_rows_are_one_document_and_missing_ids_stay(spark):
    rows = [(1, "one two three four five six"), (2, "seven eight nine ten eleven twelve"), (None, "red green blue black white grey")]
    docs = documents(spark, [*rows, *rows, rows[0], (2, None), (None, "ONE two three four five six")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert collections.Counter((r.doc_id, r.text) for r in kept) == collections.Counter(rows)


def test_repeated_rows_and_missing_ids_meet_the_target_and_get_a_place_each(spark):
    docs = documents(spark, [(1, "a b")] * 4 + [(None, "c d")] * 3 + [(None, "e f"), (1, "g h")])
    mixed = corpus_pipeline.repeat_by_source_weight(spark, docs, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(r.text for r in docs.collect())
    placed = corpus_pipeline.deal_into_shards(spark, docs, "").collect()
    assert sorted(r.text for r in placed) == sorted(r.text for r in docs.collect())
    assert len({(r.shard, r.slot) for r in placed}) == 9


def test_missing_ids_do_not_save_unreadable_or_benchmark_texts(spark, tmp_path):
    english = "the cat sat on the mat and then the other cat went home with the hat"
    spark.createDataFrame([(1, english)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(None, english), (None, "12 !!"), (3, None), (3, "the hat and the mat")])
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.text for r in known.collect()) == [english, "the hat and the mat"]
    assert [r.text for r in corpus_pipeline.drop_benchmark_passages(spark, known, str(tmp_path)).collect()] == ["the hat and the mat"]
