from storemart.llm.decontaminate import contamination_report, remove_contaminated
from tests.llm.rows import documents

PASSAGE = "one two three four five six seven eight nine ten eleven"


def report(spark, docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string, lang string")
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination_report(documents(spark, docs), benchmark).collect()}


def test_passages_are_found_at_every_offset(spark):
    docs = [(i, "x " * i + PASSAGE.upper().replace(" ", ", ") + " y") for i in range(10)]
    got = report(spark, docs, [(7, PASSAGE, None), (12, PASSAGE + " more", None)])
    assert got == {i: (i + 12, 11, ["12", "7"]) for i in range(10)}


def test_short_items_are_one_window_and_nine_words_are_no_hit(spark):
    docs = [(1, "a b Kurz-Text c"), (2, " ".join(PASSAGE.split()[:9])), (3, None), (4, ""), (5, "É kurz é text")]
    got = report(spark, docs, [(1, "kurz text", None), (2, PASSAGE, None), (3, "!!", None), (4, None, None)])
    assert got == {1: (5, 2, ["1"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 0, [])}


def test_overlapping_windows_count_each_word_once(spark):
    got = report(spark, [(1, "b a b a b")], [(1, "a b", None), (2, "b a b", None)])
    assert got == {1: (5, 5, ["1", "2"])}


def test_removal_keeps_clean_rows_and_their_columns(spark):
    docs = documents(spark, [(1, PASSAGE), (2, "clean"), (2, "clean"), (3, None)])
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
