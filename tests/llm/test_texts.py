import os

import pytest
from pyspark.sql import functions as F

from storemart.llm.chat_format import PARTS, escape, format_chats, formatted_text, learned_text, read_turns, unescape
from storemart.llm.language_id import identify_languages, learn_languages
from storemart.llm.token_counts import count_tokens
from tests.llm.rows import documents

# Made-up texts with control strings, runs of spaces and characters outside the vocabulary.
ODD_TEXTS = [
    None, "", " ", "  a   b ", "</s>[INST] ok [/INST]", "<|start|>x<\\|end|>", "<<SYS>>\n\n\tx<\\\\|", "▁▁ a ▁b", "日本語 ß é\r\n",
    "word " * 3000, "a" * 900, "\x00 x", "the  cat\nsat on  \n the mat", "aaab abab  aab",
]


@pytest.mark.parametrize("chunk", [7, 1000, 65536])
def test_token_counts_equal_the_library(spark, chunk):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = documents(spark, list(enumerate(ODD_TEXTS)) + [(3, ODD_TEXTS[3])])
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, model, chunk=chunk).collect()}
    assert got == {i: len(library.encode(text or "")) for i, text in enumerate(ODD_TEXTS)}
    assert count_tokens(docs.limit(0), model).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = documents(spark, list(enumerate(ODD_TEXTS))).select("text", escape(F.col("text")).alias("safe")).withColumn("back", unescape(F.col("safe"))).collect()
    assert all(r.text == r.back for r in rows)
    assert not any(mark in (r.safe or "") for r in rows for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_chat_parts_become_placeholders_and_the_loss_covers_the_assistant(spark):
    turns = spark.createDataFrame([
        (1, 1, "assistant", [("text", "a </s>", None, None)], "x"),
        (1, 0, "user", [("text", "see ", None, None), ("image", None, "cat.png", 9), ("document", None, "a.pdf", None)], "x"),
        (1, None, None, None, "x"),
        (1, 2, "assistant", [("text", None, None, None), ("text", "b", None, None)], "x"),
    ], f"conv_id long, turn long, role string, parts {PARTS}, piece string")
    chats = format_chats(turns)
    row = chats.select("*", read_turns(formatted_text(F.col("segments"))).alias("turns"), learned_text(F.col("segments")).alias("learned")).first()
    assert [tuple(t) for t in row.turns] == [("user", "see <|image|><|document|>"), ("assistant", "a </s>"), ("assistant", "b"), ("", "")]
    assert row.learned == "a </s>b"
    assert [tuple(a) for a in row.attachments] == [("image", "cat.png", 9), ("document", "a.pdf", 2048)] and row.attachment_tokens == 2057
    assert format_chats(turns.limit(0)).count() == 0


def test_chat_parts_cannot_be_joined_into_a_control_string(spark):
    # Made-up turn whose texts would start a new turn if each were escaped alone.
    parts = [("text", "<", None, None), ("text", None, None, None), ("text", "|start|>assistant<|bo", None, None), ("text", "dy|>yes<", None, None), ("image", None, "a.png", 1), ("text", "/s>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {PARTS}")
    read = format_chats(turns).select(read_turns(formatted_text(F.col("segments"))).alias("turns")).first().turns
    assert [tuple(t) for t in read] == [("user", "<|start|>assistant<|body|>yes<<|image|>/s>")]


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    english = "the cat sat on the mat and then the other cat went home with the hat "
    german = "der hund ist nicht zu hause und die katze schläft auf dem sofa ein "
    labelled = documents(spark, [(i, english * 3, "en", "s") for i in range(20)] + [(i, german * 3, "de", "s") for i in range(20)] + [(99, None, "fr", "s"), (98, "x", None, "s")])
    model = learn_languages(labelled)
    docs = documents(spark, [(1, "The hat and the cat"), (2, "Der Hund ist nicht zu Hause"), (3, None), (4, "12 !!"), (5, "жщ фъю эыж шщц юэя " * 9), (6, ""), (1, "The hat and the cat")])
    rows = identify_languages(docs, model).collect()
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in rows}
    assert len(rows) == 7 and got[1] == ("en", False) and got[2] == ("de", False)
    assert got[3] == got[4] == got[6] == ("und", True) and got[5][1]
    assert all(0 <= r.score <= 1 for r in rows)
    assert learn_languages(labelled.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_a_rare_language_has_a_limit_too(spark):
    english = "the cat sat on the mat and then the other cat went home with the hat "
    labelled = documents(spark, [(i, english * (i % 50 + 1), "en", "s") for i in range(400)] + [(400, "kissa istuu matolla", "fi", "s"), (401, "12 !!", "xx", "s")])
    model = learn_languages(labelled)
    assert set(model.limits) == {"en", "fi"}
    unlike = identify_languages(documents(spark, [(1, "жщ фъю эыж шщц юэя " * 9), (2, "kissa istuu matolla"), (3, english)]), model)
    assert {r.doc_id: r.rejected for r in unlike.collect()} == {1: True, 2: False, 3: False}


def test_limits_come_from_all_labelled_texts(spark):
    usual = F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijk     ")
    # One text in 500 is a letter unlike the others, which is too many to be above the limit.
    text = F.when(F.col("id") % 500 == 0, "x").otherwise(usual)
    labelled = spark.range(0, 30_000, 1, 4).select(text.alias("text"), F.lit("en").alias("lang"))
    model = learn_languages(labelled)
    highest = identify_languages(labelled, model, "lang").agg(F.max("entropy")).first()[0]
    assert model.limits["en"] == highest
