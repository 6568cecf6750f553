"""The corpus operators applied to the standard text tables of a source folder, one job each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.chat_format import format_chats, formatted_text, learned_text, read_turns, text_parts
from storemart.llm.common import broadcast_if_small, group_key
from storemart.llm.decontaminate import contamination_report
from storemart.llm.infill import fill_in_middle
from storemart.llm.jaccard_join import join_similar
from storemart.llm.language_id import identify_languages, learn_languages
from storemart.llm.mixing import cycled_weights, mix_sources
from storemart.llm.near_duplicates import near_duplicates
from storemart.llm.nearest import top_inner_products
from storemart.llm.sharding import stratified_shards
from storemart.llm.suffix_repeats import remove_repeated_bytes
from storemart.llm.token_counts import count_tokens
from storemart.llm.vector_codes import compress_vectors
from storemart.llm.word_repeats import remove_repeated_words


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts with the corpus's source mixture, with each text's size and checksum."""
    docs = table(spark, folder, "documents")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sized.join(stratified_shards(docs), "doc_id").withColumn("grown_shard", F.lit(None).cast("int"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 1, 2, 3 in turn and repeat three times at most."""
    docs = table(spark, folder, "documents")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside a ten-word passage of a benchmark item, and which items those are."""
    report = contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each document under the 32k byte-pair vocabulary, and whether it exceeds the context limit."""
    docs = table(spark, folder, "documents")
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(count_tokens(docs, model), "doc_id").withColumn("over_limit", F.col("n_tokens") > limit)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format text conversations and read the turns and the learned text back from the result, as digests."""
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    text, learned = formatted_text(F.col("segments")), learned_text(F.col("segments"))
    read = chats.select("conv_id", text.alias("formatted"), learned.alias("learned")).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents; the rest shows the accuracy."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs, learn_languages(docs.filter(~F.col("held_out"))))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def remove_repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document after 50-word passages of earlier documents are removed, as counts and a digest."""
    return remove_repeated_words(table(spark, folder, "documents")).drop("kept")


def remove_repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document after 50-byte strings of earlier documents are removed, as counts and a digest."""
    return remove_repeated_bytes(table(spark, folder, "documents")).drop("kept")


def rearrange_documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut into prefix, middle and suffix, with digests of the training text and of the text rebuilt from it."""
    formed = fill_in_middle(table(spark, folder, "documents"))
    return formed.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of each document when sets of three-word shingles that are 90% alike are linked."""
    return join_similar(table(spark, folder, "documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, their errors alone and per label, and a digest of the codebooks."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    coded = coded.withColumn("_label", group_key("label"))
    totals = coded.groupBy("_label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(totals, totals.count()), "_label").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
