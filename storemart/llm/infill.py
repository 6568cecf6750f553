"""Rearrange documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units that one counted match spans, so that counting a long text never lists its units one by one.
STRIDE = 1024


def count_units(text: Column, unit: str) -> Column:
    """How many times `unit` follows itself from the start of the text: whole strides, then what is left after them."""
    stride = rf"(?s)(?:{unit}){{{STRIDE}}}+"
    rest = F.regexp_replace(text, F.lit(rf"(?s)\A(?:(?:{unit}){{{STRIDE}}}+)++"), F.lit(""))
    return F.regexp_count(text, F.lit(stride)).cast("long") * STRIDE + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def draw(id_column: str, seed: int, place: int) -> Column:
    """One of eight 32-bit numbers that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", markers: tuple[str, str, str] = ("<P>", "<S>", "<M>"),
    plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1, unit: str = ".",
) -> DataFrame:
    """Cut each text at two random places and move its middle to the end.

    The number of units (code points, unless `unit` is another pattern without
    groups that tiles every text) is counted first. A pattern made for the row then takes
    the prefix, the middle and the suffix in one match; its quantifiers are
    possessive, so that texts of any length match without backtracking.

    Returns the id column, `n`, `form`, `prefix_units`, `middle_units`,
    `output` and `restored`, the text rebuilt from the output. The forms are
    `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) and
    `plain`: the text as it is. Empty texts, texts that hold a marker and
    `plain_percent` of the rest stay plain. A null text reads as empty, a null
    id draws like an empty one, and equal rows get equal results.
    """
    p, s, m = (marker.replace("\\", "\\\\").replace("$", "\\$") for marker in markers)
    held = "|".join(map(re.escape, markers))
    counted = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text")).withColumn("n", count_units(F.col("_text"), unit))
    ends = [draw(id_column, seed, place) % (F.col("n") + 1) for place in (0, 1)]
    plain = (F.col("n") == 0) | F.col("_text").rlike(held) | (draw(id_column, seed, 2) % 100 >= 100 - plain_percent)
    cut = counted.select(
        "*", F.least(*ends).alias("_first"), F.greatest(*ends).alias("_last"),
        F.when(plain, "plain").when(draw(id_column, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    ).withColumn("_middle", F.col("_last") - F.col("_first"))
    pattern = F.concat(
        F.lit(rf"(?s)\A((?:{unit}){{"), F.col("_first").cast("string"), F.lit(rf"}}+)((?:{unit}){{"), F.col("_middle").cast("string"), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "spm", f"{s}$3{p}$1{m}$2").otherwise(f"{p}$1{s}$3{m}$2")
    is_plain = F.col("form") == "plain"
    formed = cut.withColumn("output", F.when(is_plain, F.col("_text")).otherwise(F.regexp_replace("_text", pattern, order)))
    return formed.select(
        id_column, "n", "form", F.when(~is_plain, F.col("_first")).alias("prefix_units"), F.when(~is_plain, F.col("_middle")).alias("middle_units"),
        "output", restore(F.col("output"), F.col("form"), markers).alias("restored"),
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that a `fill_in_middle` output was made from."""
    p, s, m = map(re.escape, markers)
    prefix_first = F.regexp_replace(output, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z"), F.lit("$1$3$2"))
    suffix_first = F.regexp_replace(output, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
