"""Small tables for the corpus tests; all texts are made up."""

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, lang, source) as a documents table."""
    full = [(*row, *("en", "web")[len(row) - 2:]) if len(row) < 4 else row for row in rows]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], DOCS)
