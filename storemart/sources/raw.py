"""The seven raw extracts, read exactly as delivered: every column text.

Extracts arrive either as CSV files (the till vendor and finance send these)
or as Parquet tables of text columns. Both are read lazily; nothing is parsed
or trimmed here.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storemart.sources.layers import exists

RAW_TABLES = (
    "pos_lines",
    "branches",
    "item_master",
    "item_cost_history",
    "gl_accounts",
    "gl_ledger",
    "budget_wide",
)


def read_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One extract from a folder that holds `<name>.parquet`, or else CSV files whose names start with `<name>`.

    Till lines may also be CSV files of any name in a folder `pos_lines`.
    """
    path = f"{source.rstrip('/')}/{name}"
    if exists(spark, f"{path}.parquet"):
        return spark.read.parquet(f"{path}.parquet")
    # Only till lines arrive in several files, of which the earliest counts.
    if name == "pos_lines":
        return land_csv(spark, path if exists(spark, path) else f"{path}*.csv")
    return land_csv(spark, f"{path}*.csv", line_breaks=True).drop("source_file")


def land_csv(spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool = False) -> DataFrame:
    """Read CSV extracts with a header, every column as untouched text.

    A malformed record fails the read, headers must agree across files, and
    leading or trailing spaces are kept, because they are data to be cleaned
    later. An empty cell is NULL. Whatever columns a query reads, each record
    is checked in full. Cells may hold line breaks only with `line_breaks`,
    which reads each file in one task; it is meant for small tables.
    `source_file` records the file each row came from.
    """
    reader = spark.read.options(
        header=True,
        mode="FAILFAST",
        enforceSchema=False,
        escape='"',
        columnPruning=False,
        multiLine=line_breaks,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", False).csv(path)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns], F.col("_metadata.file_name").alias("source_file"))


@dataclass(frozen=True)
class Raw:
    """The raw layer: one text DataFrame per extract."""

    pos_lines: DataFrame
    branches: DataFrame
    item_master: DataFrame
    item_cost_history: DataFrame
    gl_accounts: DataFrame
    gl_ledger: DataFrame
    budget_wide: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "Raw":
        return cls(**{name: read_extract(spark, source, name) for name in RAW_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "Raw":
        return Raw(**{**self.tables(), **changes})


def read_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Finance's control totals from CSV (period and three amounts), cast to numbers, lineage dropped."""
    raw = land_csv(spark, path)
    return raw.select(
        F.trim("period").alias("period"),
        F.trim("net_sales_excl_vat").cast("double").alias("net_sales_excl_vat"),
        F.trim("gross_profit").cast("double").alias("gross_profit"),
        F.trim("ebitda").cast("double").alias("ebitda"),
    )
