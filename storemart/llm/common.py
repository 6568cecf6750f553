"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.sources.layers import checkpoint_root, work_root

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few bytes that may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000

#: Whether a query's shuffle files go when it ends, instead of when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_shipped: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, so that executors need not have it installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "storemart"), "zip", os.path.dirname(root), os.path.basename(root))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, so lost executors never recompute them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_path(spark: SparkSession) -> str:
    """A path below the shared checkpoint folder that no other table has."""
    return work_root(spark, "corpus", uuid.uuid4().hex)


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `saved`, but as compressed Parquet: for tables of many rows, a fraction of a checkpoint's size.

    Once the table is written, Spark deletes the shuffle files that led to it.
    """
    spark = df.sparkSession
    path = path or new_path(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds few texts and what it makes of them at a time."""
    for batch in batches:
        for begin in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(begin, rows)


def one_text_per_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows that have an id, reduced to the greatest text of each id if any id is repeated."""
    docs = docs.filter(F.col(id_column).isNotNull()).select(id_column, text_column)
    if docs.groupBy(id_column).count().filter("count > 1").isEmpty():
        return docs
    return written(docs.groupBy(id_column).agg(F.max(text_column).alias(text_column)))


class TokenSets:
    """Sets of tokens as one run (`flat`), cut at `starts`, to compare one of them with many others at once."""

    def __init__(self, sets: list[np.ndarray]):
        tokens, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.mark = np.zeros(len(tokens), bool)

    def overlap(self, one: int, others: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """How many tokens of `one` are in each of the others; with `lengths`, among the first tokens of both only."""
        lengths = self.sizes if lengths is None else lengths
        own = self.flat[self.starts[one]:self.starts[one] + lengths[one]]
        self.mark[own] = True
        size = lengths[others]
        ends = np.cumsum(size)
        places = np.arange(size.sum()) + np.repeat(self.starts[others] - ends + size, size)
        found = np.concatenate(([0], np.cumsum(self.mark[self.flat[places]])))
        self.mark[own] = False
        return found[ends] - found[ends - size]


def remove_own_table(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the caller wrote in this run and no longer reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a narrow table for broadcasting when its counted rows allow it; otherwise the join stays a shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def group_key(column: str) -> Column:
    """A never-null text key, so that rows with a null group meet each other and no other group."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def buckets_for(rows: int) -> int:
    """Bucket count that keeps both a bucket's rows and the table of bucket totals near the square root of the input."""
    return max(1, math.isqrt(max(rows, 1)))


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over earlier rows of the group, in the order (bucket, *order).

    Bucket totals are summed first and added to a running sum inside each
    bucket, so a group of any size is spread over as many tasks as it has
    buckets.
    """
    ahead = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    offsets = totals.select(group, bucket, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, [group, bucket])
        .withColumn(name, F.col("_ahead") + F.col("_inside"))
        .drop("_ahead", "_inside")
    )
