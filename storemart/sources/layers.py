"""Layer storage: each layer is a folder of Parquet tables, replaced whole.

A build writes its tables to a run folder of its own and names that run current
only when its gates have passed. So a failed build leaves the last good tables
as they were, and tables that someone still reads are never deleted.

All output goes below the shared folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (`spark.checkpoint.dir`). Only a
    local-mode session without one gets a fresh private folder, set on the
    session so that every later call agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; the pipeline needs a shared folder to write layers")
    root = tempfile.mkdtemp(prefix="storemart-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder below the session's shared checkpoint directory."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "storemart", *parts])


def warehouse_for(spark: SparkSession, source: str) -> str:
    """Warehouse folder for one set of extracts, so two sources never share layers."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_root(spark, "warehouse", tag)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there; a store that can't be read raises."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_layer(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table to `root/<name>` by full replacement, so a rerun never appends.

    Till lines repeat much of their text, which Zstandard packs far smaller than the default does.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root.rstrip('/')}/{name}")


def read_layer(spark: SparkSession, root: str, names: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in names}


def new_run(root: str) -> str:
    """A folder for the tables of one build."""
    return f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}"


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the last build that was completed, or None before the first."""
    manifest = f"{root.rstrip('/')}/manifest"
    if not exists(spark, manifest):
        return None
    newest = spark.read.schema("number long, run string").parquet(manifest).orderBy("number", ascending=False).first()
    return newest["run"] if newest else None


def make_current(spark: SparkSession, root: str, run: str) -> None:
    """Name a finished build current by adding a row to the manifest; nothing is replaced."""
    manifest = f"{root.rstrip('/')}/manifest"
    number = spark.read.schema("number long, run string").parquet(manifest).count() if exists(spark, manifest) else 0
    spark.createDataFrame([(number + 1, run)], "number long, run string").coalesce(1).write.mode("append").parquet(manifest)
