"""Merge a newly arrived till extract into existing staged lines and the sales fact.

State is two tables under a warehouse folder: the kept lines (typed and
deduplicated, before test rings are removed, because the kept copy decides
whether a key is a test ring) and the sales fact partitioned by `txn_date`.
A merge upserts the new file's lines on (txn_id, line_no) where the new copy
comes from a lower source file. It writes the new kept lines beside the old,
rewrites the fact partitions of the dates it touched, and only then names the
new lines current. So a merge that failed anywhere can simply be run again,
and merging the same file twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.operators import stage as st
from storemart.operators.model import fact_sales
from storemart.sources.layers import read_layer, write_layer

KEYS = ["txn_id", "line_no"]
OUT_COLUMNS = ["txn_id", "line_no", "txn_date", "branch_code", "item_code", "txn_type", "qty", "net_incl",
               "unit_cost_excl", "cost_of_sales_excl", "source_file"]


def _fact(kept: DataFrame, costs: DataFrame, s: Settings) -> DataFrame:
    staged = st.derive_amounts(kept.filter(~st.is_test_line(s)), s)
    return fact_sales(st.sales_lines(staged, s), costs, ("source_file",)).select(*OUT_COLUMNS)


def _keep(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write kept lines to a folder of their own; returns its name."""
    name = f"kept_lines/{uuid.uuid4().hex}"
    write_layer({name: lines}, root)
    return name


def _step(lines: DataFrame, root: str) -> DataFrame:
    """Write what several steps of a merge read, so that it is worked out once."""
    path = f"{root}/steps/{uuid.uuid4().hex}"
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _matching(lines: DataFrame, other: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Lines with (`left_semi`) or without (`left_anti`) an equal in the other table; NULL equals NULL."""
    named = other.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return lines.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], how)


def _make_current(spark: SparkSession, name: str, version: int, root: str) -> None:
    spark.createDataFrame([(version, name)], "version int, name string").write.mode("append").parquet(f"{root}/kept_versions")


def initialise(spark: SparkSession, raw_pos: DataFrame, costs: DataFrame, root: str, s: Settings = DEFAULT) -> None:
    """Build the state from a set of extracts by a full rebuild."""
    kept = st.dedupe_by_priority(st.type_pos_lines(raw_pos).drop("txn_text"))
    name = _keep(spark, kept, root)
    write_layer({"costs": costs}, root)
    state = read_layer(spark, root, [name, "costs"])
    _fact(state[name], state["costs"], s).write.mode("overwrite").partitionBy("txn_date").parquet(f"{root}/fact_sales")
    spark.createDataFrame([(0, name)], "version int, name string").write.mode("overwrite").parquet(f"{root}/kept_versions")


def merge_extract(spark: SparkSession, new_raw: DataFrame, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Upsert one extract's lines into the state and rewrite the affected fact dates."""
    version, name = spark.read.parquet(f"{root}/kept_versions").orderBy(F.desc("version")).first()
    state = read_layer(spark, root, [name, "costs"])
    kept, costs = state[name], state["costs"]
    incoming = st.dedupe_by_priority(st.type_pos_lines(new_raw).drop("txn_text"))
    # Keys meet first, so that whole lines are only shuffled where both sides have them.
    met = _step(_matching(kept.select(*KEYS), incoming, KEYS, "left_semi"), root)
    current = _step(_matching(kept, met, KEYS, "left_semi"), root)
    both = st.dedupe_by_priority(current.unionByName(_matching(incoming, met, KEYS, "left_semi")))
    winners = _matching(both, current, both.columns, "left_anti").unionByName(_matching(incoming, met, KEYS, "left_anti"))
    changed = _step(winners, root)
    replaced = _matching(current, changed, KEYS, "left_semi")
    dates = changed.select(F.to_date("txn_ts").alias("d")).union(replaced.select(F.to_date("txn_ts"))).distinct()
    days = [r[0] for r in dates.collect()]
    if days:
        following = _keep(spark, _matching(kept, replaced, KEYS, "left_anti").unionByName(changed), root)
        lines = spark.read.parquet(f"{root}/{following}").filter(F.to_date("txn_ts").isin(days))
        affected = _fact(lines, costs, s)
        (
            affected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("txn_date")
            .parquet(f"{root}/fact_sales")
        )
        # Dynamic overwriting leaves days alone that have no rows any more.
        filled = {r[0] for r in affected.select("txn_date").distinct().collect()}
        for day in set(days) - filled - {None}:
            affected.drop("txn_date").limit(0).write.mode("overwrite").parquet(f"{root}/fact_sales/txn_date={day}")
        _make_current(spark, following, version + 1, root)
    return spark.read.parquet(f"{root}/fact_sales").select(*OUT_COLUMNS)
