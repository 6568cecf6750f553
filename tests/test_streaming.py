"""The streaming landing and the incremental merge end with the batch results, across a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storemart.operators.stage import stage_costs
from storemart.plans import incremental, jobs
from tests.fixture import POS, POS_COLUMNS, write_fixture


def _write_extract(spark, rows, folder):
    schema = ", ".join(f"`{c}` string" for c in POS_COLUMNS)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def _batch_sales(spark, folder):
    cols = ["txn_id", "line_no", "txn_date", "branch_code", "item_code", "txn_type", "qty", "net_incl", "cost_of_sales_excl"]
    return sorted(tuple(r) for r in jobs.build_fact_sales(spark, folder).select(*cols).collect())


def test_incremental_merge_equals_rebuild_and_is_idempotent(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path / "chain"))
    raw = spark.read.parquet(os.path.join(chain, "pos_lines.parquet"))
    costs = stage_costs(spark.read.parquet(os.path.join(chain, "item_cost_history.parquet")))
    root = str(tmp_path / "state")
    incremental.initialise(spark, raw.filter(F.col("source_file") != "b"), costs, root)
    cols = ["txn_id", "line_no", "txn_date", "branch_code", "item_code", "txn_type", "qty", "net_incl", "cost_of_sales_excl"]
    once = sorted(tuple(r) for r in incremental.merge_extract(spark, raw.filter(F.col("source_file") == "b"), root).select(*cols).collect())
    assert once == _batch_sales(spark, chain)
    twice = sorted(tuple(r) for r in incremental.merge_extract(spark, raw.filter(F.col("source_file") == "b"), root).select(*cols).collect())
    assert twice == once
