"""Departures that checks must report, malformed deliveries, and builds that fail."""

import datetime as dt
import os

import pytest

from storemart.operators import checks as ck
from storemart.operators.checks import CheckFailed
from storemart.plans import jobs
from storemart.sources.layers import current_run, warehouse_for
from tests import fixture
from tests.test_deliveries import write_csv


def test_each_row_without_a_key_counts_once(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), ("a", None), ("b", 2), ("b", 2)], "code string, no int")
    assert ck.key_surplus(rows, ("code",)).first().violations == 3
    assert ck.key_surplus(rows, ("code", "no")).first().violations == 2


def test_an_open_month_with_one_measure_is_missing(spark, tmp_path):
    chain = fixture.write_fixture(spark, str(tmp_path))
    budget = [("ST01", "Sales excl VAT", "250.0", "100.0"), ("ST01", "Gross profit", None, "60.0"), ("ST02", "Gross profit", "1.0", "60.0")]
    spark.createDataFrame(budget, "branch string, measure string, feb_25 string, mar_25 string").write.mode("overwrite").parquet(f"{chain}/budget_wide.parquet")
    found = {(r.branch_code, r.month_start.month): r.issue for r in jobs.budget_coverage_diff(spark, chain).collect()}
    assert found == {("ST01", 2): "missing", ("ST02", 3): "missing", ("ST02", 2): "unexpected"}


def deliver(folder, bad=None):
    tables = {
        "branches": fixture.BRANCHES, "item_master": fixture.ITEMS, "item_cost_history": fixture.COSTS,
        "gl_accounts": fixture.ACCOUNTS, "gl_ledger": fixture.LEDGER, "budget_wide": fixture.BUDGET,
    }
    for name, (columns, rows) in tables.items():
        write_csv(os.path.join(folder, f"{name}.csv"), columns, rows)
    os.makedirs(os.path.join(folder, "pos_lines"))
    for source in ("a", "b"):
        rows = [row[:-1] for row in fixture.POS if row[-1] == source]
        write_csv(os.path.join(folder, "pos_lines", f"{source}.csv"), fixture.POS_COLUMNS[:-1], rows + ([bad] if bad and source == "b" else []))


def test_a_failed_build_leaves_the_last_tables_current(spark, tmp_path):
    chain = fixture.write_fixture(spark, str(tmp_path))
    jobs.build_star(spark, chain)
    root = f"{warehouse_for(spark, chain)}/staged"
    first = current_run(spark, root)
    # Made up: a line whose store nobody knows.
    unknown = ("T7", "1", "2025-03-03 13:00:00", "NOWHERE", "C2", "M1", "1", "115.00", "0.00", "Card", "SALE", "b")
    fixture.write_fixture(spark, chain, [*fixture.POS, unknown])
    with pytest.raises(CheckFailed, match="sales_unknown_branch"):
        jobs.build_star(spark, chain)
    assert current_run(spark, root) == first
    assert spark.read.parquet(f"{first}/stg_pos_lines").count() == 6


def test_each_staged_line_is_written_once(spark, tmp_path):
    chain = fixture.write_fixture(spark, str(tmp_path))
    jobs.build_star(spark, chain)
    run = current_run(spark, f"{warehouse_for(spark, chain)}/staged")
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").schema("txn_id string").parquet(run)
    assert written.filter("txn_id is not null").count() == spark.read.parquet(f"{run}/stg_pos_lines").count() == 6
    kinds = spark.read.parquet(f"{run}/stg_pos_lines").groupBy("txn_type", "kind").count().collect()
    assert {(r.txn_type, r.kind) for r in kinds} == {("SALE", "sales"), ("REFUND", "sales"), ("VOID", "voids")}


def test_landed_rows_carry_the_load_time(spark, tmp_path):
    chain = fixture.write_fixture(spark, str(tmp_path))
    when = dt.datetime(2025, 4, 1, 6, tzinfo=dt.timezone.utc)
    landed = jobs.land_raw_extracts(spark, chain, when)
    assert landed.count() == len(fixture.POS)
    assert landed.selectExpr("unix_seconds(loaded_at) as t").distinct().collect() == [(int(when.timestamp()),)]
