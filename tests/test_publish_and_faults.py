"""Gated publication and planted faults on the fixture chain."""

import os

import pytest
from pyspark.sql import functions as F

from storemart.operators import checks as ck
from storemart.plans import jobs
from storemart.sources.raw import land_csv
from tests.fixture import POS, write_fixture

CONTROLS = "period string, net_sales_excl_vat double, gross_profit double, ebitda double"


@pytest.mark.parametrize("day, outside", [("2025-03-02", 0), ("2025-02-27", 1)])
def test_lifespan_boundary(spark, tmp_path, day, outside):
    # ST02 opens on 2025-03-03; a sale the day before opening breaks the lifespan, one in its own lifespan does not.
    store = "ST02" if outside else "ST01"
    rows = POS + [("T9", "1", f"{day} 12:00:00", store, "C2", "M1", "1", "115.00", "0.00", "Card", "SALE", "b")]
    chain = write_fixture(spark, str(tmp_path), rows)
    assert jobs.lifespan_violations(spark, chain).count() == outside


def test_doubled_lines_fail_keys_and_conservation(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path))
    star = jobs._star(spark, chain)
    doubled = star.fact_sales.unionByName(star.fact_sales.limit(2))
    keys = ck.key_surplus(doubled, ("txn_id", "line_no")).first().violations
    assert keys == 2
    raw = spark.read.parquet(os.path.join(chain, "pos_lines.parquet"))
    row = ck.row_conservation_check(raw, doubled, star.fact_voids).first()
    assert row.violations == 2 and not row.passed


def test_land_csv_keeps_text_untouched(spark, tmp_path):
    path = tmp_path / "gl_accounts.csv"
    # A made-up chart of accounts with a quoted comma and untrimmed spaces.
    path.write_text('account_code,account_name,pl_group\n6000,"Salaries, wages",Operating expenses \n 7000,Depreciation,Other\n')
    df = land_csv(spark, str(path))
    rows = {r.account_name: r for r in df.collect()}
    assert rows["Salaries, wages"].pl_group == "Operating expenses "
    assert rows["Depreciation"].account_code == " 7000"
    assert {r.source_file for r in rows.values()} == {"gl_accounts.csv"}


def test_branch_opex_pivot(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path))
    rows = {r.account_code: r for r in jobs.branch_opex_by_month(spark, chain, "ST01", 2026).collect()}
    assert rows["6000"]["Mar 2025"] == pytest.approx(30.0) and rows["7000"]["Total"] == pytest.approx(5.0)
    assert rows["6000"]["Apr 2025"] is None
