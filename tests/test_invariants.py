"""Invariants that must hold on any input: shares, subtotals, decompositions and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from storemart.plans import jobs
from storemart.sources.raw import read_control_totals


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_mix_sums_to_one_per_year(spark, folder):
    totals = jobs.category_sales_mix(spark, folder).groupBy("fiscal_year_no").agg(F.sum("mix_pct").alias("t")).collect()
    assert totals and all(r.t == pytest.approx(1.0) for r in totals)


def test_pnl_lines_sum_to_ebitda(spark, folder):
    lines = jobs.build_pnl_extract(spark, folder)
    fy = lines.select(F.min("month_start")).first()[0]
    fiscal_year = fy.year + 1
    n = lines.count()
    total = lines.agg(F.sum("amount")).first()[0]
    ebitda = {r.fiscal_year_no: r.ebitda for r in jobs.pnl_by_fiscal_year(spark, folder).collect()}[fiscal_year]
    assert abs(total - ebitda) <= 0.01 * n


def test_growth_decomposes(spark, folder):
    for r in jobs.growth_decomposition(spark, folder).collect():
        assert r.lfl_change + r.other_change == pytest.approx(r.total_change)


def test_fingerprint_ignores_partitioning(spark, folder):
    first = jobs.rerun_fingerprint(spark, folder).first()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = jobs.rerun_fingerprint(spark, folder).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def test_read_control_totals(spark, tmp_path):
    path = tmp_path / "finance_control_totals.csv"
    # Made-up control totals for the test.
    path.write_text("period,net_sales_excl_vat,gross_profit,ebitda\nFY24,100.50,40.25,10.00\nFY25 H1 ,50,20,5\n")
    rows = {r.period: r for r in read_control_totals(spark, str(path)).collect()}
    assert rows["FY24"].net_sales_excl_vat == 100.5 and rows["FY25 H1"].ebitda == 5.0
