"""End-to-end figures on the hand-computed fixture chain."""

import datetime as dt

import pytest

from storemart.operators import checks as ck
from storemart.plans import jobs
from tests.fixture import POS, write_fixture


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("chain")))


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_staging_counts(spark, chain):
    staged = jobs.stage_pos_lines(spark, chain).collect()
    assert len(staged) == 6  # 8 raw - 1 duplicate - 1 test ring
    t1 = [r for r in staged if r.txn_id == "T1"][0]
    assert t1.source_file == "a" and t1.txn_ts == dt.datetime(2025, 2, 28, 12, 0)
    assert {r.branch_code for r in staged} == {"ST01", "ST02"}
    waterfall = {r.reason: r.lines for r in jobs.row_waterfall(spark, chain).collect()}
    assert waterfall == {"duplicate": 1, "test": 1, "void": 1, "sale": 5, "unexplained": 0}


def test_dimensions(spark, chain):
    items = by_key(jobs.build_dim_item(spark, chain).collect(), "item_code")
    assert set(items) == {"M1", "D1", "X1"}
    assert float(items["M1"].list_price_incl) == 115.0
    assert items["D1"].category == "Drinks" and items["D1"].description == "Drink"
    assert jobs.build_fact_opex(spark, chain).count() == 4
    assert jobs.build_fact_budget(spark, chain).count() == 6
    days = jobs.build_dim_date(spark, chain)
    assert days.count() == 365 + 365  # FY25 and FY26
    first = days.orderBy("date").first()
    assert first.date == dt.date(2024, 3, 1) and first.fiscal_year == "FY25" and first.fiscal_month_no == 1


def test_fact_sales_costs(spark, chain):
    rows = by_key([(r.txn_id, r.line_no, r) for r in jobs.build_fact_sales(spark, chain).collect()], 0)
    facts = {(r.txn_id, r.line_no): r for r in jobs.build_fact_sales(spark, chain).collect()}
    assert len(facts) == 5 and rows
    assert float(facts[("T1", 1)].unit_cost_excl) == 40.0
    assert float(facts[("T2", 1)].unit_cost_excl) == 50.0
    assert float(facts[("T3", 1)].cost_of_sales_excl) == -8.0


def test_pnl_by_fiscal_year(spark, chain):
    pnl = by_key(jobs.pnl_by_fiscal_year(spark, chain).collect(), "fiscal_year_no")
    assert set(pnl) == {2025, 2026}
    expected = {2025: (200, 80, 120, 30, 90), 2026: (210, 108, 102, 50, 52)}
    for fy, (sales, cost, gp, opex, ebitda) in expected.items():
        r = pnl[fy]
        assert r.sales == pytest.approx(sales) and r.cost_of_sales == pytest.approx(cost)
        assert r.gross_profit == pytest.approx(gp) and r.opex == pytest.approx(opex) and r.ebitda == pytest.approx(ebitda)
    assert pnl[2026].fiscal_year == "FY26"


def test_measures_per_year(spark, chain):
    names = ["Budget Sales", "Transactions", "Units", "Discount %", "Void Value", "Drink Attach %", "Sales LY"]
    rows = by_key(jobs.measures_at_any_grain(spark, chain, names, ["fiscal_year_no"]).collect(), "fiscal_year_no")
    fy25, fy26 = rows[2025], rows[2026]
    assert fy25["Budget Sales"] == 250 and fy26["Budget Sales"] == 200
    assert fy25["Transactions"] == 1 and fy26["Transactions"] == 2
    assert fy25["Units"] == 2 and fy26["Units"] == 3
    assert fy25["Discount %"] == 0 and fy26["Discount %"] == pytest.approx(10 / 220)
    assert fy25["Void Value"] is None and fy26["Void Value"] == pytest.approx(100)
    assert fy25["Drink Attach %"] == 0 and fy26["Drink Attach %"] == pytest.approx(0.5)
    # T1 shifted to 2026-02-28 lies after the last sale date, so there is no last-year figure.
    assert fy26["Sales LY"] is None


def test_checks_pass_and_reconcile(spark, chain):
    controls = spark.createDataFrame(
        [("FY25", 200.0, 120.0, 90.0), ("FY26", 210.0, 102.0, 52.0)],
        "period string, net_sales_excl_vat double, gross_profit double, ebitda double",
    )
    results = {r.check_name: r.violations for r in jobs.run_data_checks(spark, chain, controls).collect()}
    assert len(results) == 16
    # ST02 opened on 2025-03-03 and has no February ledger; every other check passes.
    assert {k: v for k, v in results.items() if v} == {}
    recon = jobs.reconcile_to_finance(spark, chain, controls).collect()
    assert len(recon) == 6 and all(abs(r.difference) < 0.01 for r in recon)


def test_reconciliation_fails_on_a_cent(spark, chain):
    controls = spark.createDataFrame(
        [("FY25", 200.01, 120.0, 90.0), ("FY26", 210.0, 102.0, 52.0)],
        "period string, net_sales_excl_vat double, gross_profit double, ebitda double",
    )
    row = jobs.reconciliation_check(spark, chain, controls).first()
    assert row.violations == 1 and not row.passed


def test_unknown_type_stops_staging(spark, tmp_path):
    bad = POS + [("T7", "1", "2025-03-03 14:00:00", "ST01", "C1", "M1", "1", "115.00", "0.00", "Card", "EXCHANGE", "b")]
    folder = write_fixture(spark, str(tmp_path), bad)
    with pytest.raises(ck.CheckFailed):
        jobs.stage_pos_lines(spark, folder)


def test_unparsed_time_stops_staging(spark, tmp_path):
    bad = POS + [("T8", "1", "2025/03/03 14:00", "ST01", "C1", "M1", "1", "115.00", "0.00", "Card", "SALE", "b")]
    folder = write_fixture(spark, str(tmp_path), bad)
    with pytest.raises(ck.CheckFailed):
        jobs.stage_pos_lines(spark, folder)
