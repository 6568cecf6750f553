"""Like-for-like measures at any grain, the scorecard and the month-end pack, on figures worked out by hand."""

import datetime as dt

import pytest

from storemart.operators.measures import MEASURE_NAMES
from storemart.plans import jobs
from tests import fixture

LATER = [
    # Made up: ST03 closes in August 2025; a leap-day sale; ST02 is a year old from March 2026.
    ("L1", "1", "2024-02-29 12:00:00", "ST01", "C1", "D1", "1", "23.00", "0.00", "Card", "SALE", "b"),
    ("L2", "1", "2024-06-05 12:00:00", "ST03", "C1", "D1", "3", "23.00", "0.00", "Card", "SALE", "b"),
    ("L3", "1", "2025-06-05 12:00:00", "ST03", "C1", "D1", "5", "23.00", "0.00", "Card", "SALE", "b"),
    ("L4", "1", "2026-03-10 12:00:00", "ST01", "C1", "D1", "7", "23.00", "0.00", "Card", "SALE", "b"),
    ("L5", "1", "2026-03-11 12:00:00", "ST02", "C1", "D1", "2", "23.00", "0.00", "Card", "SALE", "b"),
    ("L6", "1", "2026-03-11 13:00:00", "ST09", "C1", "D1", "1", "23.00", "0.00", "Card", "SALE", "b"),
]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("chain"))
    columns, stores = fixture.BRANCHES
    third = ("ST03", "Third Street", "South", "Company", "2020-01-01", "2025-08-31", "1")
    fixture.write_fixture(spark, folder, fixture.POS + LATER)
    rows = spark.createDataFrame([*stores, third], ", ".join(f"{c} string" for c in columns))
    rows.write.mode("overwrite").parquet(f"{folder}/branches.parquet")
    return folder


def test_every_measure_works_at_any_grain(spark, chain):
    everything = jobs.measures_at_any_grain(spark, chain, list(MEASURE_NAMES), ["fiscal_year_no", "region"])
    assert everything.count() and set(MEASURE_NAMES) < set(everything.columns)
    lfl = ["LFL Stores", "LFL Sales", "LFL Sales LY", "LFL Growth %"]
    by_year = {r[0]: tuple(r)[1:] for r in jobs.measures_at_any_grain(spark, chain, lfl, ["fiscal_year_no"]).collect()}
    # FY26 ends after ST03 closed; in FY27 ST02 has not been open for a year on 1 March 2026.
    assert by_year[2026] == (1, pytest.approx(110), pytest.approx(200), pytest.approx(-0.45))
    assert by_year[2027] == (1, pytest.approx(140), pytest.approx(110), pytest.approx(3 / 11))
    by_quarter = {tuple(r)[:2]: tuple(r)[2:4] for r in jobs.measures_at_any_grain(spark, chain, lfl, ["fiscal_year_no", "fiscal_quarter"]).collect()}
    assert by_quarter[(2026, 1)] == (2, pytest.approx(110))  # ST03 still trades
    south = jobs.measures_at_any_grain(spark, chain, lfl, ["fiscal_year_no", "fiscal_quarter"], {"region": "South", "fiscal_quarter": 2}).collect()
    assert {r.fiscal_year_no: (r["LFL Stores"], r["LFL Sales"], r["LFL Sales LY"]) for r in south}[2026] == (1, pytest.approx(100), pytest.approx(60))
    drinks = jobs.measures_at_any_grain(spark, chain, lfl[1:3], ["fiscal_year_no", "category"], {"category": "Drinks"}).collect()
    assert {r.fiscal_year_no: r["LFL Sales"] for r in drinks}[2026] == pytest.approx(20)


def test_the_mix_is_known_for_stores_without_a_region(spark, chain):
    rows = jobs.measures_at_any_grain(spark, chain, ["Sales Mix %"], ["region", "item_code"], {"item_code": ["D1"]}).collect()
    assert {r.region: r["Sales Mix %"] for r in rows} == {None: 1.0, "North": pytest.approx(180 / 470), "South": pytest.approx(200 / 300)}
    chainwide = jobs.measures_at_any_grain(spark, chain, ["Sales Mix %"], ["item_code"]).collect()
    assert sum(r["Sales Mix %"] for r in chainwide) == pytest.approx(1)


def test_scorecard_totals_are_worked_out_afresh(spark, chain):
    rows = {tuple(r)[:3]: r for r in jobs.measures_scorecard(spark, chain).collect()}
    periods = {key[:2] for key in rows}
    assert periods == {(None, None), (2024, None), (2024, 4), (2025, None), (2025, 2), (2025, 4), (2026, None), (2026, 1), (2026, 2), (2027, None), (2027, 1)}
    assert len(rows) == 3 * len(periods)
    for period in periods:
        assert rows[(*period, None)].lfl_stores == sum(rows[(*period, region)].lfl_stores for region in ("North", "South"))
    assert rows[(2027, 1, None)].sales == pytest.approx(200) and rows[(2027, 1, "South")].sales == pytest.approx(40)
    assert rows[(2026, None, None)].transactions == 3 and rows[(2026, None, "North")].transactions == 1
    assert rows[(2024, None, "South")].transactions == 0 and rows[(2024, None, "South")].sales is None
    assert rows[(2025, None, None)].sales_ly == pytest.approx(20)  # the leap day's sale falls on 28 February
    year = {r.fiscal_year_no: r for r in jobs.lfl_growth_by_year(spark, chain).collect()}
    for fiscal_year, r in year.items():
        same = rows[(fiscal_year, None, None)]
        assert (same.lfl_stores, same.lfl_sales, same.lfl_sales_ly) == (r.lfl_stores, r.lfl_sales, r.lfl_sales_ly)


def test_year_to_date_skips_gaps_and_starts_again(spark, chain):
    rows = {(r.branch_code, r.month_start): r for r in jobs.month_end_pack(spark, chain).collect()}
    june, march = dt.date(2025, 6, 1), dt.date(2026, 3, 1)
    assert rows[("ST03", june)].ytd_sales == pytest.approx(100) and rows[("ST03", june)].ytd_sales_ly == pytest.approx(60)
    assert rows[(None, june)].ytd_sales == pytest.approx(110 + 100 + 100) and rows[(None, june)].ytd_budget_sales == pytest.approx(200)
    assert rows[(None, march)].ytd_sales == rows[(None, march)].sales == pytest.approx(200)
    assert rows[("ST02", dt.date(2025, 3, 1))].ytd_ebitda == pytest.approx(100 - 50 - 20)
    for month in {month for _, month in rows}:
        stores = [r.sales for (store, m), r in rows.items() if store and m == month and r.sales is not None]
        assert sum(stores) == pytest.approx(rows[(None, month)].sales or 0)
