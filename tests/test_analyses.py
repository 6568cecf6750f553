"""Margin and basket analyses on figures worked out by hand; the till lines are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from storemart.plans import jobs
from tests import fixture


def line(txn, no, when, item, qty, price, discount="0.00", kind="SALE"):
    return (txn, str(no), f"{when} 12:00:00", "ST01", "C1", item, str(qty), price, discount, "Card", kind, "b")


LINES = [
    line("A1", 1, "2024-05-10", "M1", 10, "115.00"), line("A1", 2, "2024-05-10", "D1", 4, "23.00"),
    line("A2", 1, "2025-03-05", "M1", 2, "115.00"), line("A3", 1, "2025-04-01", "M1", 1, "138.00", kind="REFUND"),
    line("A4", 1, "2025-05-20", "M1", 8, "138.00", "92.00"), line("A4", 2, "2025-05-20", "X1", 1, "9.20"), line("A4", 3, "2025-05-20", "M1", 1, "138.00"),
    line("A5", 1, "2025-05-21", "X1", 1, "9.20"), line("A6", 1, "2025-05-21", "D1", 1, "23.00", kind="VOID"), line("A7", 1, "2025-05-22", "D1", 3, "23.00", kind="REFUND"),
]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    folder = fixture.write_fixture(spark, str(tmp_path_factory.mktemp("chain")), LINES)
    costs = [*fixture.COSTS[1], ("X1", "2024-03-01", "2.00"), ("D1", "2025-05-22", "9.00")]
    spark.createDataFrame(costs, "item_code string, effective_from string, unit_cost_excl string").write.mode("overwrite").parquet(f"{folder}/item_cost_history.parquet")
    return folder


def test_the_five_effects_explain_the_change(spark, chain):
    rows = jobs.gross_profit_bridge(spark, chain).collect()
    assert [r.month_start for r in rows] == [dt.date(2025, 5, 1)]
    r = rows[0]
    # M1: 9 units at 120 less 80 of discount and a cost of 50, after 10 units at 100 and a cost of 40.
    assert (r.volume_effect, r.price_effect) == pytest.approx((-60 + (3 - 4) * 12, 180))
    assert r.discount_effect == pytest.approx(-80) and r.cost_effect == pytest.approx(-90 - 3 * 1)
    assert r.range_effect == pytest.approx(2 * (8 - 2))
    assert r.gross_profit - r.gp_ly == pytest.approx(r.volume_effect + r.price_effect + r.discount_effect + r.cost_effect + r.range_effect)


def test_a_cost_rise_waits_for_a_higher_price(spark, chain):
    rows = {(r.item_code, r.effective_from): tuple(r)[3:] for r in jobs.cost_rise_price_lag(spark, chain).collect()}
    # Two meals and one more on 1 April, then the price rose on 20 May.
    assert rows[("M1", dt.date(2025, 3, 1))] == (Decimal("40.00"), Decimal("115.00"), dt.date(2025, 5, 20), 80, Decimal("30.00"))
    assert rows[("M1", dt.date(2024, 3, 1))] == (None, None, None, None, None)
    assert rows[("D1", dt.date(2025, 5, 22))] == (Decimal("8.00"), Decimal("23.00"), None, None, Decimal("3.00"))
    assert {r.item_code for r in jobs.cost_rise_price_lag(spark, chain, [" m1"]).collect()} == {"M1"}


def test_pairs_are_counted_once_per_basket(spark, chain):
    rows = {(r.item_a, r.item_b): tuple(r)[2:] for r in jobs.items_bought_together(spark, chain).collect()}
    assert rows == {("D1", "M1"): (1, 1, 3, pytest.approx(4 / 3)), ("M1", "X1"): (1, 3, 2, pytest.approx(4 / 6))}
