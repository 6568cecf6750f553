"""CSV deliveries, and figures for the whole chain."""

import csv
import os

import pytest

from storemart.plans import jobs
from tests import fixture


def write_csv(path, columns, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([columns, *rows])


def test_csv_deliveries_give_the_same_figures(spark, tmp_path):
    tables = {
        "branches": fixture.BRANCHES, "item_master": fixture.ITEMS, "item_cost_history": fixture.COSTS,
        "gl_accounts": fixture.ACCOUNTS, "gl_ledger": fixture.LEDGER, "budget_wide": fixture.BUDGET,
    }
    for name, (columns, rows) in tables.items():
        write_csv(os.path.join(tmp_path, f"{name}.csv"), columns, rows)
    for source in ("a", "b"):
        rows = [row[:-1] for row in fixture.POS if row[-1] == source]
        write_csv(os.path.join(tmp_path, f"pos_lines_{source}.csv"), fixture.POS_COLUMNS[:-1], rows)
    pnl = {r.fiscal_year_no: (r.sales, r.ebitda) for r in jobs.pnl_by_fiscal_year(spark, str(tmp_path)).collect()}
    assert pnl == {2025: pytest.approx((200, 90)), 2026: pytest.approx((210, 52))}
    whole = jobs.measures_at_any_grain(spark, str(tmp_path), ["Sales", "EBITDA", "Sales Mix %"], []).collect()
    assert [tuple(row) for row in whole] == [pytest.approx((410, 142, 1))]
