"""A small chain whose every expected figure is computed by hand.

Two stores, two files (a sorts before b). Rows are invented for the tests.
T1 is copied into file b in the other timestamp format with a dirty store code,
T5 is a test ring on an item missing from the catalogue, T4 is a void, T3 a
refund, T6 a sale on ST02's opening day. M1 is listed twice (the till price is
115.00); its cost rises on 2025-03-01, the first day of FY26.
"""

from __future__ import annotations

import os

POS_COLUMNS = ["txn_id", "line_no", "txn_datetime", "branch_code", "cashier", "item_code", "qty",
               "unit_price_incl", "discount_incl", "payment_type", "txn_type", "source_file"]

POS = [
    ("T1", "1", "28/02/2025 12:00", "ST01", "C1", "M1", "2", "115.00", "0.00", "Card", "SALE", "a"),
    ("T1", "1", "2025-02-28 12:00:41", "st01", "C1", "M1", "2", "115.00", "0.00", "Card", "SALE", "b"),
    ("T2", "1", "2025-03-01 10:00:00", "ST-01", "C1", "M1", "1", "115.00", "11.50", "Card", "SALE", "b"),
    ("T2", "2", "2025-03-01 10:00:00", "ST01 ", "C1", "D1", "2", "23.00", "0.00", "Card", "SALE", "b"),
    ("T3", "1", "2025-03-02 11:00:00", "ST01", "C1", "D1", "-1", "23.00", "0.00", "Card", "REFUND", "b"),
    ("T4", "1", "2025-03-02 12:00:00", "ST01", "C1", "M1", "1", "115.00", "0.00", "Card", "VOID", "b"),
    ("T5", "1", "2025-03-03 06:00:00", "ST01", "TEST", "ZZ", "1", "1.00", "0.00", "Card", "SALE", "b"),
    ("T6", "1", "2025-03-03 13:00:00", "ST02", "C2", "M1", "1", "115.00", "0.00", "Card", "SALE", "b"),
]
BRANCHES = (["branch_code", "branch_name", "region", "ownership", "open_date", "close_date", "tills"], [
    ("ST01", "First Street ", "North", "Company", "2020-01-01", None, "3"),
    ("ST02", "Second Street", "South", "Franchise", "2025-03-03", None, "2"),
])
ITEMS = (["item_code", "description", "category", "list_price_incl", "active"], [
    ("M1", "Meal", "MEALS", "110.00", "Y"),
    ("M1", "Meal", "MEALS", "115.00", "Y"),
    ("D1", "Drink ", "drinks ", "23.00", "Y"),
    ("X1", "Old item", "Extras", "9.00", "N"),
])
COSTS = (["item_code", "effective_from", "unit_cost_excl"], [
    ("M1", "2024-03-01", "40.00"), ("M1", "2025-03-01", "50.00"), ("D1", "2024-03-01", "8.00"),
])
ACCOUNTS = (["account_code", "account_name", "pl_group"], [
    ("6000", "Salaries, wages", "Operating expenses"), ("7000", "Depreciation", "Depreciation and amortisation"),
])
LEDGER = (["period", "branch_code", "account_code", "amount_excl"], [
    ("2025/02", "ST01", "6000", "30.00"), ("2025/03", "ST01", "6000", "40.00"), ("2025/03", "ST01", "6000", "-10.00"),
    ("2025/03", "ST01", "7000", "5.00"), ("2025/03", "st02", "6000", "20.00"),
])
BUDGET = (["branch", "measure", "feb_25", "mar_25"], [
    ("ST01", "Sales excl VAT", "250.0", "100.0"), ("ST01", "Gross profit", "150.0", "60.0"),
    ("ST02", "Sales excl VAT", None, "100.0"), ("ST02", "Gross profit", None, "60.0"),
])


def write_fixture(spark, folder: str, pos=None) -> str:
    tables = {
        "pos_lines": (POS_COLUMNS, pos if pos is not None else POS),
        "branches": BRANCHES, "item_master": ITEMS, "item_cost_history": COSTS,
        "gl_accounts": ACCOUNTS, "gl_ledger": LEDGER, "budget_wide": BUDGET,
    }
    for name, (cols, rows) in tables.items():
        schema = ", ".join(f"`{c}` string" for c in cols)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
