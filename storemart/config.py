"""Business constants of the pipeline, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Rules every stage shares. Pass a modified copy to change one."""

    # Prices and discounts at the tills include VAT at this rate.
    vat_rate: Decimal = Decimal("0.15")
    # The fiscal year starts on the first of this month and is named for the year it ends in.
    first_fiscal_month: int = 3
    # Cashier code the till vendor uses for its test rings.
    test_cashier: str = "TEST"
    # Transaction types that are trade, and the type that cancels a line.
    sale_types: tuple[str, ...] = ("SALE", "REFUND")
    sale_type: str = "SALE"
    void_type: str = "VOID"
    # Ledger accounts in this P&L group count in EBITDA.
    ebitda_group: str = "Operating expenses"
    labour_account: str = "6000"
    # Menu category whose presence in a basket counts as an attached drink.
    attach_category: str = "Drinks"
    # Budget measures as written in the wide budget.
    budget_sales_measure: str = "Sales excl VAT"
    budget_gp_measure: str = "Gross profit"
    # Amount identities may be off by at most this much.
    tolerance: float = 0.005
    # Open end of a validity interval.
    open_end: date = date(9999, 12, 31)

    @property
    def vat_divisor(self) -> float:
        return float(1 + self.vat_rate)


DEFAULT = Settings()
