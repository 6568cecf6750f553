"""The star schema: four facts and four dimensions on natural keys.

Facts never join each other row by row; they meet through shared dimensions
or after each is aggregated to a common grain.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.functions import (
    fiscal_half,
    fiscal_month_no,
    fiscal_year_label,
    fiscal_year_no,
    fiscal_year_start,
    iso_weekday,
)
from storemart.operators import stage as st
from storemart.sources.raw import Raw

MONEY = "decimal(18,2)"
STAR_TABLES = ("fact_sales", "fact_voids", "fact_opex", "fact_budget", "dim_date", "dim_branch", "dim_item", "dim_account")
FACT_SALES_COLUMNS = (
    "txn_id", "line_no", "txn_date", "txn_ts", "branch_code", "item_code", "cashier", "payment_type", "txn_type",
    "qty", "gross_incl", "discount_incl", "net_incl", "gross_sales_excl", "discount_excl", "net_sales_excl",
    "unit_cost_excl", "cost_of_sales_excl", "gross_profit",
)


def calendar_columns(d: Column, s: Settings = DEFAULT) -> list[Column]:
    """The fifteen calendar attributes of a date column."""
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
        F.trunc(d, "month").alias("month_start"),
        fiscal_year_no(d, s).alias("fiscal_year_no"),
        fiscal_year_label(fiscal_year_no(d, s)).alias("fiscal_year"),
        fiscal_month_no(d, s).alias("fiscal_month_no"),
        ((fiscal_month_no(d, s) + 2) / 3).cast("int").alias("fiscal_quarter"),
        fiscal_half(d, s).alias("fiscal_half"),
        F.trunc(d, "week").alias("week_start"),
        iso_weekday(d).alias("day_of_week_no"),
        F.date_format(d, "EEE").alias("day_name"),
        (iso_weekday(d) >= 6).alias("is_weekend"),
    ]


def fiscal_calendar(bounds: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per day over whole fiscal years.

    `bounds` is a one-row DataFrame with `first_date` and `last_date`; the
    calendar runs from the first day of the fiscal year holding `first_date`
    to the last day of the fiscal year holding `last_date`. Built lazily with
    `sequence`, so no date range passes through the driver.
    """
    start = fiscal_year_start(fiscal_year_no("first_date", s), s)
    end = F.date_sub(fiscal_year_start(fiscal_year_no("last_date", s) + 1, s), 1)
    days = bounds.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d"), s))


def calendar_between(spark: SparkSession, first: date, last: date, s: Settings = DEFAULT) -> DataFrame:
    """Calendar over the fiscal years holding two given dates."""
    bounds = spark.range(1).select(F.lit(first).alias("first_date"), F.lit(last).alias("last_date"))
    return fiscal_calendar(bounds, s)


def dim_branch(stg_branches: DataFrame) -> DataFrame:
    return stg_branches.select(
        "branch_code", "branch_name", "region", "ownership", "open_date", "close_date", "tills",
        F.col("close_date").isNull().alias("is_open"),
    )


def dim_item(stg_items: DataFrame) -> DataFrame:
    return stg_items.select("item_code", "description", "category", "list_price_incl", "is_active")


def dim_account(stg_accounts: DataFrame) -> DataFrame:
    return stg_accounts.select("account_code", "account_name", "pl_group", "is_in_ebitda")


def join_effective(facts: DataFrame, history: DataFrame, key: str, at: str, start: str = "effective_from", end: str = "effective_to") -> DataFrame:
    """Point-in-time lookup: the history row of the same key whose [start, end) holds `at`.

    A left join, so a fact with no match stays with NULL attributes. The
    optimizer plans it as a hash join on the key with the range as a residual
    condition; the history side is broadcast only when its measured size is
    under the broadcast threshold.
    """
    h = history.withColumnRenamed(key, "_h_key")
    cond = (F.col(key) == F.col("_h_key")) & (F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))
    return facts.join(h, cond, "left").drop("_h_key", start, end)


def fact_sales(sales: DataFrame, costs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Trade lines with the unit cost in force on the sale date.

    A refund reverses cost at its own date's cost, because its qty is negative.
    `also` names further columns of the lines to keep.
    """
    joined = join_effective(sales, costs, "item_code", "txn_date")
    return (
        joined.withColumn("cost_of_sales_excl", (F.col("qty") * F.col("unit_cost_excl")).cast(MONEY))
        .withColumn("gross_profit", F.col("net_sales_excl") - F.col("cost_of_sales_excl").cast("double"))
        .select(*FACT_SALES_COLUMNS, *also)
    )


def fact_voids(voids: DataFrame) -> DataFrame:
    """Cancelled lines with their value; no cost and no type."""
    return voids.select(
        "txn_id", "line_no", "txn_date", "txn_ts", "branch_code", "item_code", "cashier", "payment_type", "qty",
        F.col("net_incl").alias("void_value_incl"),
        F.col("net_sales_excl").alias("void_value_excl"),
    )


def fact_opex(stg_ledger: DataFrame) -> DataFrame:
    """Ledger summed to store, month and account, so credit notes net off."""
    return stg_ledger.groupBy("branch_code", "month_start", "account_code").agg(
        F.sum("amount_excl").cast(MONEY).alias("amount_excl")
    )


def fact_budget(stg_budget: DataFrame) -> DataFrame:
    return stg_budget.select("branch_code", "month_start", "measure", "budget_amount")


def open_branch_months(branches: DataFrame, first_month: Column | date, last_month: Column | date) -> DataFrame:
    """Every (store, month) in which the store was open for at least one day.

    Each store generates its own months with `sequence`, clipped to the range,
    so the cost is linear in the number of stores and there is no theta join.
    """
    first = F.trunc(F.lit(first_month) if isinstance(first_month, date) else first_month, "month")
    last = F.trunc(F.lit(last_month) if isinstance(last_month, date) else last_month, "month")
    lo = F.greatest(F.trunc("open_date", "month"), first)
    hi = F.least(F.coalesce(F.trunc("close_date", "month"), last), last)
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return branches.select("branch_code", F.explode(months).alias("month_start"))


@dataclass(frozen=True)
class Staged:
    """The staged layer: typed, cleaned tables ready for modelling."""

    pos_lines: DataFrame
    branches: DataFrame
    items: DataFrame
    item_costs: DataFrame
    accounts: DataFrame
    ledger: DataFrame
    budget: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def stage_all(raw: Raw, s: Settings = DEFAULT, lines: DataFrame | None = None) -> Staged:
    """Lazy staged layer; `lines` are the staged till lines if they are written already."""
    pos = st.stage_pos_lines(raw.pos_lines, s) if lines is None else lines
    return Staged(
        pos_lines=pos,
        branches=st.stage_branches(raw.branches),
        items=st.stage_items(raw.item_master, st.latest_till_price(pos, s)),
        item_costs=st.stage_costs(raw.item_cost_history, s),
        accounts=st.stage_accounts(raw.gl_accounts, s),
        ledger=st.stage_ledger(raw.gl_ledger),
        budget=st.unpivot_budget(raw.budget_wide),
    )


@dataclass(frozen=True)
class Star:
    fact_sales: DataFrame
    fact_voids: DataFrame
    fact_opex: DataFrame
    fact_budget: DataFrame
    dim_date: DataFrame
    dim_branch: DataFrame
    dim_item: DataFrame
    dim_account: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def sale_date_bounds(pos: DataFrame) -> DataFrame:
    return pos.agg(F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"))


def build_star(staged: Staged, s: Settings = DEFAULT) -> Star:
    """Lazy star schema over a staged layer."""
    return Star(
        fact_sales=fact_sales(st.sales_lines(staged.pos_lines, s), staged.item_costs),
        fact_voids=fact_voids(st.void_lines(staged.pos_lines, s)),
        fact_opex=fact_opex(staged.ledger),
        fact_budget=fact_budget(staged.budget),
        dim_date=fiscal_calendar(sale_date_bounds(staged.pos_lines), s),
        dim_branch=dim_branch(staged.branches),
        dim_item=dim_item(staged.items),
        dim_account=dim_account(staged.accounts),
    )
