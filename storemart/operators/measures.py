"""The reporting measures, evaluated at any valid grain and filter.

Each fact is filtered and aggregated to the requested grain on its own; the
aggregates are stacked with `unionByName` and summed once more, which acts as
a NULL-safe full outer join, and only then are the ratios taken. Every ratio
is a ratio of sums through `try_divide`, so a zero or missing denominator
gives NULL. VAT is removed once, from exact decimal sums.

A set of grains can be asked for at once: each fact is then cleaned and summed
a single time, and every total is worked out afresh from its own rows.

Like-for-like stores are worked out for each period of the grain: a store
counts when it was open a year before the period's first day and did not close
before its last (capped at the last sale date).

Ledger and budget rows sit on the first of the month and carry no item, so
asking for them by day, week, item, cashier or payment type is an error.
"""

from __future__ import annotations

from datetime import date
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.config import DEFAULT, Settings
from storemart.functions import (
    excl_vat,
    fiscal_half,
    fiscal_month_no,
    fiscal_year_label,
    fiscal_year_no,
    ratio,
    shift_year,
)
from storemart.operators.frames import spread, union_all
from storemart.operators.model import Star

DATE_ATTRS: dict[str, Callable[[Column, Settings], Column]] = {
    "date": lambda d, s: d,
    "week_start": lambda d, s: F.trunc(d, "week"),
    "month_start": lambda d, s: F.trunc(d, "month"),
    "month_label": lambda d, s: F.date_format(d, "MMM yyyy"),
    "year": lambda d, s: F.year(d),
    "month_no": lambda d, s: F.month(d),
    "fiscal_year_no": lambda d, s: fiscal_year_no(d, s),
    "fiscal_year": lambda d, s: fiscal_year_label(fiscal_year_no(d, s)),
    "fiscal_month_no": lambda d, s: fiscal_month_no(d, s),
    "fiscal_quarter": lambda d, s: ((fiscal_month_no(d, s) + 2) / 3).cast("int"),
    "fiscal_half": lambda d, s: fiscal_half(d, s),
}
# Date attributes finer than a month cannot be asked of monthly facts.
SUB_MONTH = {"date", "week_start"}
BRANCH_ATTRS = {"branch_code", "branch_name", "region", "ownership"}
ITEM_ATTRS = {"item_code", "category", "description"}
LINE_ATTRS = {"cashier", "payment_type", "txn_type"}
ACCOUNT_ATTRS = {"account_code", "pl_group"}

# Component sums each fact contributes, by fact.
SALES_COMPONENTS = ("net_incl", "gross_incl", "discount_incl", "cost", "units", "txns", "attach_txns")
VOID_COMPONENTS = ("void_incl",)
OPEX_COMPONENTS = ("opex", "labour")
BUDGET_COMPONENTS = ("budget_sales", "budget_gp")
LY_COMPONENTS = ("ly_net_incl", "ly_cost")
LFL_COMPONENTS = ("lfl_stores", "lfl_net_incl", "lfl_ly_net_incl")
# Tells the grains of one evaluation apart; as Spark's grouping_id over the grain columns.
LEVEL = "_level"


def _sales(c: dict, s: Settings) -> Column:
    return excl_vat(c["net_incl"], s)


def _gp(c: dict, s: Settings) -> Column:
    return _sales(c, s) - c["cost"].cast("double")


def _ebitda(c: dict, s: Settings) -> Column:
    gp, opex = _gp(c, s), c["opex"].cast("double")
    return F.when(gp.isNull() & opex.isNull(), None).otherwise(F.coalesce(gp, F.lit(0.0)) - F.coalesce(opex, F.lit(0.0)))


def _sales_ly(c: dict, s: Settings) -> Column:
    return excl_vat(c["ly_net_incl"], s)


def _gp_ly(c: dict, s: Settings) -> Column:
    return _sales_ly(c, s) - c["ly_cost"].cast("double")


def _lfl_growth(c: dict, s: Settings) -> Column:
    now, before = excl_vat(c["lfl_net_incl"], s), excl_vat(c["lfl_ly_net_incl"], s)
    return ratio(now - before, before)


# name -> (components needed, expression over components)
MEASURES: dict[str, tuple[tuple[str, ...], Callable[[dict, Settings], Column]]] = {
    "Sales": (("net_incl",), _sales),
    "Cost of Sales": (("cost",), lambda c, s: c["cost"].cast("double")),
    "Gross Profit": (("net_incl", "cost"), _gp),
    "GP %": (("net_incl", "cost"), lambda c, s: ratio(_gp(c, s), _sales(c, s))),
    "Opex": (("opex",), lambda c, s: c["opex"].cast("double")),
    "EBITDA": (("net_incl", "cost", "opex"), _ebitda),
    "Budget Sales": (("budget_sales",), lambda c, s: c["budget_sales"].cast("double")),
    "Budget GP": (("budget_gp",), lambda c, s: c["budget_gp"].cast("double")),
    "Sales vs Budget %": (("net_incl", "budget_sales"), lambda c, s: ratio(_sales(c, s) - c["budget_sales"].cast("double"), c["budget_sales"])),
    "GP vs Budget %": (("net_incl", "cost", "budget_gp"), lambda c, s: ratio(_gp(c, s) - c["budget_gp"].cast("double"), c["budget_gp"])),
    "Sales LY": (("ly_net_incl",), _sales_ly),
    "GP LY": (("ly_net_incl", "ly_cost"), _gp_ly),
    "Sales Growth %": (("net_incl", "ly_net_incl"), lambda c, s: ratio(_sales(c, s) - _sales_ly(c, s), _sales_ly(c, s))),
    "GP % LY": (("ly_net_incl", "ly_cost"), lambda c, s: ratio(_gp_ly(c, s), _sales_ly(c, s))),
    "Transactions": (("txns",), lambda c, s: c["txns"]),
    "Average Ticket": (("net_incl", "txns"), lambda c, s: ratio(_sales(c, s), c["txns"])),
    "Discount %": (("discount_incl", "gross_incl"), lambda c, s: ratio(c["discount_incl"], c["gross_incl"])),
    "Void Value": (("void_incl",), lambda c, s: excl_vat(c["void_incl"], s)),
    "Void %": (("void_incl", "net_incl"), lambda c, s: ratio(excl_vat(c["void_incl"], s), _sales(c, s))),
    "Labour": (("labour",), lambda c, s: c["labour"].cast("double")),
    "Labour %": (("labour", "net_incl"), lambda c, s: ratio(c["labour"], _sales(c, s))),
    "Drink Attach %": (("attach_txns", "txns"), lambda c, s: ratio(c["attach_txns"], c["txns"])),
    "EBITDA %": (("net_incl", "cost", "opex"), lambda c, s: ratio(_ebitda(c, s), _sales(c, s))),
    "Opex %": (("opex", "net_incl"), lambda c, s: ratio(c["opex"], _sales(c, s))),
    "Units": (("units",), lambda c, s: c["units"]),
    "Gross Sales": (("gross_incl",), lambda c, s: excl_vat(c["gross_incl"], s)),
    "Avg Selling Price": (("gross_incl", "units"), lambda c, s: ratio(excl_vat(c["gross_incl"], s), c["units"])),
    "Avg Unit Cost": (("cost", "units"), lambda c, s: ratio(c["cost"], c["units"])),
    "Sales Mix %": (("net_incl", "mix_total"), lambda c, s: ratio(c["net_incl"], c["mix_total"])),
    "LFL Stores": (("lfl_stores",), lambda c, s: F.coalesce(c["lfl_stores"], F.lit(0)).cast("bigint")),
    "LFL Sales": (("lfl_net_incl",), lambda c, s: excl_vat(c["lfl_net_incl"], s)),
    "LFL Sales LY": (("lfl_ly_net_incl",), lambda c, s: excl_vat(c["lfl_ly_net_incl"], s)),
    "LFL Growth %": (("lfl_net_incl", "lfl_ly_net_incl"), _lfl_growth),
}
MEASURE_NAMES = tuple(MEASURES)


def _where_values(v) -> list:
    return list(v) if isinstance(v, (list, tuple, set, frozenset)) else [v]


def rolled_up(sums: DataFrame, by: list[str], grains: list[list[str]] | None) -> DataFrame:
    """Sums at the grain `by`, or with `grains` at each of those, marked by `LEVEL`."""
    if grains is None:
        return sums
    return sums.groupingSets(grains, *by).agg(F.grouping_id().alias(LEVEL), *[F.sum(c).alias(c) for c in sums.columns if c not in by])


def level_of(grain: list[str], by: list[str]) -> int:
    return sum(1 << place for place, column in enumerate(reversed(by)) if column not in grain)


class Measures:
    """Evaluates named measures over a star schema."""

    def __init__(self, star: Star, s: Settings = DEFAULT, last_sale_date: date | None = None):
        self.star = star
        self.s = s
        self._last = last_sale_date
        self._lines: int | None = None

    def last_sale_date(self) -> date | None:
        """Latest sale date over all data, before any filter; caps last-year dates."""
        if self._last is None:
            self._last = self.star.fact_sales.agg(F.max("txn_date")).first()[0]
        return self._last

    def sales_lines(self) -> int:
        """Number of sales lines before any filter."""
        if self._lines is None:
            self._lines = self.star.fact_sales.count()
        return self._lines

    # ------------------------------------------------------------ per-fact inputs

    def _with_attrs(self, df: DataFrame, date_col: str, needed: set[str], kind: str) -> DataFrame:
        s = self.s
        cols = [F.col(c) for c in df.columns if not (c in needed and c in DATE_ATTRS)]
        for a in needed:
            if a in DATE_ATTRS:
                if kind in ("opex", "budget") and a in SUB_MONTH:
                    raise ValueError(f"{a} is finer than a month; ledger and budget facts are monthly")
                cols.append(DATE_ATTRS[a](F.col(date_col), s).alias(a))
            elif a in BRANCH_ATTRS or a in ITEM_ATTRS or a in LINE_ATTRS or a in ACCOUNT_ATTRS:
                allowed = {
                    "sales": BRANCH_ATTRS | ITEM_ATTRS | LINE_ATTRS,
                    "voids": BRANCH_ATTRS | ITEM_ATTRS | (LINE_ATTRS - {"txn_type"}),
                    "opex": BRANCH_ATTRS | ACCOUNT_ATTRS,
                    "budget": BRANCH_ATTRS,
                }[kind]
                if a not in allowed:
                    raise ValueError(f"{a} is not a valid grain or filter for the {kind} fact")
            else:
                raise ValueError(f"unknown grain or filter attribute: {a}")
        out = df.select(*cols)
        if needed & (BRANCH_ATTRS - {"branch_code"}):
            b = self.star.dim_branch.select("branch_code", "branch_name", "region", "ownership")
            out = out.join(b, "branch_code", "left")
        if needed & (ITEM_ATTRS - {"item_code"}):
            i = self.star.dim_item.select("item_code", "category", "description")
            out = out.join(i, "item_code", "left")
        if needed & {"pl_group"}:
            out = out.join(self.star.dim_account.select("account_code", "pl_group"), "account_code", "left")
        return out

    def _filtered(self, df: DataFrame, where: dict) -> DataFrame:
        for k, v in where.items():
            df = df.filter(F.col(k).isin(*_where_values(v)))
        return df

    def _sales_agg(self, by: list[str], where: dict, comps: set[str], grains: list[list[str]] | None = None) -> DataFrame:
        s = self.s
        needed = set(by) | set(where)
        if "attach_txns" in comps:
            needed |= {"category"}
        df = self._filtered(self._with_attrs(self.star.fact_sales, "txn_date", needed, "sales"), where)
        sums = {"net_incl": "net_incl", "gross_incl": "gross_incl", "discount_incl": "discount_incl", "cost": "cost_of_sales_excl", "units": "qty"}
        sums = [F.sum(column).alias(c) for c, column in sums.items() if c in comps]
        counted = [c for c in ("txns", "attach_txns") if c in comps]
        summed = rolled_up(df.groupBy(*by).agg(*sums), by, grains) if sums else None
        if not counted:
            return summed
        # A transaction's lines meet in one partition once, and every grain counts transactions there.
        is_sale = F.col("txn_type") == s.sale_type
        kinds = {"txns": is_sale, "attach_txns": is_sale & (F.col("category") == s.attach_category)}
        lines = df.select(*by, F.col("txn_id").alias("_txn"), *[kinds[c].alias(c) for c in counted])
        each = spread(lines, "_txn", rows=self.sales_lines()).groupBy(*by, "_txn").agg(*[F.max(c).alias(c) for c in counted])
        if grains is None:
            parts = [each.groupBy(*by).agg(*[F.count_if(c).alias(c) for c in counted])]
        else:
            parts = [self._transactions_at(each, grain, level_of(grain, by), counted) for grain in grains]
        return union_all(parts if summed is None else [summed, *parts], allow_missing=True)

    @staticmethod
    def _transactions_at(each: DataFrame, grain: list[str], level: int, counted: list[str]) -> DataFrame:
        """Transactions at one grain, from rows that are grouped more finely."""
        once = each.groupBy(*grain, "_txn").agg(*[F.max(c).alias(c) for c in counted]).withColumn(LEVEL, F.lit(level).cast("bigint"))
        return once.groupBy(LEVEL, *grain).agg(*[F.count_if(F.col(c) & F.col("_txn").isNotNull()).alias(c) for c in counted])

    def _ly_agg(self, by: list[str], where: dict, grains: list[list[str]] | None = None) -> DataFrame:
        last = self.last_sale_date()
        fs = self.star.fact_sales.withColumn("txn_date", shift_year("txn_date"))
        if last is not None:
            fs = fs.filter(F.col("txn_date") <= F.lit(last))
        df = self._filtered(self._with_attrs(fs, "txn_date", set(by) | set(where), "sales"), where)
        return rolled_up(df.groupBy(*by).agg(F.sum("net_incl").alias("ly_net_incl"), F.sum("cost_of_sales_excl").alias("ly_cost")), by, grains)

    def like_for_like_stores(self, by: list[str], where: dict) -> DataFrame:
        """The like-for-like stores (`_store`) of each period, with the grain's date and store attributes.

        A period runs from its first to its last day in the calendar. Each
        store lists the days it could start one on, so that stores and
        periods meet by an equality.
        """
        dates = [c for c in by if c in DATE_ATTRS]
        wanted = {k: v for k, v in where.items() if k in DATE_ATTRS}
        days = self.star.dim_date.select(F.col("date").alias("_day"), *[DATE_ATTRS[c](F.col("date"), self.s).alias(c) for c in {*dates, *wanted}])
        periods = self._filtered(days, wanted).groupBy(*dates).agg(F.min("_day").alias("_first"), F.max("_day").alias("_last")).filter("_first is not null")
        last = self.last_sale_date()
        end = F.least("_last", F.lit(last)) if last is not None else F.col("_last")
        bounds = self.star.dim_date.agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
        first, final = bounds.select("_from").scalar(), bounds.select("_to").scalar()
        stores = self._filtered(self.star.dim_branch, {k: v for k, v in where.items() if k in BRANCH_ATTRS})
        stores = stores.withColumn("_from", F.greatest("open_date", first)).withColumn("_to", final).filter("_from <= _to")
        stores = stores.withColumn("_first", F.explode(F.sequence("_from", "_to")))
        open_before = F.col("open_date") <= F.add_months("_first", -12)
        return stores.join(periods, "_first").filter(open_before & (F.col("close_date").isNull() | (F.col("close_date") >= end))).select(
            *dates, F.col("branch_code").alias("_store"), *[c for c in by if c in BRANCH_ATTRS])

    def _lfl_agg(self, by: list[str], where: dict, comps: set[str], grains: list[list[str]] | None = None) -> DataFrame:
        levels = [(level_of(grain, by), grain) for grain in (grains or [by])]
        stores = union_all([self.like_for_like_stores(grain, where).withColumn(LEVEL, F.lit(level).cast("bigint")) for level, grain in levels], allow_missing=True)
        parts = []
        if "lfl_stores" in comps:
            if not set(by) <= {*DATE_ATTRS, *BRANCH_ATTRS}:
                raise ValueError("like-for-like stores can be counted by period and store attributes only")
            parts.append(stores.groupBy(LEVEL, *by).agg(F.count(F.lit(1)).alias("lfl_stores")))
        if comps & {"lfl_net_incl", "lfl_ly_net_incl"}:
            fine = list(dict.fromkeys([*by, "branch_code"]))
            now = self._sales_agg(fine, where, {"net_incl"}).withColumnRenamed("net_incl", "lfl_net_incl")
            before = self._ly_agg(fine, where).select(*fine, F.col("ly_net_incl").alias("lfl_ly_net_incl"))
            both = union_all([now, before], allow_missing=True).withColumn("_store", F.col("branch_code"))
            both = both.select(*by, "_store", "lfl_net_incl", "lfl_ly_net_incl")
            # The store is part of every grain here and comes last, so it adds a zero bit to the level.
            sums = rolled_up(both, [*by, "_store"], [[*grain, "_store"] for _, grain in levels]).withColumn(LEVEL, F.shiftright(LEVEL, 1))
            keys = [LEVEL, "_store", *[c for c in by if c in DATE_ATTRS]]
            stores = stores.select(*[F.col(c).alias(f"_of_{c}") for c in keys])
            met = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
            kept = sums.join(stores, met, "left_semi")
            parts.append(kept.groupBy(LEVEL, *by).agg(*[F.sum(c).alias(c) for c in ("lfl_net_incl", "lfl_ly_net_incl")]))
        found = union_all(parts, allow_missing=True)
        return found if grains is not None else found.drop(LEVEL)

    def _void_agg(self, by: list[str], where: dict, grains: list[list[str]] | None = None) -> DataFrame:
        df = self._filtered(self._with_attrs(self.star.fact_voids, "txn_date", set(by) | set(where), "voids"), where)
        return rolled_up(df.groupBy(*by).agg(F.sum("void_value_incl").alias("void_incl")), by, grains)

    def _opex_agg(self, by: list[str], where: dict, grains: list[list[str]] | None = None) -> DataFrame:
        s = self.s
        acc = self.star.dim_account.select("account_code", "is_in_ebitda")
        fo = self.star.fact_opex.join(acc, "account_code", "left")
        df = self._filtered(self._with_attrs(fo, "month_start", set(by) | set(where), "opex"), where)
        sums = df.groupBy(*by).agg(
            F.sum(F.when(F.col("is_in_ebitda"), F.col("amount_excl"))).alias("opex"),
            F.sum(F.when(F.col("account_code") == s.labour_account, F.col("amount_excl"))).alias("labour"),
        )
        return rolled_up(sums, by, grains)

    def _budget_agg(self, by: list[str], where: dict, grains: list[list[str]] | None = None) -> DataFrame:
        s = self.s
        df = self._filtered(self._with_attrs(self.star.fact_budget, "month_start", set(by) | set(where), "budget"), where)
        sums = df.groupBy(*by).agg(
            F.sum(F.when(F.col("measure") == s.budget_sales_measure, F.col("budget_amount"))).alias("budget_sales"),
            F.sum(F.when(F.col("measure") == s.budget_gp_measure, F.col("budget_amount"))).alias("budget_gp"),
        )
        return rolled_up(sums, by, grains)

    # ------------------------------------------------------------ evaluation

    def components(self, comps: set[str], by: list[str], where: dict | None = None, grains: list[list[str]] | None = None) -> DataFrame:
        """Component sums at the grain, one row per grain value present in any contributing fact."""
        where = dict(where or {})
        parts = []
        if comps & set(SALES_COMPONENTS):
            parts.append(self._sales_agg(by, where, comps & set(SALES_COMPONENTS), grains))
        if comps & set(LY_COMPONENTS):
            parts.append(self._ly_agg(by, where, grains))
        if comps & set(VOID_COMPONENTS):
            parts.append(self._void_agg(by, where, grains))
        if comps & set(OPEX_COMPONENTS):
            parts.append(self._opex_agg(by, where, grains))
        if comps & set(BUDGET_COMPONENTS):
            parts.append(self._budget_agg(by, where, grains))
        if comps & set(LFL_COMPONENTS):
            parts.append(self._lfl_agg(by, where, comps, grains))
        if "mix_total" in comps:
            parts.append(self._mix_total(by, where))
        stacked = union_all(parts, allow_missing=True)
        keys = by if grains is None else [LEVEL, *by]
        present = [c for c in stacked.columns if c not in keys]
        # Each component comes from exactly one fact, so the sum only merges the stacked rows.
        return stacked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in present])

    def evaluate(self, names: list[str], by: list[str], where: dict | None = None, grains: list[list[str]] | None = None) -> DataFrame:
        """One row per grain value with one column per measure name.

        With `grains`, lists of columns of `by`, there is a row per value of
        each of these grains instead; columns that a grain lacks are NULL, and
        `LEVEL` tells such a row from one whose value is NULL.
        """
        unknown = [n for n in names if n not in MEASURES]
        if unknown:
            raise ValueError(f"unknown measures: {unknown}")
        comps: set[str] = set()
        for n in names:
            comps |= set(MEASURES[n][0])
        if grains is not None and "mix_total" in comps:
            raise ValueError("a share of sales needs a single grain")
        base = self.components(comps, by, where, grains)
        c = {k: F.col(k) for k in base.columns}
        return base.select(*by, *([] if grains is None else [LEVEL]), *[MEASURES[n][1](c, self.s).alias(n) for n in names])

    def _mix_total(self, by: list[str], where: dict) -> DataFrame:
        """Beside each grain value, sales over all items of its other keys; filters on items don't count."""
        items = {k: v for k, v in where.items() if k in ITEM_ATTRS}
        fine = [*by, *(k for k in items if k not in by)]
        sums = self._sales_agg(fine, {k: v for k, v in where.items() if k not in items}, {"net_incl"})
        others = Window.partitionBy(*[c for c in by if c not in ITEM_ATTRS])
        totals = sums.withColumn("mix_total", F.sum("net_incl").over(others))
        return self._filtered(totals, items).groupBy(*by).agg(F.max("mix_total").alias("mix_total"))

    def like_for_like(self, where: dict | None = None) -> DataFrame:
        """LFL store count, sales, last-year sales and growth per fiscal year."""
        return like_for_like_by_year(self.star, self.last_sale_date(), self.s, where)


def like_for_like_by_year(star: Star, last: date | None, s: Settings = DEFAULT, where: dict | None = None) -> DataFrame:
    """Per fiscal year with sales: like-for-like stores and their sales against last year.

    A store is like-for-like in a year when it was open a full year before the
    year starts and has not closed before the year's end (capped at the last
    sale date). Sales and last-year sales are first summed per (year, store);
    each store then generates its own qualifying years with `sequence`, so no
    store-by-year product is ever joined.
    """
    fs = star.fact_sales
    if where:
        for k, v in where.items():
            fs = fs.filter(F.col(k).isin(*_where_values(v)))
    cur = fs.groupBy(fiscal_year_no("txn_date", s).alias("fiscal_year_no"), "branch_code").agg(F.sum("net_incl").alias("net_incl"))
    shifted = fs.withColumn("txn_date", shift_year("txn_date"))
    if last is not None:
        shifted = shifted.filter(F.col("txn_date") <= F.lit(last))
    ly = shifted.groupBy(fiscal_year_no("txn_date", s).alias("fiscal_year_no"), "branch_code").agg(
        F.sum("net_incl").alias("ly_net_incl")
    )
    per_store = union_all([cur, ly], allow_missing=True).groupBy("fiscal_year_no", "branch_code").agg(
        F.sum("net_incl").alias("net_incl"), F.sum("ly_net_incl").alias("ly_net_incl")
    )
    years = cur.groupBy("fiscal_year_no").agg(F.lit(1).alias("_has_sales"))
    bounds = cur.agg(F.min("fiscal_year_no").alias("lo"), F.max("fiscal_year_no").alias("hi")).first()
    if bounds["lo"] is None:
        return per_store.sparkSession.createDataFrame(
            [], "fiscal_year_no int, lfl_stores bigint, sales double, sales_ly double, growth_pct double, "
            "lfl_sales double, lfl_sales_ly double, lfl_growth_pct double"
        )
    fy = F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    ps = F.make_date(F.col("fiscal_year_no") - (0 if s.first_fiscal_month == 1 else 1), F.lit(s.first_fiscal_month), F.lit(1))
    year_end = F.date_sub(F.add_months(ps, 12), 1)
    pe = F.least(year_end, F.lit(last)) if last is not None else year_end
    lfl = (
        star.dim_branch.select("branch_code", "open_date", "close_date", fy.alias("fiscal_year_no"))
        .filter((F.col("open_date") <= F.add_months(ps, -12)) & (F.col("close_date").isNull() | (F.col("close_date") >= pe)))
        .select("fiscal_year_no", "branch_code", F.lit(True).alias("is_lfl"))
    )
    store_count = lfl.groupBy("fiscal_year_no").agg(F.count(F.lit(1)).alias("lfl_stores"))
    tagged = per_store.join(lfl, ["fiscal_year_no", "branch_code"], "left")
    flag = F.coalesce(F.col("is_lfl"), F.lit(False))
    per_year = tagged.groupBy("fiscal_year_no").agg(
        F.sum("net_incl").alias("net_incl"),
        F.sum("ly_net_incl").alias("ly_net_incl"),
        F.sum(F.when(flag, F.col("net_incl"))).alias("lfl_net_incl"),
        F.sum(F.when(flag, F.col("ly_net_incl"))).alias("lfl_ly_net_incl"),
    )
    out = years.join(per_year, "fiscal_year_no").join(store_count, "fiscal_year_no", "left")
    sales, sales_ly = excl_vat("net_incl", s), excl_vat("ly_net_incl", s)
    lfl_sales, lfl_ly = excl_vat("lfl_net_incl", s), excl_vat("lfl_ly_net_incl", s)
    return out.select(
        F.col("fiscal_year_no").cast("int"),
        F.coalesce("lfl_stores", F.lit(0)).cast("bigint").alias("lfl_stores"),
        sales.alias("sales"),
        sales_ly.alias("sales_ly"),
        ratio(sales - sales_ly, sales_ly).alias("growth_pct"),
        lfl_sales.alias("lfl_sales"),
        lfl_ly.alias("lfl_sales_ly"),
        ratio(lfl_sales - lfl_ly, lfl_ly).alias("lfl_growth_pct"),
    )


def measures(star: Star, names: list[str], by: list[str], where: dict | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Evaluate measures by name at a grain; see `Measures`."""
    return Measures(star, s).evaluate(names, by, where)
