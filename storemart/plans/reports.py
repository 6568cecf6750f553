"""Report tables: the pages a finance team reads, built from the measures.

Each function takes a `Star` and returns one DataFrame with stable columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.config import DEFAULT, Settings
from storemart.functions import excl_vat, fiscal_year_label, fiscal_year_no, ratio
from storemart.operators.frames import union_all
from storemart.operators.measures import DATE_ATTRS, LEVEL, Measures
from storemart.operators.model import Star


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def pnl_by_fiscal_year(m: Measures) -> DataFrame:
    df = m.evaluate(
        ["Sales", "Cost of Sales", "Gross Profit", "GP %", "Opex", "Opex %", "EBITDA", "EBITDA %"], ["fiscal_year_no"]
    )
    return df.select(
        F.col("fiscal_year_no").cast("int"),
        fiscal_year_label("fiscal_year_no").alias("fiscal_year"),
        *[F.col(f"`{a}`").alias(b) for a, b in [
            ("Sales", "sales"), ("Cost of Sales", "cost_of_sales"), ("Gross Profit", "gross_profit"), ("GP %", "gp_pct"),
            ("Opex", "opex"), ("Opex %", "opex_pct"), ("EBITDA", "ebitda"), ("EBITDA %", "ebitda_pct"),
        ]],
    )


def headline_by_year(m: Measures) -> DataFrame:
    """The run's headline: one row per fiscal year with sales."""
    df = m.evaluate(["Sales", "Gross Profit", "GP %", "Opex", "EBITDA"], ["fiscal_year_no"]).filter(F.col("Sales").isNotNull())
    return df.select(
        F.col("fiscal_year_no").cast("int"),
        fiscal_year_label("fiscal_year_no").alias("fiscal_year"),
        F.col("Sales").alias("sales"), F.col("`Gross Profit`").alias("gross_profit"), F.col("`GP %`").alias("gp_pct"),
        F.col("Opex").alias("opex"), F.col("EBITDA").alias("ebitda"),
    )


def sales_vs_budget_monthly(m: Measures) -> DataFrame:
    df = m.evaluate(
        ["Sales", "Gross Profit", "Budget Sales", "Budget GP", "Sales vs Budget %", "GP vs Budget %"], ["branch_code", "month_start"]
    )
    return _rename(df, {
        "branch_code": "branch_code", "month_start": "month_start", "Sales": "sales", "Gross Profit": "gross_profit",
        "Budget Sales": "budget_sales", "Budget GP": "budget_gp", "Sales vs Budget %": "sales_vs_budget_pct",
        "GP vs Budget %": "gp_vs_budget_pct",
    })


def sales_last_year_monthly(m: Measures) -> DataFrame:
    df = m.evaluate(["Sales", "Gross Profit", "Sales LY", "GP LY", "Sales Growth %", "GP % LY"], ["month_start"])
    return _rename(df, {
        "month_start": "month_start", "Sales": "sales", "Gross Profit": "gross_profit", "Sales LY": "sales_ly",
        "GP LY": "gp_ly", "Sales Growth %": "growth_pct", "GP % LY": "gp_pct_ly",
    })


def lfl_growth_by_year(m: Measures) -> DataFrame:
    return m.like_for_like()


def growth_decomposition(m: Measures) -> DataFrame:
    """Change on last year split into like-for-like stores and openings net of closures."""
    lfl = m.like_for_like().filter(F.col("sales").isNotNull() & F.col("sales_ly").isNotNull())
    total = F.col("sales") - F.col("sales_ly")
    like = F.coalesce("lfl_sales", F.lit(0.0)) - F.coalesce("lfl_sales_ly", F.lit(0.0))
    return lfl.select("fiscal_year_no", total.alias("total_change"), like.alias("lfl_change"), (total - like).alias("other_change"))


def store_kpis_weekly(m: Measures, high_discount: float = 0.02) -> DataFrame:
    df = m.evaluate(
        ["Transactions", "Sales", "Average Ticket", "Discount %", "Void Value", "Void %", "Drink Attach %"],
        ["branch_code", "week_start"],
    )
    return df.select(
        "branch_code", "week_start",
        F.coalesce("Transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.col("Sales").alias("sales"), F.col("`Average Ticket`").alias("average_ticket"),
        F.col("`Discount %`").alias("discount_pct"), F.col("`Void Value`").alias("void_value"),
        F.col("`Void %`").alias("void_pct"), F.col("`Drink Attach %`").alias("attach_pct"),
        (F.col("`Discount %`") > high_discount).alias("high_discount"),
    )


def store_labour_monthly(m: Measures, high_labour: float = 0.25) -> DataFrame:
    df = m.evaluate(["Sales", "Labour", "Labour %", "Opex", "Opex %", "EBITDA", "EBITDA %"], ["branch_code", "month_start"])
    return df.select(
        "branch_code", "month_start", F.col("Sales").alias("sales"), F.col("Labour").alias("labour"),
        F.col("`Labour %`").alias("labour_pct"), F.col("Opex").alias("opex"), F.col("`Opex %`").alias("opex_pct"),
        F.col("EBITDA").alias("ebitda"), F.col("`EBITDA %`").alias("ebitda_pct"),
        (F.col("`Labour %`") > high_labour).alias("high_labour"),
    )


def item_unit_economics(m: Measures) -> DataFrame:
    df = m.evaluate(
        ["Units", "Sales", "Gross Sales", "Cost of Sales", "Avg Selling Price", "Avg Unit Cost", "GP %"], ["item_code", "fiscal_year_no"]
    )
    return df.select(
        "item_code", F.col("fiscal_year_no").cast("int"), F.col("Units").cast("bigint").alias("units"),
        F.col("Sales").alias("sales"), F.col("`Gross Sales`").alias("gross_sales"),
        F.col("`Cost of Sales`").alias("cost_of_sales"), F.col("`Avg Selling Price`").alias("avg_selling_price"),
        F.col("`Avg Unit Cost`").alias("avg_unit_cost"), F.col("`GP %`").alias("gp_pct"),
    )


def category_sales_mix(m: Measures) -> DataFrame:
    df = m.evaluate(["Sales", "GP %", "Sales Mix %"], ["fiscal_year_no", "category"])
    return df.select(
        F.col("fiscal_year_no").cast("int"), "category", F.col("Sales").alias("sales"),
        F.col("`GP %`").alias("gp_pct"), F.col("`Sales Mix %`").alias("mix_pct"),
    )


def margin_trend_monthly(m: Measures) -> DataFrame:
    df = m.evaluate(["Units", "Sales", "GP %", "Avg Selling Price", "Avg Unit Cost"], ["month_start"])
    return df.select(
        "month_start", F.col("Units").cast("bigint").alias("units"), F.col("Sales").alias("sales"),
        F.col("`GP %`").alias("gp_pct"), F.col("`Avg Selling Price`").alias("avg_selling_price"),
        F.col("`Avg Unit Cost`").alias("avg_unit_cost"),
    )


def branch_performance(m: Measures, low_gp: float, high_opex: float) -> DataFrame:
    df = m.evaluate(
        ["Sales", "Gross Profit", "GP %", "Opex", "Opex %", "EBITDA", "EBITDA %", "Transactions", "Average Ticket"],
        ["branch_code", "fiscal_year_no"],
    )
    return df.select(
        "branch_code", F.col("fiscal_year_no").cast("int"), F.col("Sales").alias("sales"),
        F.col("`Gross Profit`").alias("gross_profit"), F.col("`GP %`").alias("gp_pct"), F.col("Opex").alias("opex"),
        F.col("`Opex %`").alias("opex_pct"), F.col("EBITDA").alias("ebitda"), F.col("`EBITDA %`").alias("ebitda_pct"),
        F.coalesce("Transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.col("`Average Ticket`").alias("average_ticket"),
        (F.col("`GP %`") < low_gp).alias("low_gp_flag"), (F.col("`Opex %`") > high_opex).alias("high_opex_flag"),
    )


def branch_pnl_monthly(m: Measures) -> DataFrame:
    df = m.evaluate(["Sales", "Cost of Sales", "Gross Profit", "Opex", "EBITDA"], ["branch_code", "month_start"])
    return _rename(df, {
        "branch_code": "branch_code", "month_start": "month_start", "Sales": "sales", "Cost of Sales": "cost_of_sales",
        "Gross Profit": "gross_profit", "Opex": "opex", "EBITDA": "ebitda",
    })


def budget_margin_gap(m: Measures) -> DataFrame:
    df = m.evaluate(["Budget Sales", "Budget GP", "GP %", "Sales"], ["branch_code", "fiscal_year_no"])
    budget_margin = ratio("`Budget GP`", "`Budget Sales`")
    return df.select(
        "branch_code", F.col("fiscal_year_no").cast("int"), budget_margin.alias("budget_margin"),
        F.col("`GP %`").alias("actual_margin"), (F.col("`GP %`") - budget_margin).alias("gap"),
    )


def opex_cost_shares(star: Star, s: Settings = DEFAULT) -> DataFrame:
    """Each EBITDA account per store and year as a share of the store's sales, beside all other stores."""
    fy = fiscal_year_no("month_start", s).alias("fiscal_year_no")
    acc = star.dim_account.filter("is_in_ebitda").select("account_code")
    amounts = (
        star.fact_opex.join(acc, "account_code", "left_semi")
        .groupBy("branch_code", fy, "account_code")
        .agg(F.sum("amount_excl").alias("amount"))
    )
    sales = star.fact_sales.groupBy("branch_code", fiscal_year_no("txn_date", s).alias("fiscal_year_no")).agg(
        F.sum("net_incl").alias("net_incl")
    )
    year_sales = sales.groupBy("fiscal_year_no").agg(F.sum("net_incl").alias("year_net_incl"))
    year_account = amounts.groupBy("fiscal_year_no", "account_code").agg(F.sum("amount").alias("year_amount"))
    df = (
        amounts.join(sales, ["branch_code", "fiscal_year_no"], "left")
        .join(year_sales, "fiscal_year_no", "left")
        .join(year_account, ["fiscal_year_no", "account_code"], "left")
    )
    own_sales = excl_vat("net_incl", s)
    other_sales = excl_vat(F.col("year_net_incl") - F.coalesce("net_incl", F.lit(0)), s)
    other_amount = F.col("year_amount") - F.col("amount")
    return df.select(
        "branch_code", F.col("fiscal_year_no").cast("int"), "account_code", F.col("amount").cast("double").alias("amount"),
        own_sales.alias("sales"), ratio("amount", own_sales).alias("share"), ratio(other_amount, other_sales).alias("others_share"),
    )


def _rate_vs_rest(df: DataFrame, group: list[str], within: list[str]) -> DataFrame:
    """Own discount rate against the rest of the group, from pre-aggregated sums."""
    totals = df.groupBy(*within).agg(F.sum("disc").alias("t_disc"), F.sum("gross").alias("t_gross"))
    j = df.join(totals, within, "left")
    own = ratio("disc", "gross")
    rest = ratio(F.col("t_disc") - F.col("disc"), F.col("t_gross") - F.col("gross"))
    return j.withColumn("own_pct", own).withColumn("rest_pct", rest).withColumn("gap", own - rest)


def discount_peer_gap(star: Star, s: Settings = DEFAULT) -> DataFrame:
    per = star.fact_sales.groupBy("branch_code", fiscal_year_no("txn_date", s).alias("fiscal_year_no")).agg(
        F.sum("discount_incl").alias("disc"), F.sum("gross_incl").alias("gross")
    )
    df = _rate_vs_rest(per, ["branch_code"], ["fiscal_year_no"])
    return df.select(
        "branch_code", F.col("fiscal_year_no").cast("int"), "own_pct", "rest_pct", "gap",
        (F.col("gap") * excl_vat("gross", s)).alias("gap_value"),
    )


def cashier_discount_gap(star: Star, fiscal_year: int, s: Settings = DEFAULT) -> DataFrame:
    lines = star.fact_sales.filter(fiscal_year_no("txn_date", s) == fiscal_year)
    per = lines.groupBy("branch_code", "cashier").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discount_incl").alias("disc"), F.sum("gross_incl").alias("gross")
    )
    df = _rate_vs_rest(per, ["cashier"], ["branch_code"])
    return df.select("branch_code", "cashier", "lines", "own_pct", "rest_pct", "gap")


def margin_impact(star: Star, window: tuple[date, date], baseline: tuple[date, date], s: Settings = DEFAULT) -> DataFrame:
    """Gross profit lost over a window against the margin of a baseline window."""
    d = F.col("txn_date")
    in_w = d.between(F.lit(window[0]), F.lit(window[1]))
    in_b = d.between(F.lit(baseline[0]), F.lit(baseline[1]))
    sums = star.fact_sales.filter(in_w | in_b).agg(
        F.sum(F.when(in_w, F.col("net_incl"))).alias("w_net"), F.sum(F.when(in_w, F.col("cost_of_sales_excl"))).alias("w_cost"),
        F.sum(F.when(in_b, F.col("net_incl"))).alias("b_net"), F.sum(F.when(in_b, F.col("cost_of_sales_excl"))).alias("b_cost"),
    )
    w_sales, b_sales = excl_vat("w_net", s), excl_vat("b_net", s)
    actual = ratio(w_sales - F.col("w_cost").cast("double"), w_sales)
    base = ratio(b_sales - F.col("b_cost").cast("double"), b_sales)
    return sums.select(
        base.alias("baseline_pct"), actual.alias("actual_pct"), w_sales.alias("window_sales"),
        ((base - actual) * w_sales).alias("gp_lost"),
    )


def closure_review(m: Measures, branch_code: str, n: int) -> DataFrame:
    """A store's last n trading months: budget gap, change on last year, loss-making months, EBITDA."""
    s = m.s
    where = {"branch_code": [branch_code]}
    monthly = m.evaluate(["Sales", "Sales vs Budget %", "EBITDA", "Sales LY"], ["branch_code", "month_start"], where)
    traded = m.star.fact_sales.filter(F.col("branch_code") == branch_code).select(
        F.trunc("txn_date", "month").alias("month_start")
    ).distinct()
    last_n = traded.orderBy(F.col("month_start").desc()).limit(n)
    sel = monthly.join(last_n, "month_start", "left_semi")
    sales, ly = F.sum("Sales"), F.sum("`Sales LY`")
    return sel.agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("`Sales vs Budget %`").alias("min_vs_budget"),
        F.max("`Sales vs Budget %`").alias("max_vs_budget"),
        ratio(sales - ly, ly).alias("sales_change_ly"),
        F.count_if(F.col("EBITDA") < 0).cast("int").alias("loss_months"),
        F.sum("EBITDA").alias("total_ebitda"),
    ).select(F.lit(branch_code).alias("branch_code"), "*")


def pnl_lines(star: Star, fiscal_year: int, s: Settings = DEFAULT) -> DataFrame:
    """Long P&L per store, month and line: sales positive, costs negative, rows sum to EBITDA."""
    fs = star.fact_sales.filter(fiscal_year_no("txn_date", s) == fiscal_year)
    sales = fs.groupBy("branch_code", F.trunc("txn_date", "month").alias("month_start")).agg(
        F.sum("net_incl").alias("net_incl"), F.sum("cost_of_sales_excl").alias("cost")
    )
    gp_lines = sales.select(
        "branch_code", "month_start",
        F.inline(F.array(
            F.struct(F.lit("1 Sales").alias("pl_line"), F.round(excl_vat("net_incl", s), 2).alias("amount")),
            F.struct(F.lit("2 Cost of sales").alias("pl_line"), F.round(-F.col("cost"), 2).cast("double").alias("amount")),
        )),
    ).withColumn("pl_group", F.lit("1 Gross Profit"))
    acc = star.dim_account.filter("is_in_ebitda").select("account_code", "account_name")
    opex = (
        star.fact_opex.filter(fiscal_year_no("month_start", s) == fiscal_year)
        .join(acc, "account_code")
        .groupBy("branch_code", "month_start", "account_code", "account_name")
        .agg(F.sum("amount_excl").alias("amount_excl"))
        .select(
            "branch_code", "month_start", F.lit("2 Operating expenses").alias("pl_group"),
            F.concat_ws(" ", "account_code", "account_name").alias("pl_line"),
            F.round(-F.col("amount_excl"), 2).cast("double").alias("amount"),
        )
    )
    lines = gp_lines.unionByName(opex)
    names = star.dim_branch.select("branch_code", "branch_name")
    return lines.join(names, "branch_code", "left").select(
        "branch_code", "branch_name", "month_start", F.date_format("month_start", "MMM yyyy").alias("month_label"),
        "pl_group", "pl_line", "amount",
    )


def pnl_pivot(lines: DataFrame, branches: list[str]) -> DataFrame:
    """P&L lines down and stores across, with Gross Profit, Operating expenses and EBITDA subtotals.

    `branches` names the store columns, so the pivot needs no extra pass to
    discover them.
    """
    detail = lines.select(
        "pl_group", "pl_line", "branch_code", "amount", F.lit(1).alias("_order")
    )
    subtotal = lines.select(
        "pl_group", F.concat(F.lit("Total "), F.expr("substring(pl_group, 3)")).alias("pl_line"), "branch_code", "amount",
        F.lit(2).alias("_order"),
    )
    ebitda = lines.select(
        F.lit("3 EBITDA").alias("pl_group"), F.lit("EBITDA").alias("pl_line"), "branch_code", "amount", F.lit(3).alias("_order")
    )
    stacked = union_all([detail, subtotal, ebitda])
    wide = stacked.groupBy("pl_group", "pl_line", "_order").pivot("branch_code", branches).agg(F.round(F.sum("amount"), 2))
    total = stacked.groupBy("pl_group", "pl_line", "_order").agg(F.round(F.sum("amount"), 2).alias("Total"))
    return wide.join(total, ["pl_group", "pl_line", "_order"]).orderBy("pl_group", "_order", "pl_line").drop("_order")


def executive_summary(m: Measures, fiscal_year: int) -> DataFrame:
    """Headline page for a fiscal year as one long table: section, row label, measure, value.

    Sections: `headline` (seven measures for the year), `monthly` (sales
    against budget and last year per month) and `store_ebitda`.
    """
    where = {"fiscal_year_no": [fiscal_year]}
    head_names = ["Sales", "Gross Profit", "GP %", "EBITDA", "EBITDA %", "Sales vs Budget %", "Sales Growth %"]
    head = m.evaluate(head_names, ["fiscal_year_no"], where)
    head_long = head.select(
        F.lit("headline").alias("section"), fiscal_year_label("fiscal_year_no").alias("row_label"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").cast("double").alias("value")) for n in head_names])),
    )
    month_names = ["Sales", "Budget Sales", "Sales LY"]
    monthly = m.evaluate(month_names, ["month_start"], where).select(
        F.lit("monthly").alias("section"), F.date_format("month_start", "yyyy-MM").alias("row_label"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").cast("double").alias("value")) for n in month_names])),
    )
    stores = m.evaluate(["EBITDA"], ["branch_code"], where).select(
        F.lit("store_ebitda").alias("section"), F.col("branch_code").alias("row_label"),
        F.lit("EBITDA").alias("measure"), F.col("EBITDA").alias("value"),
    )
    return union_all([head_long, monthly, stores])


def staged_sales_by_cutoff(fact_sales: DataFrame, controls: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Sales bucketed by fiscal year (the latest as H1 when it holds only its first half) beside finance's total."""
    fy = fiscal_year_no("txn_date", s)
    per = fact_sales.groupBy(fy.alias("fy")).agg(
        F.sum("net_incl").alias("net_incl"),
        F.max(F.pmod(F.month("txn_date") - s.first_fiscal_month, F.lit(12)) + 1).alias("max_month"),
    )
    # Over the few rows of the years, so that the lines are read once.
    latest = F.max("fy").over(Window.partitionBy())
    labelled = per.select(
        F.when((F.col("fy") == latest) & (F.col("max_month") <= 6), F.concat(fiscal_year_label("fy"), F.lit(" H1")))
        .otherwise(fiscal_year_label("fy")).alias("period"),
        "net_incl",
    )
    c = controls.select(
        F.upper(F.trim("period")).alias("_key"), F.col("net_sales_excl_vat").cast("double").alias("theirs")
    )
    ours = excl_vat("net_incl", s)
    return labelled.join(c, F.upper(F.col("period")) == F.col("_key"), "left").select(
        "period", ours.alias("ours"), "theirs", (ours - F.col("theirs")).alias("gap")
    )


def branch_opex_by_month(star: Star, branch_code: str, fiscal_year: int, s: Settings = DEFAULT) -> DataFrame:
    """One store's ledger cost per account, months across, for one fiscal year.

    The month columns are the fiscal months of the year, named like `Mar 2024`,
    so the pivot needs no pass over the data to find them.
    """
    first = date(fiscal_year - (0 if s.first_fiscal_month == 1 else 1), s.first_fiscal_month, 1)
    months = [date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(12)]
    labels = [m.strftime("%b %Y") for m in months]
    acc = star.dim_account.select("account_code", "account_name", "pl_group")
    ledger = star.fact_opex.filter(
        (F.col("branch_code") == branch_code) & (fiscal_year_no("month_start", s) == fiscal_year)
    ).withColumn("month_label", F.date_format("month_start", "MMM yyyy"))
    wide = ledger.groupBy("account_code").pivot("month_label", labels).agg(F.sum("amount_excl").cast("double"))
    total = ledger.groupBy("account_code").agg(F.sum("amount_excl").cast("double").alias("Total"))
    return (
        wide.join(total, "account_code").join(acc, "account_code", "left")
        .select("account_code", "account_name", "pl_group", *labels, "Total")
        .orderBy("account_code")
    )


SCORECARD = {
    "Sales": "sales", "Cost of Sales": "cost_of_sales", "Gross Profit": "gross_profit", "GP %": "gp_pct", "Opex": "opex", "Opex %": "opex_pct",
    "EBITDA": "ebitda", "EBITDA %": "ebitda_pct", "Budget Sales": "budget_sales", "Budget GP": "budget_gp",
    "Sales vs Budget %": "sales_vs_budget_pct", "GP vs Budget %": "gp_vs_budget_pct", "Sales LY": "sales_ly", "GP LY": "gp_ly",
    "Sales Growth %": "growth_pct", "GP % LY": "gp_pct_ly", "LFL Stores": "lfl_stores", "LFL Sales": "lfl_sales", "LFL Sales LY": "lfl_sales_ly",
    "LFL Growth %": "lfl_growth_pct", "Transactions": "transactions", "Average Ticket": "average_ticket", "Discount %": "discount_pct",
    "Void Value": "void_value", "Void %": "void_pct", "Drink Attach %": "attach_pct", "Labour %": "labour_pct", "Units": "units",
    "Avg Selling Price": "avg_selling_price", "Avg Unit Cost": "avg_unit_cost",
}


def measures_scorecard(m: Measures) -> DataFrame:
    """Every measure per region and for the chain, by fiscal quarter, by fiscal year and over all data.

    Columns of a wider total are NULL: the quarter for a year, both for all
    data, the region for the chain. Each row is worked out from its own lines
    and stores, so transactions, ratios and like-for-like stores need not add
    up. Every region has a row in every period with sales. Stores missing
    from the store dimension count for the chain only.
    """
    by = ["fiscal_year_no", "fiscal_quarter", "region"]
    periods = [by[:2], by[:1], []]
    grains = [period + area for period in periods for area in ([], by[2:])]
    found = m.evaluate(list(SCORECARD), by, grains=grains)
    traded = m.star.fact_sales.select(*[DATE_ATTRS[c](F.col("txn_date"), m.s).alias(c) for c in by[:2]]).distinct()
    regions = m.star.dim_branch.filter("region is not null").agg(F.array_append(F.collect_set("region"), F.lit(None).cast("string")))
    rows = traded.groupingSets(periods, *by[:2]).agg(F.grouping_id().alias("_period")).withColumn("_regions", regions.scalar())
    rows = rows.select(*by[:2], F.explode("_regions").alias("region"), "_period")
    rows = rows.withColumn("_row_level", F.col("_period") * 2 + F.col("region").isNull().cast("int")).drop("_period")
    keyed = found.select(*[F.col(c).alias(f"_of_{c}") for c in by], LEVEL, *[F.col(f"`{name}`").alias(column) for name, column in SCORECARD.items()])
    joined = rows.join(keyed, [F.col("_row_level") == F.col(LEVEL), *[F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]], "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transactions", "lfl_stores")}
    return joined.select(F.col(by[0]).cast("int"), F.col(by[1]).cast("int"), by[2], *[counts.get(c, F.col(c)) for c in SCORECARD.values()])


def month_end_pack(m: Measures) -> DataFrame:
    """Sales, gross profit and EBITDA per store and for the group (no store code), by month and for the fiscal year to date.

    The year to date adds up the months since the fiscal year began, whether
    or not a store traded in all of them, and starts again with each year.
    """
    names = {
        "Sales": "sales", "Gross Profit": "gross_profit", "EBITDA": "ebitda", "Budget Sales": "budget_sales", "Budget GP": "budget_gp",
        "Sales LY": "sales_ly", "GP LY": "gp_ly",
    }
    by = ["branch_code", "month_start"]
    monthly = m.evaluate(list(names), by, grains=[by, by[1:]])
    so_far = Window.partitionBy(LEVEL, "branch_code", fiscal_year_no("month_start", m.s)).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        *by, *[F.col(f"`{name}`").alias(column) for name, column in names.items()],
        *[F.sum(F.col(f"`{name}`")).over(so_far).alias(f"ytd_{column}") for name, column in names.items()],
    )
