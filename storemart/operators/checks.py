"""Data checks: each rule counts violating rows, and zero passes.

Rule builders (`key_surplus`, `unmatched`, ...) return one-row DataFrames
with a `violations` column; suites union them into small result tables.
Only those small tables are ever collected, by `raise_on_failure`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.functions import excl_vat, fiscal_half, fiscal_year_label, fiscal_year_no, parse_till_time
from storemart.operators import stage as st
from storemart.operators.frames import side_by_side, spread, union_all
from storemart.operators.model import Star, open_branch_months

KEYS = {
    "fact_sales": ("txn_id", "line_no"),
    "fact_opex": ("branch_code", "month_start", "account_code"),
    "fact_budget": ("branch_code", "month_start", "measure"),
    "dim_date": ("date",),
    "dim_branch": ("branch_code",),
    "dim_item": ("item_code",),
    "dim_account": ("account_code",),
}

LINKS = (
    ("fact_sales", "branch_code", "dim_branch", "branch_code"),
    ("fact_sales", "item_code", "dim_item", "item_code"),
    ("fact_sales", "txn_date", "dim_date", "date"),
    ("fact_voids", "branch_code", "dim_branch", "branch_code"),
    ("fact_voids", "item_code", "dim_item", "item_code"),
    ("fact_voids", "txn_date", "dim_date", "date"),
    ("fact_opex", "branch_code", "dim_branch", "branch_code"),
    ("fact_opex", "account_code", "dim_account", "account_code"),
    ("fact_opex", "month_start", "dim_date", "date"),
    ("fact_budget", "branch_code", "dim_branch", "branch_code"),
    ("fact_budget", "month_start", "dim_date", "date"),
)


class CheckFailed(RuntimeError):
    """Raised when a gate finds violations; carries the result rows."""

    def __init__(self, message: str, rows: list):
        super().__init__(message)
        self.rows = rows


# ---------------------------------------------------------------- rule builders


def key_surplus(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows beyond one per key value. NULL is no value of a single-column key, so each such row
    counts; in a key of several columns a NULL part is a value like any other."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    allowed = F.when(F.col(keys[0]).isNull(), 0).otherwise(1) if len(keys) == 1 else F.lit(1)
    return per_key.agg(F.coalesce(F.sum(F.col("n") - allowed), F.lit(0)).cast("bigint").alias("violations"))


def unmatched(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Fact rows whose value has no row in the dimension; NULL never matches."""
    keys = dim.select(F.col(dim_col).alias("_k")).distinct()
    anti = fact.select(col).join(keys, F.col(col) == F.col("_k"), "left_anti")
    return anti.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint").alias("violations"))


def labelled(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.select(F.lit(label).alias(label_col), "violations")


def with_passed(df: DataFrame) -> DataFrame:
    return df.withColumn("passed", F.col("violations") == 0)


def raise_on_failure(results: DataFrame, what: str, name_col: str) -> list:
    """Collect a small result table and raise when any row failed."""
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r[name_col]} ({r['violations']})" for r in failed)
        raise CheckFailed(f"{what} failed: {names}", rows)
    return rows


# ---------------------------------------------------------------- star checks


def star_key_checks(star: Star) -> DataFrame:
    tables = star.tables() | {"fact_sales": spread(star.fact_sales.select(*KEYS["fact_sales"]), *KEYS["fact_sales"])}
    return with_passed(union_all([labelled(key_surplus(tables[t], k), "table_name", t) for t, k in KEYS.items()]))


def unmatched_per_link(fact: DataFrame, links: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Rows of one fact with no match in each linked dimension, counted in a single pass.

    Each dimension contributes its distinct keys with a marker; a left join
    keeps every fact row exactly once, and one aggregate counts the rows whose
    marker is missing per link. A NULL value never matches.
    """
    df = fact.select(*{c for c, _, _, _ in links})
    for i, (col, dim, dim_col, _) in enumerate(links):
        keys = dim.select(F.col(dim_col).alias(f"_k{i}")).distinct().withColumn(f"_m{i}", F.lit(True))
        df = df.join(keys, F.col(col) == F.col(f"_k{i}"), "left")
    counts = df.agg(*[F.count_if(F.col(f"_m{i}").isNull()).cast("bigint").alias(f"_v{i}") for i in range(len(links))])
    rows = [F.struct(F.lit(name).alias("link"), F.col(f"_v{i}").alias("violations")) for i, (_, _, _, name) in enumerate(links)]
    return counts.select(F.inline(F.array(*rows)))


def star_reference_checks(star: Star) -> DataFrame:
    tables = star.tables()
    facts: dict[str, list] = {}
    for f, c, d, dc in LINKS:
        facts.setdefault(f, []).append((c, tables[d], dc, f"{f}.{c}"))
    return with_passed(union_all([unmatched_per_link(tables[f], links) for f, links in facts.items()]))


def sales_rule_checks(fact_sales: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Business rules on trade lines, evaluated in one pass over the fact."""
    qty, net = F.col("qty"), F.col("net_sales_excl")
    typ = F.col("txn_type")
    bad_type = ~typ.isin(*s.sale_types) | typ.isNull() | (F.col("cashier") == F.lit(s.test_cashier))
    bad_sign = ((typ == "SALE") & ((qty <= 0) | (net < 0))) | ((typ == "REFUND") & ((qty >= 0) | (net > 0)))
    bad_identity = (F.abs(net - (F.col("gross_sales_excl") - F.col("discount_excl"))) > s.tolerance) | (
        F.abs(F.col("gross_profit") - (net - F.col("cost_of_sales_excl").cast("double"))) > s.tolerance
    )
    null_cols = ["qty", "gross_sales_excl", "discount_excl", "net_sales_excl", "unit_cost_excl", "cost_of_sales_excl", "gross_profit"]
    null_values = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in null_cols])
    rules = {"bad_type": bad_type, "bad_sign": bad_sign, "bad_identity": bad_identity, "null_values": null_values}
    one = fact_sales.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("bigint").alias(n) for n, p in rules.items()])
    long = one.unpivot([], list(rules), "rule", "violations")
    return with_passed(long)


def row_conservation_check(
    raw_pos: DataFrame, fact_sales: DataFrame, fact_voids: DataFrame, s: Settings = DEFAULT, repeated: DataFrame | None = None
) -> DataFrame:
    """Every distinct raw key is a sale, a void or a test ring, and nowhere twice.

    A test key is a key whose kept copy is a test ring. They are counted from
    the deduplicated lines, so a line that staging loses is a violation.
    Equal raw keys are equal once cleaned, too, so raw keys need comparing only
    among lines whose cleaned key may have copies. `repeated` are the
    `repeated_line_keys` of the raw lines if they are known.
    """
    typed = st.type_pos_lines(raw_pos.withColumn("_raw_key", F.struct(*st.LINE_KEY)), ("_raw_key",)).drop("txn_text")
    single, others = st.split_by_copies(typed, repeated=repeated)
    is_test = F.count_if(st.is_test_line(s)).alias("test_keys")
    parts = [others.select("_raw_key").distinct().agg(F.count(F.lit(1)).alias("raw_keys")), st.first_copies(others.drop("_raw_key")).agg(is_test)]
    if single is not None:
        parts.append(single.agg(F.count(F.lit(1)).alias("raw_keys"), is_test))
    keys = union_all(parts, allow_missing=True).agg(F.sum("raw_keys").alias("raw_keys"), F.sum("test_keys").alias("test_keys"))
    sales = fact_sales.agg(F.count(F.lit(1)).alias("sales_rows"))
    voids = fact_voids.agg(F.count(F.lit(1)).alias("void_rows"))
    one = side_by_side(keys, sales, voids)
    violations = F.abs(F.col("raw_keys") - F.col("sales_rows") - F.col("void_rows") - F.col("test_keys"))
    return one.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("raw_keys", "sales_rows", "void_rows", "test_keys")],
        violations.cast("bigint").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def ledger_total_check(raw_ledger: DataFrame, fact_opex: DataFrame, fact_budget: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    raw_total = raw_ledger.agg(F.sum(F.trim("amount_excl").cast("decimal(18,2)")).cast("decimal(38,2)").alias("raw_total"))
    fact = fact_opex.agg(
        F.sum("amount_excl").cast("decimal(38,2)").alias("fact_total"),
        F.count_if(F.col("amount_excl").isNull()).cast("bigint").alias("null_ledger"),
    )
    budget = fact_budget.agg(F.count_if(F.col("budget_amount").isNull()).cast("bigint").alias("null_budget"))
    one = side_by_side(raw_total, fact, budget)
    off = F.when(F.abs(F.coalesce("raw_total", F.lit(0)) - F.coalesce("fact_total", F.lit(0))) > F.lit(s.tolerance), 1).otherwise(0)
    return one.select(
        "raw_total", "fact_total", off.cast("int").alias("total_off"), "null_ledger", "null_budget"
    ).withColumn("passed", (F.col("total_off") == 0) & (F.col("null_ledger") == 0) & (F.col("null_budget") == 0))


def lifespan_violations(fact_sales: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Sales before a store opened or after it closed; both boundary days are allowed."""
    b = dim_branch.select("branch_code", "open_date", "close_date")
    joined = fact_sales.select("txn_id", "line_no", "branch_code", "txn_date").join(b, "branch_code")
    outside = (F.col("txn_date") < F.col("open_date")) | (
        F.col("close_date").isNotNull() & (F.col("txn_date") > F.col("close_date"))
    )
    return joined.filter(outside).select("txn_id", "line_no", "branch_code", "txn_date", "open_date", "close_date")


def trading_gaps(fact_sales: DataFrame, fact_opex: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Open store-months between the first and last sale month with no sales or no ledger cost."""
    bounds = fact_sales.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi")).first()
    if bounds["lo"] is None:
        return fact_sales.sparkSession.createDataFrame([], "branch_code string, month_start date, gap string")
    expected = open_branch_months(dim_branch, bounds["lo"], bounds["hi"])
    has_sales = fact_sales.select("branch_code", F.trunc("txn_date", "month").alias("month_start")).distinct()
    has_cost = fact_opex.select("branch_code", "month_start").distinct()
    keys = ["branch_code", "month_start"]
    no_sales = expected.join(has_sales, keys, "left_anti").withColumn("gap", F.lit("no_sales"))
    no_cost = expected.join(has_cost, keys, "left_anti").withColumn("gap", F.lit("no_cost"))
    return no_sales.unionByName(no_cost)


def budget_coverage_diff(fact_budget: DataFrame, dim_branch: DataFrame, first_month, last_month, s: Settings = DEFAULT) -> DataFrame:
    """Open store-months without exactly one row per budget measure (missing), and budget rows of other months (unexpected)."""
    expected = open_branch_months(dim_branch, first_month, last_month)
    shape = fact_budget.groupBy("branch_code", "month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("measure") == s.budget_sales_measure).alias("n_sales"),
        F.count_if(F.col("measure") == s.budget_gp_measure).alias("n_gp"),
    )
    complete = (F.col("n") == 2) & (F.col("n_sales") == 1) & (F.col("n_gp") == 1)
    keys = ["branch_code", "month_start"]
    missing = expected.join(shape.filter(complete), keys, "left_anti").withColumn("issue", F.lit("missing"))
    unexpected = shape.select(*keys).join(expected, keys, "left_anti").withColumn("issue", F.lit("unexpected"))
    return missing.unionByName(unexpected)


# ---------------------------------------------------------------- reconciliation


def read_controls(controls: DataFrame) -> DataFrame:
    """Finance's control totals as numbers, keyed by period label."""
    return controls.select(
        F.trim("period").alias("period"),
        F.col("net_sales_excl_vat").cast("double").alias("net_sales_excl_vat"),
        F.col("gross_profit").cast("double").alias("gross_profit"),
        F.col("ebitda").cast("double").alias("ebitda"),
    )


def _halves(fact_sales: DataFrame, fact_opex: DataFrame, dim_account: DataFrame, s: Settings) -> tuple[DataFrame, DataFrame]:
    sales = fact_sales.groupBy(
        fiscal_year_label(fiscal_year_no("txn_date", s)).alias("fy"), fiscal_half("txn_date", s).alias("half")
    ).agg(F.sum("net_incl").alias("net_incl"), F.sum("cost_of_sales_excl").alias("cost"))
    ebitda_accounts = dim_account.filter("is_in_ebitda").select("account_code")
    opex = (
        fact_opex.join(ebitda_accounts, "account_code", "left_semi")
        .groupBy(fiscal_year_label(fiscal_year_no("month_start", s)).alias("fy"), fiscal_half("month_start", s).alias("half"))
        .agg(F.sum("amount_excl").alias("opex"))
    )
    return sales, opex


def reconcile(fact_sales: DataFrame, fact_opex: DataFrame, dim_account: DataFrame, controls: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Ours, theirs and the difference for Sales, GP and EBITDA per finance period.

    A period covers the fiscal year in its first four characters; an `H1` or
    `H2` suffix restricts it to that half. Both sides are aggregated to
    (fiscal year, half) first, so only a handful of rows meet the controls.
    """
    c = read_controls(controls)
    label = F.upper(F.substring("period", 1, 4))
    suffix = F.upper(F.trim(F.expr("substring(period, 5)")))
    c = c.withColumn("_fy", label).withColumn("_half", F.when(suffix.isin("H1", "H2"), suffix))
    sales, opex = _halves(fact_sales, fact_opex, dim_account, s)

    def covered(df: DataFrame) -> Column:
        return (df["fy"] == c["_fy"]) & (c["_half"].isNull() | (df["half"] == c["_half"]))

    s_per = c.join(sales, covered(sales), "left").groupBy("period").agg(
        F.sum("net_incl").alias("net_incl"), F.sum("cost").alias("cost")
    )
    o_per = c.join(opex, covered(opex), "left").groupBy("period").agg(F.sum("opex").alias("opex"))
    ours = s_per.join(o_per, "period")
    sales_v = excl_vat("net_incl", s)
    gp_v = sales_v - F.col("cost").cast("double")
    ebitda_v = gp_v - F.col("opex").cast("double")
    wide = c.join(ours, "period").select(
        "period",
        sales_v.alias("Sales"), gp_v.alias("GP"), ebitda_v.alias("EBITDA"),
        F.col("net_sales_excl_vat").alias("t_Sales"), F.col("gross_profit").alias("t_GP"), F.col("ebitda").alias("t_EBITDA"),
    )
    metrics = [
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("ours"), F.col(f"t_{m}").alias("theirs"))
        for m in ("Sales", "GP", "EBITDA")
    ]
    long = wide.select("period", F.inline(F.array(*metrics)))
    cents = "decimal(38,2)"
    diff = F.round("ours", 2).cast(cents) - F.round("theirs", 2).cast(cents)
    return long.withColumn("difference", diff.cast("double"))


def reconciliation_check(recon: DataFrame, fact_sales: DataFrame, controls: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    bad_row = (
        ((F.col("metric") == "Sales") & F.col("ours").isNull())
        | F.col("theirs").isNull()
        | (F.abs(F.col("difference")) >= 0.01)
    )
    per_period = recon.groupBy("period").agg(F.max(F.coalesce(bad_row, F.lit(False)).cast("int")).alias("bad"))
    violations = per_period.agg(F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("violations"))
    labels = read_controls(controls).select(F.upper(F.substring("period", 1, 4)).alias("fy")).distinct()
    years = fact_sales.select(fiscal_year_label(fiscal_year_no("txn_date", s)).alias("fy")).distinct()
    extra = years.join(labels, "fy", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("extra_periods"))
    return side_by_side(violations, extra).withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- gates and suites


WATERFALL_REASONS = ("duplicate", "test", "void", "sale", "unexplained")


def staging_tally(raw_pos: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row: lines whose time fits neither format, and the waterfall reasons.

    Duplicates are all rows less the kept copies; the other reasons are
    counted over the kept copies only. Keeping one copy per key uses the
    limited window (a partial limit runs before the shuffle), so even a key
    repeated across a third of all rows never lands whole in one task.
    """
    typed = st.type_pos_lines(raw_pos).drop("txn_text")
    everything = typed.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("txn_ts").isNull()).cast("bigint").alias("unparsed")
    )
    kept = st.dedupe_by_priority(typed)
    test = st.is_test_line(s)
    typ = F.col("txn_type")
    reasons = kept.agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(test).cast("bigint").alias("test"),
        F.count_if(~test & (typ == s.void_type)).cast("bigint").alias("void"),
        F.count_if(~test & typ.isin(*s.sale_types)).cast("bigint").alias("sale"),
        F.count_if(~test & (typ.isNull() | ~typ.isin(s.void_type, *s.sale_types))).cast("bigint").alias("unexplained"),
    )
    one = side_by_side(everything, reasons)
    return one.select(
        "unparsed", (F.col("_rows") - F.col("_kept")).cast("bigint").alias("duplicate"), "test", "void", "sale", "unexplained"
    )


def row_waterfall(raw_pos: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every raw till row under the first reason that explains it: duplicate, test, void, sale, unexplained."""
    return staging_tally(raw_pos, s).unpivot([], list(WATERFALL_REASONS), "reason", "lines")


def run_data_checks(
    star: Star, raw_pos: DataFrame, raw_ledger: DataFrame, controls: DataFrame, s: Settings = DEFAULT,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """The sixteen final checks, all evaluated, in a fixed order."""
    keys = star_key_checks(star)
    links = star_reference_checks(star)
    rules = sales_rule_checks(star.fact_sales, s)
    ledger = ledger_total_check(raw_ledger, star.fact_opex, star.fact_budget, s)
    recon = reconcile(star.fact_sales, star.fact_opex, star.dim_account, controls, s)

    def keyed(df: DataFrame, col: str, names: list[str]) -> DataFrame:
        return df.filter(F.col(col).isin(*names)).agg(F.sum("violations").alias("violations"))

    def links_of(*facts: str) -> DataFrame:
        return links.filter(F.split("link", r"\.").getItem(0).isin(*facts)).agg(F.sum("violations").alias("violations"))

    def rule(name: str) -> DataFrame:
        return rules.filter(F.col("rule") == name).select("violations")

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations"))

    parts = [
        (1, "sales_key", keyed(keys, "table_name", ["fact_sales"])),
        (2, "opex_key", keyed(keys, "table_name", ["fact_opex"])),
        (3, "budget_key", keyed(keys, "table_name", ["fact_budget"])),
        (4, "dimension_keys", keyed(keys, "table_name", ["dim_date", "dim_branch", "dim_item", "dim_account"])),
        (5, "sales_void_links", links_of("fact_sales", "fact_voids")),
        (6, "ledger_budget_links", links_of("fact_opex", "fact_budget")),
        (7, "rows_conserved", row_conservation_check(raw_pos, star.fact_sales, star.fact_voids, s, repeated).select("violations")),
        (8, "ledger_total", ledger.select(F.col("total_off").alias("violations"))),
        (9, "sales_nulls", rule("null_values")),
        (10, "ledger_budget_nulls", ledger.select((F.col("null_ledger") + F.col("null_budget")).alias("violations"))),
        (11, "sales_type", rule("bad_type")),
        (12, "sales_sign", rule("bad_sign")),
        (13, "sales_identity", rule("bad_identity")),
        (14, "outside_lifespan", rows(lifespan_violations(star.fact_sales, star.dim_branch))),
        (15, "trading_gaps", rows(trading_gaps(star.fact_sales, star.fact_opex, star.dim_branch))),
        (16, "reconciles", reconciliation_check(recon, star.fact_sales, controls, s).select("violations")),
    ]
    out = union_all([
        df.select(F.lit(no).cast("int").alias("check_no"), F.lit(name).alias("check_name"),
                  F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
        for no, name, df in parts
    ])
    return with_passed(out)


def staging_stop_checks(raw_pos: DataFrame, staged, budget_first_month, budget_last_month, s: Settings = DEFAULT) -> DataFrame:
    """The staging gate, in the order the run stops on.

    Staged lines are the kept copies without test rings, so the unexplained
    ones are counted there instead of looking for copies again.
    """
    sales = st.sales_lines(staged.pos_lines, s)
    typ = F.col("txn_type")
    coverage = budget_coverage_diff(staged.budget, staged.branches, budget_first_month, budget_last_month, s)
    parts = [
        ("unparsed_timestamps", count_where(raw_pos, parse_till_time("txn_datetime").isNull())),
        ("unexplained_lines", count_where(staged.pos_lines, typ.isNull() | ~typ.isin(s.void_type, *s.sale_types))),
        ("sales_key_repeats", key_surplus(spread(sales.select(*st.LINE_KEY), *st.LINE_KEY), st.LINE_KEY)),
        ("item_code_repeats", key_surplus(staged.items, ("item_code",))),
        ("sales_unknown_branch", unmatched(sales, "branch_code", staged.branches, "branch_code")),
        ("sales_unknown_item", unmatched(sales, "item_code", staged.items, "item_code")),
        ("ledger_unknown_account", unmatched(staged.ledger, "account_code", staged.accounts, "account_code")),
        ("budget_coverage", coverage.agg(F.count(F.lit(1)).alias("violations"))),
        ("budget_nulls", count_where(staged.budget, F.col("month_start").isNull() | F.col("budget_amount").isNull())),
    ]
    out = union_all([
        df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint").alias("violations"))
        for name, df in parts
    ])
    return with_passed(out)


def model_stop_checks(star: Star, stg_sales: DataFrame, raw_ledger: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The model gate: cost lookup kept rows and found a cost, calendar covers sales, opex total kept."""
    fs = star.fact_sales
    ledger = ledger_total_check(raw_ledger, star.fact_opex, star.fact_budget, s)
    parts = [
        ("cost_join_rows", side_by_side(fs.agg(F.count(F.lit(1)).alias("a")), stg_sales.agg(F.count(F.lit(1)).alias("b")))
         .select(F.abs(F.col("a") - F.col("b")).alias("violations"))),
        ("lines_without_cost", count_where(fs, F.col("unit_cost_excl").isNull())),
        ("sale_dates_outside_calendar", unmatched(fs, "txn_date", star.dim_date, "date")),
        ("repeated_calendar_days", key_surplus(star.dim_date, ("date",))),
        ("opex_total_differs", ledger.select(F.col("total_off").alias("violations"))),
    ]
    out = union_all([
        df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint").alias("violations"))
        for name, df in parts
    ])
    return with_passed(out)

