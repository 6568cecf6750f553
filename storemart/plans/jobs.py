"""One job per published query, each taking a Spark session and the folder of extracts.

Reporting and profiling jobs are lazy, except that till lines which a job
reads many times are cleaned and written first. Pipeline jobs (landing, staging, building, publishing)
also write layers below the session's shared checkpoint folder and stop with
`CheckFailed` when a gate fails, as the nightly run does.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.operators import checks as ck
from storemart.operators import profile as pr
from storemart.operators import stage as st
from storemart.operators.frames import spread
from storemart.operators.measures import MEASURES, Measures
from storemart.operators.model import (
    Staged,
    Star,
    build_star as lazy_star,
    dim_account,
    dim_branch,
    dim_item,
    fact_budget,
    fact_opex,
    fact_sales,
    fact_voids,
    fiscal_calendar,
    open_branch_months as months_open,
    sale_date_bounds,
    stage_all,
)
from storemart.plans import analyses as an
from storemart.plans import pipeline as pl
from storemart.plans import reports as rp
from storemart.sources.layers import exists, make_current, new_run, warehouse_for, work_root
from storemart.sources.raw import Raw


def _raw(spark: SparkSession, source: str) -> Raw:
    return Raw.load(spark, source)


def staged_lines(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Staged till lines from the extracts as they are now."""
    return st.stage_pos_lines(_raw(spark, source).pos_lines, s)


def _staged(spark: SparkSession, source: str, s: Settings = DEFAULT) -> Staged:
    return stage_all(_raw(spark, source), s)


def _star(spark: SparkSession, source: str, s: Settings = DEFAULT) -> Star:
    return lazy_star(_staged(spark, source, s), s)


def _measures(spark: SparkSession, source: str, s: Settings = DEFAULT) -> Measures:
    return Measures(_star(spark, source, s), s)


def _star_over_written_lines(spark: SparkSession, source: str, s: Settings = DEFAULT) -> Star:
    """The star over till lines that are cleaned once and written, for jobs that read them many times."""
    root = new_run(work_root(spark, "reports"))
    pl.write_layer({"stg_pos_lines": staged_lines(spark, source, s)}, root)
    lines = pl.read_layer(spark, root, ["stg_pos_lines"])["stg_pos_lines"]
    return lazy_star(stage_all(_raw(spark, source), s, lines), s)


def _measures_over_written_lines(spark: SparkSession, source: str, s: Settings = DEFAULT) -> Measures:
    return Measures(_star_over_written_lines(spark, source, s), s)


def _warehouse(spark: SparkSession, source: str) -> pl.Warehouse:
    return pl.Warehouse(warehouse_for(spark, source))


def latest_fiscal_year(star: Star, s: Settings = DEFAULT) -> int | None:
    last = star.fact_sales.agg(F.max("txn_date")).first()[0]
    return None if last is None else (last.year + (1 if last.month >= s.first_fiscal_month and s.first_fiscal_month > 1 else 0))


# ---------------------------------------------------------------- landing and staging


def land_raw_extracts(spark: SparkSession, source: str, loaded_at: datetime | None = None) -> DataFrame:
    """Land all seven extracts as text with lineage, audit the landing, return the landed till lines."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    landed, _ = pl.land_and_audit(spark, _raw(spark, source), _warehouse(spark, source), loaded_at)
    return landed.pos_lines


def landing_audit(spark: SparkSession, source: str) -> DataFrame:
    """Source rows against landed rows per source; lands first when nothing is landed yet."""
    raw = _raw(spark, source)
    wh = _warehouse(spark, source)
    if not exists(spark, wh.layer("raw")):
        pl.land_raw(raw, wh, datetime.now(timezone.utc))
    landed = pl.read_layer(spark, wh.layer("raw"), tuple(raw.tables()))
    audit = pl.landing_audit(raw, landed)
    ck.raise_on_failure(audit.withColumn("passed", F.col("matches")).withColumn("violations", F.abs(F.col("source_rows") - F.col("landed_rows"))), "landing audit", "source")
    return audit


def stage_pos_lines(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Staged till lines after the timestamp and row-accounting gates; writes staged sales and voids."""
    raw = _raw(spark, source)
    tally = ck.staging_tally(raw.pos_lines, s).first()
    if tally["unparsed"]:
        raise ck.CheckFailed(f"{tally['unparsed']} till lines have a time in neither known format", [tally])
    if tally["unexplained"]:
        raise ck.CheckFailed(f"{tally['unexplained']} till lines are not explained by the waterfall", [tally])
    wh = _warehouse(spark, source)
    root = wh.layer("staged")
    pl.write_layer({"stg_pos_lines": staged_lines(spark, source, s)}, root)
    staged = pl.read_layer(spark, root, ["stg_pos_lines"])["stg_pos_lines"]
    pl.write_layer({"stg_pos_sales": st.sales_lines(staged, s), "stg_pos_voids": st.void_lines(staged, s)}, root)
    return staged


def stage_reference_data(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Stage stores, items, costs, accounts, ledger and budget; gate on keys, references and coverage."""
    raw = _raw(spark, source)
    staged = _staged(spark, source, s)
    first, last = pl.budget_month_range(raw.budget_wide)
    gate = ck.union_all([
        ck.key_surplus(staged.items, ("item_code",)).select(F.lit("item_code_repeats").alias("check_name"), "violations"),
        ck.unmatched(staged.ledger, "account_code", staged.accounts, "account_code").select(F.lit("ledger_unknown_account").alias("check_name"), "violations"),
        ck.budget_coverage_diff(staged.budget, staged.branches, first, last, s).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("budget_coverage").alias("check_name"), "violations"),
    ])
    pl.stop_at_first_failure(ck.with_passed(gate), "check_name", "reference staging gate")
    tables = {
        "stg_branches": staged.branches, "stg_items": staged.items, "stg_item_costs": staged.item_costs,
        "stg_accounts": staged.accounts, "stg_ledger": staged.ledger, "stg_budget": staged.budget,
    }
    wh = _warehouse(spark, source)
    pl.write_layer(tables, wh.layer("staged"))
    written = pl.read_layer(spark, wh.layer("staged"), tuple(tables))
    return pl.union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in written.items()
    ])


def table_row_counts(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    staged = _staged(spark, source, s)
    tables = {
        "stg_pos_sales": st.sales_lines(staged.pos_lines, s), "stg_pos_voids": st.void_lines(staged.pos_lines, s),
        "stg_branches": staged.branches, "stg_items": staged.items, "stg_item_costs": staged.item_costs,
        "stg_accounts": staged.accounts, "stg_ledger": staged.ledger, "stg_budget": staged.budget,
    }
    return pl.union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ])


def _settled(spark: SparkSession, results: DataFrame) -> tuple[list, DataFrame]:
    """Evaluate a small result table once; return its rows and a DataFrame over them."""
    rows = results.collect()
    return rows, spark.createDataFrame(rows, results.schema)


def staging_stop_checks(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """The staging gate; the run stops at the first failed check, in the gate's order."""
    raw = _raw(spark, source)
    first, last = pl.budget_month_range(raw.budget_wide)
    rows, table = _settled(spark, ck.staging_stop_checks(raw.pos_lines, _staged(spark, source, s), first, last, s))
    pl.stop_at_first_failure(table, "check_name", "staging gate")
    return table


def row_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Every raw till line under one reason; the run stops when any line is unexplained."""
    rows, table = _settled(spark, ck.row_waterfall(_raw(spark, source).pos_lines))
    unexplained = sum(r["lines"] for r in rows if r["reason"] == "unexplained")
    if unexplained:
        raise ck.CheckFailed(f"{unexplained} till lines are not explained by the waterfall", rows)
    return table


def budget_coverage_diff(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    raw = _raw(spark, source)
    first, last = pl.budget_month_range(raw.budget_wide)
    return ck.budget_coverage_diff(st.unpivot_budget(raw.budget_wide), st.stage_branches(raw.branches), first, last, s)


def open_branch_months(spark: SparkSession, source: str, first_month: date | None = None, last_month: date | None = None) -> DataFrame:
    """Open store-months, by default over the budget's month columns."""
    raw = _raw(spark, source)
    if first_month is None or last_month is None:
        b_first, b_last = pl.budget_month_range(raw.budget_wide)
        first_month, last_month = first_month or b_first, last_month or b_last
    return months_open(st.stage_branches(raw.branches), first_month, last_month)


# ---------------------------------------------------------------- star tables


def _gate_and_write(
    spark: SparkSession, source: str, layer: str, name: str, df: DataFrame, gates: Callable[[DataFrame], list[tuple[str, DataFrame]]] = lambda written: [],
) -> DataFrame:
    """Write the table to a new folder, stop at the first gate that fails on the written copy, then name the copy current."""
    root = f"{_warehouse(spark, source).layer(layer)}_tables/{name}"
    run = new_run(root)
    pl.write_layer({name: df}, run)
    written = pl.read_layer(spark, run, [name])[name]
    results = [g.select(F.lit(gate).alias("check_name"), F.col("violations").cast("bigint").alias("violations")) for gate, g in gates(written)]
    if results:
        pl.stop_at_first_failure(ck.with_passed(ck.union_all(results)), "check_name", f"{name} gate")
    make_current(spark, root, run)
    return written


def build_cost_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Item cost history as validity intervals; writes the staged cost table."""
    costs = st.stage_costs(_raw(spark, source).item_cost_history)
    return _gate_and_write(spark, source, "staged", "stg_item_costs", costs)


def build_dim_branch(spark: SparkSession, source: str) -> DataFrame:
    """Store dimension; stops on a repeated store code."""
    dim = dim_branch(st.stage_branches(_raw(spark, source).branches))
    return _gate_and_write(spark, source, "star", "dim_branch", dim, lambda written: [("repeated_branch_code", ck.key_surplus(written, ("branch_code",)))])


def build_dim_account(spark: SparkSession, source: str) -> DataFrame:
    """Account dimension; stops on a repeated account code."""
    dim = dim_account(st.stage_accounts(_raw(spark, source).gl_accounts))
    return _gate_and_write(spark, source, "star", "dim_account", dim, lambda written: [("repeated_account_code", ck.key_surplus(written, ("account_code",)))])


def build_dim_item(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Item dimension resolved by the latest till price; stops unless item codes are unique."""
    raw = _raw(spark, source)
    dim = dim_item(st.stage_items(raw.item_master, st.latest_till_price(staged_lines(spark, source, s), s)))
    return _gate_and_write(spark, source, "star", "dim_item", dim, lambda written: [("repeated_item_code", ck.key_surplus(written, ("item_code",)))])


def build_dim_date(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Fiscal calendar over the trading span; stops on a repeated day."""
    dim = fiscal_calendar(sale_date_bounds(staged_lines(spark, source, s)), s)
    return _gate_and_write(spark, source, "star", "dim_date", dim, lambda written: [("repeated_date", ck.key_surplus(written, ("date",)))])


def build_fact_sales(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Sales fact; stops unless the cost lookup kept every line, found every cost and every date is in the calendar."""
    facts = fact_sales(st.sales_lines(staged_lines(spark, source, s), s), st.stage_costs(_raw(spark, source).item_cost_history, s))
    return _gate_and_write(spark, source, "star", "fact_sales", facts, lambda written: [
        # Staged lines have unique keys and a left join drops none, so a repeated key is a line that met two costs.
        ("cost_join_rows", ck.key_surplus(spread(written.select(*st.LINE_KEY), *st.LINE_KEY), st.LINE_KEY)),
        ("lines_without_cost", ck.count_where(written, F.col("unit_cost_excl").isNull())),
        ("sale_dates_outside_calendar", ck.unmatched(written, "txn_date", fiscal_calendar(sale_date_bounds(written), s), "date")),
    ])


def build_fact_voids(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Voids fact; writes fact_voids."""
    facts = fact_voids(st.void_lines(staged_lines(spark, source, s), s))
    return _gate_and_write(spark, source, "star", "fact_voids", facts)


def build_fact_opex(spark: SparkSession, source: str) -> DataFrame:
    """Operating-cost fact; stops unless its total equals the raw ledger total."""
    raw = _raw(spark, source)
    facts = fact_opex(st.stage_ledger(raw.gl_ledger))
    budget = fact_budget(st.unpivot_budget(raw.budget_wide))
    return _gate_and_write(spark, source, "star", "fact_opex", facts, lambda written: [
        ("opex_total_differs", ck.ledger_total_check(raw.gl_ledger, written, budget).select(F.col("total_off").alias("violations")))])


def build_fact_budget(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Budget fact; stops unless every store has both measures in exactly its open months, and on empty months or amounts."""
    raw = _raw(spark, source)
    facts = fact_budget(st.unpivot_budget(raw.budget_wide))
    first, last = pl.budget_month_range(raw.budget_wide)
    branches = st.stage_branches(raw.branches)
    return _gate_and_write(spark, source, "star", "fact_budget", facts, lambda written: [
        ("budget_coverage", ck.budget_coverage_diff(written, branches, first, last, s).agg(F.count(F.lit(1)).alias("violations"))),
        ("budget_nulls", ck.count_where(written, F.col("month_start").isNull() | F.col("budget_amount").isNull())),
    ])


def build_star(spark: SparkSession, source: str, s: Settings = DEFAULT) -> DataFrame:
    """Stage, build and write all eight star tables with the model gate; row count per table."""
    raw = _raw(spark, source)
    wh = _warehouse(spark, source)
    staged = pl.stage_layer(spark, raw, wh, s)
    star = pl.star_layer(spark, staged, raw, wh, s)
    return pl.star_row_counts(star)


# ---------------------------------------------------------------- checks


def star_key_checks(spark: SparkSession, source: str) -> DataFrame:
    return ck.star_key_checks(_star(spark, source))


def star_reference_checks(spark: SparkSession, source: str) -> DataFrame:
    return ck.star_reference_checks(_star(spark, source))


def sales_rule_checks(spark: SparkSession, source: str) -> DataFrame:
    return ck.sales_rule_checks(_star(spark, source).fact_sales)


def row_conservation_check(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    return ck.row_conservation_check(
        _raw(spark, source).pos_lines, star.fact_sales, star.fact_voids
    )


def ledger_total_check(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return ck.ledger_total_check(raw.gl_ledger, fact_opex(st.stage_ledger(raw.gl_ledger)), fact_budget(st.unpivot_budget(raw.budget_wide)))


def lifespan_violations(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    return ck.lifespan_violations(star.fact_sales, star.dim_branch)


def trading_gaps(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    return ck.trading_gaps(star.fact_sales, star.fact_opex, star.dim_branch)


def reconcile_to_finance(spark: SparkSession, source: str, controls: DataFrame) -> DataFrame:
    """Ours, theirs and the difference per finance period and metric; fails on a cent or a missing figure."""
    star = _star(spark, source)
    rows, table = _settled(spark, ck.reconcile(star.fact_sales, star.fact_opex, star.dim_account, controls))
    bad = [
        r for r in rows
        if r["theirs"] is None or r["ours"] is None or abs(r["difference"]) >= 0.01
    ]
    if bad:
        raise ck.CheckFailed(f"reconciliation failed for {len(bad)} figures", rows)
    return table


def reconciliation_check(spark: SparkSession, source: str, controls: DataFrame) -> DataFrame:
    star = _star(spark, source)
    recon = ck.reconcile(star.fact_sales, star.fact_opex, star.dim_account, controls)
    return ck.reconciliation_check(recon, star.fact_sales, controls)


def run_data_checks(spark: SparkSession, source: str, controls: DataFrame) -> DataFrame:
    """All sixteen final checks: every one is evaluated, the results are kept as a run-log table,
    and only then does the run fail when any check failed."""
    raw = _raw(spark, source)
    results = ck.run_data_checks(
        _star_over_written_lines(spark, source), raw.pos_lines, raw.gl_ledger, controls
    )
    rows, table = _settled(spark, results)
    log = _warehouse(spark, source).layer("run_log")
    pl.write_layer({"final_checks": table}, log)
    ck.raise_on_failure(table, "final checks", "check_name")
    return pl.read_layer(spark, log, ["final_checks"])["final_checks"]


def staged_sales_by_cutoff(spark: SparkSession, source: str, controls: DataFrame) -> DataFrame:
    return rp.staged_sales_by_cutoff(_star(spark, source).fact_sales, controls)


def rerun_fingerprint(spark: SparkSession, source: str) -> DataFrame:
    star = _star(spark, source)
    sales = star.fact_sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("sales_lines"),
        F.sum("net_incl").alias("_net"), F.sum("cost_of_sales_excl").alias("_cost"),
    )
    ledger = star.fact_opex.agg(F.sum("amount_excl").cast("decimal(18,2)").alias("ledger_total"))
    one = ck.side_by_side(sales, ledger)
    sales_v = F.col("_net").cast("double") / F.lit(DEFAULT.vat_divisor)
    return one.select(
        "sales_lines",
        F.round(sales_v, 2).cast("decimal(18,2)").alias("sales"),
        F.round(sales_v - F.col("_cost").cast("double"), 2).cast("decimal(18,2)").alias("gross_profit"),
        "ledger_total",
    )


# ---------------------------------------------------------------- profiling


def rows_per_source(spark: SparkSession, source: str) -> DataFrame:
    return pr.rows_per_source(_raw(spark, source).pos_lines)


def branch_code_cardinality(spark: SparkSession, source: str) -> DataFrame:
    return pr.branch_code_cardinality(_raw(spark, source).pos_lines)


def branch_code_spellings(spark: SparkSession, source: str) -> DataFrame:
    return pr.spelling_variants(_raw(spark, source).pos_lines, "branch_code")


def txn_type_profile(spark: SparkSession, source: str) -> DataFrame:
    return pr.txn_type_profile(_raw(spark, source).pos_lines)


def rarest_cashiers(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    return pr.rarest_values(_raw(spark, source).pos_lines, "cashier", k)


def test_cashier_activity(spark: SparkSession, source: str, cashier: str = "TEST", k: int = 8) -> DataFrame:
    return pr.actor_activity(_raw(spark, source).pos_lines, cashier, k)


def orphan_item_codes(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return pr.orphan_codes(raw.pos_lines, raw.item_master)


def duplicate_key_rows(spark: SparkSession, source: str) -> DataFrame:
    return pr.duplicate_key_rows(_raw(spark, source).pos_lines)


def category_spellings(spark: SparkSession, source: str) -> DataFrame:
    return pr.category_spellings(_raw(spark, source).item_master)


def untrimmed_values(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return pr.untrimmed_values(raw.item_master, raw.branches)


def unused_items(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return pr.unused_items(raw.item_master, raw.pos_lines)


def date_formats_by_file(spark: SparkSession, source: str) -> DataFrame:
    return pr.date_formats_by_source(_raw(spark, source).pos_lines)


def key_uniqueness_profile(spark: SparkSession, source: str) -> DataFrame:
    return pr.key_uniqueness(_raw(spark, source).pos_lines)


def duplicate_sources(spark: SparkSession, source: str) -> DataFrame:
    return pr.duplicate_sources(_raw(spark, source).pos_lines)


def vat_inclusion_probe(spark: SparkSession, source: str, fiscal_year: int, finance: float | None, vat_rate: float = 0.15) -> DataFrame:
    return pr.tax_inclusion_probe(_raw(spark, source).pos_lines, fiscal_year, finance, vat_rate)


def top_discount_branches(spark: SparkSession, source: str, k: int = 4) -> DataFrame:
    return pr.top_discounters(staged_lines(spark, source), k)


def item_price_history(spark: SparkSession, source: str, item_code: str) -> DataFrame:
    return pr.price_history(staged_lines(spark, source), item_code)


def ledger_by_account(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return pr.ledger_by_account(raw.gl_ledger, raw.gl_accounts)


def ledger_range(spark: SparkSession, source: str) -> DataFrame:
    return pr.ledger_range(_raw(spark, source).gl_ledger)


def negative_ledger_lines(spark: SparkSession, source: str) -> DataFrame:
    return pr.negative_ledger_lines(_raw(spark, source).gl_ledger)


def budget_shape(spark: SparkSession, source: str) -> DataFrame:
    return pr.table_shape(_raw(spark, source).budget_wide)


def branch_time_coverage(spark: SparkSession, source: str) -> DataFrame:
    return pr.time_coverage(staged_lines(spark, source))


def latest_till_price(spark: SparkSession, source: str) -> DataFrame:
    return st.latest_till_price(staged_lines(spark, source))


def approx_transactions_by_branch_month(spark: SparkSession, source: str, rsd: float = 0.005) -> DataFrame:
    """Distinct SALE transactions per store and month by HyperLogLog++; mergeable partial sketches, no distinct shuffle."""
    fs = _star(spark, source).fact_sales
    return (
        fs.filter(F.col("txn_type") == DEFAULT.sale_type)
        .groupBy("branch_code", F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("txn_id", rsd).cast("bigint").alias("transactions"))
    )


def approx_ticket_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile ticket per store from mergeable quantile sketches."""
    fs = _star(spark, source).fact_sales
    tickets = (
        fs.filter(F.col("txn_type") == DEFAULT.sale_type)
        .groupBy("branch_code", "txn_id")
        .agg((F.sum("net_incl").cast("double") / F.lit(DEFAULT.vat_divisor)).alias("ticket"))
    )
    return tickets.groupBy("branch_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.percentile_approx("ticket", 0.5, accuracy).alias("p50"),
        F.percentile_approx("ticket", 0.9, accuracy).alias("p90"),
    )


# ---------------------------------------------------------------- reports


def pnl_by_fiscal_year(spark: SparkSession, source: str) -> DataFrame:
    return rp.pnl_by_fiscal_year(_measures(spark, source))


def sales_vs_budget_monthly(spark: SparkSession, source: str) -> DataFrame:
    return rp.sales_vs_budget_monthly(_measures(spark, source))


def sales_last_year_monthly(spark: SparkSession, source: str) -> DataFrame:
    return rp.sales_last_year_monthly(_measures(spark, source))


def lfl_growth_by_year(spark: SparkSession, source: str) -> DataFrame:
    return rp.lfl_growth_by_year(_measures_over_written_lines(spark, source))


def growth_decomposition(spark: SparkSession, source: str) -> DataFrame:
    return rp.growth_decomposition(_measures_over_written_lines(spark, source))


def store_kpis_weekly(spark: SparkSession, source: str) -> DataFrame:
    return rp.store_kpis_weekly(_measures(spark, source))


def store_labour_monthly(spark: SparkSession, source: str) -> DataFrame:
    return rp.store_labour_monthly(_measures(spark, source))


def item_unit_economics(spark: SparkSession, source: str) -> DataFrame:
    return rp.item_unit_economics(_measures(spark, source))


def category_sales_mix(spark: SparkSession, source: str) -> DataFrame:
    return rp.category_sales_mix(_measures(spark, source))


def margin_trend_monthly(spark: SparkSession, source: str) -> DataFrame:
    return rp.margin_trend_monthly(_measures(spark, source))


def branch_performance(spark: SparkSession, source: str, low_gp: float, high_opex: float) -> DataFrame:
    return rp.branch_performance(_measures(spark, source), low_gp, high_opex)


def branch_pnl_monthly(spark: SparkSession, source: str) -> DataFrame:
    return rp.branch_pnl_monthly(_measures(spark, source))


def budget_margin_gap(spark: SparkSession, source: str) -> DataFrame:
    return rp.budget_margin_gap(_measures(spark, source))


def opex_cost_shares(spark: SparkSession, source: str) -> DataFrame:
    return rp.opex_cost_shares(_star(spark, source))


def discount_peer_gap(spark: SparkSession, source: str) -> DataFrame:
    return rp.discount_peer_gap(_star(spark, source))


def cashier_discount_gap(spark: SparkSession, source: str, fiscal_year: int | None = None) -> DataFrame:
    """Cashier discount rates against their store's other cashiers; latest fiscal year by default."""
    star = _star(spark, source)
    return rp.cashier_discount_gap(star, fiscal_year or latest_fiscal_year(star))


def margin_impact(spark: SparkSession, source: str, window: tuple[date, date], baseline: tuple[date, date]) -> DataFrame:
    return rp.margin_impact(_star(spark, source), window, baseline)


def closure_review(spark: SparkSession, source: str, branch_code: str, n: int = 6) -> DataFrame:
    return rp.closure_review(_measures(spark, source), branch_code, n)


def build_pnl_extract(spark: SparkSession, source: str, fiscal_year: int | None = None, target: str | None = None) -> DataFrame:
    """Long P&L for a fiscal year (latest by default), written sorted by store, month, group and line."""
    star = _star(spark, source)
    fy = fiscal_year or latest_fiscal_year(star)
    lines = rp.pnl_lines(star, fy).orderBy("branch_code", "month_start", "pl_group", "pl_line")
    out = target or f"{_warehouse(spark, source).layer('extracts')}/pnl_fy{fy}"
    lines.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema(lines.schema).option("header", True).csv(out).orderBy("branch_code", "month_start", "pl_group", "pl_line")


def pnl_pivot(spark: SparkSession, source: str, fiscal_year: int | None = None) -> DataFrame:
    star = _star(spark, source)
    fy = fiscal_year or latest_fiscal_year(star)
    branches = [r["branch_code"] for r in star.dim_branch.select("branch_code").orderBy("branch_code").collect()]
    return rp.pnl_pivot(rp.pnl_lines(star, fy), branches)


def executive_summary(spark: SparkSession, source: str, fiscal_year: int | None = None) -> DataFrame:
    m = _measures_over_written_lines(spark, source)
    return rp.executive_summary(m, fiscal_year or latest_fiscal_year(m.star))


def measures_at_any_grain(
    spark: SparkSession, source: str, names: list[str] | None = None, by: list[str] | None = None, where: dict | None = None
) -> DataFrame:
    """Any named measures at any valid grain; by default every measure per fiscal year and store. An empty grain gives one row for the chain."""
    names = names or list(MEASURES)
    by = ["fiscal_year_no", "branch_code"] if by is None else by
    return _measures_over_written_lines(spark, source).evaluate(names, by, where)


def branch_opex_by_month(spark: SparkSession, source: str, branch_code: str, fiscal_year: int | None = None) -> DataFrame:
    """One store's operating and other ledger costs per account, by month, for a fiscal year (latest by default)."""
    star = _star(spark, source)
    return rp.branch_opex_by_month(star, branch_code, fiscal_year or latest_fiscal_year(star))


def measures_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """All measures per region and for the chain, by fiscal quarter, by fiscal year and over all data."""
    return rp.measures_scorecard(_measures_over_written_lines(spark, source))


def month_end_pack(spark: SparkSession, source: str) -> DataFrame:
    """Each store's and the group's month and fiscal year to date, against budget and last year."""
    return rp.month_end_pack(_measures_over_written_lines(spark, source))


def gross_profit_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Each month's change in gross profit on last year, by volume, price, discount, cost and range."""
    return an.gross_profit_bridge(_measures_over_written_lines(spark, source).star.fact_sales)


def cost_rise_price_lag(spark: SparkSession, source: str, items: list[str] | None = None) -> DataFrame:
    """How long each cost change went without a higher till price, and what it cost; all items by default."""
    costs = st.stage_costs(_raw(spark, source).item_cost_history)
    return an.cost_rise_price_lag(staged_lines(spark, source), costs, items)


def items_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of menu items that share transactions, against what chance would give."""
    return an.items_bought_together(staged_lines(spark, source))
