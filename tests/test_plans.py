"""Plan shape: no Python UDFs, no cartesian or nested-loop joins over till lines, filters reach the scan."""

import os

import pytest
from pyspark.sql import functions as F

from storemart.plans import jobs
from storemart.plans.reports import staged_sales_by_cutoff

REPORTS = ["pnl_by_fiscal_year", "sales_vs_budget_monthly", "sales_last_year_monthly", "store_kpis_weekly",
           "category_sales_mix", "branch_pnl_monthly", "trading_gaps", "lifespan_violations", "star_key_checks"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.ledger_range(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "period" in schema and "amount_excl" in schema
    assert "branch_code" not in schema and "account_code" not in schema


def test_sales_by_cutoff_read_the_lines_only_with_the_result(spark):
    lines = spark.range(1).select(F.lit("2025-03-01").cast("date").alias("txn_date"), F.lit(1).cast("decimal(18,2)").alias("net_incl"))
    controls = spark.createDataFrame([], "period string, net_sales_excl_vat double")
    assert [r.period for r in staged_sales_by_cutoff(lines, controls).collect()] == ["FY26 H1"]
    staged_sales_by_cutoff(lines.filter(F.raise_error(F.lit("read too early")).isNull()), controls)


CLEANED_ONCE = ["lfl_growth_by_year", "growth_decomposition", "measures_at_any_grain", "executive_summary"]


@pytest.mark.parametrize("name", CLEANED_ONCE)
def test_reports_that_read_lines_often_clean_them_once(spark, data_root, name):
    files = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert files and not any("pos_lines.parquet" in path for path in files)
