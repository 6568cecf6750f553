"""Results follow the extracts: new files count, lost lines are noticed, a failed merge can be run again."""

import os

import pytest
from pyspark.sql import functions as F

from storemart.operators import checks as ck
from storemart.operators import stage as st
from storemart.operators.stage import stage_costs
from storemart.plans import incremental, jobs
from tests.fixture import POS, POS_COLUMNS, write_fixture

# Made up for the tests: a better copy of T1, a day earlier, and a late sale.
EARLIER = ("T1", "1", "27/02/2025 12:00", "ST01", "C1", "M1", "2", "115.00", "0.00", "Card", "SALE", "0")
LATE = ("T8", "1", "2025-03-03 14:00:00", "ST02", "C2", "M1", "1", "115.00", "0.00", "Card", "SALE", "c")
SALE = ["txn_id", "line_no", "txn_date", "net_incl", "cost_of_sales_excl"]


def sales(df):
    return sorted(map(tuple, df.select(*SALE).collect()))


def test_an_extract_added_between_two_runs_counts(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path / "chain"))
    before = jobs.build_fact_sales(spark, chain).count()
    write_fixture(spark, chain, [*POS, LATE])
    assert jobs.build_fact_sales(spark, chain).count() == before + 1


@pytest.mark.parametrize("failing", ["_fact", "_make_current"])
def test_a_failed_merge_is_repeated_and_an_emptied_day_is_cleared(spark, tmp_path, monkeypatch, failing):
    chain = write_fixture(spark, str(tmp_path / "chain"), [*POS, EARLIER])
    raw = spark.read.parquet(os.path.join(chain, "pos_lines.parquet"))
    costs = stage_costs(spark.read.parquet(os.path.join(chain, "item_cost_history.parquet")))
    root = str(tmp_path / "state")
    incremental.initialise(spark, raw.filter("source_file <> '0'"), costs, root)
    new = spark.createDataFrame([EARLIER], ", ".join(f"{c} string" for c in POS_COLUMNS))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, failing, stop)
        with pytest.raises(RuntimeError):
            incremental.merge_extract(spark, new, root)
    assert sales(incremental.merge_extract(spark, new, root)) == sales(jobs.build_fact_sales(spark, chain))


def test_a_line_lost_in_staging_breaks_row_conservation(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path / "chain"))
    raw = spark.read.parquet(os.path.join(chain, "pos_lines.parquet"))
    facts, voids = jobs.build_fact_sales(spark, chain), jobs.build_fact_voids(spark, chain)
    whole = ck.row_conservation_check(raw, facts, voids).first()
    lossy = ck.row_conservation_check(raw, facts.filter(F.col("txn_id") != "T6"), voids).first()
    assert (whole.test_keys, whole.violations, whole.passed) == (1, 0, True)
    assert (lossy.test_keys, lossy.violations, lossy.passed) == (1, 1, False)


def test_raw_keys_are_counted_alike_with_few_and_many_copies(spark, tmp_path, monkeypatch):
    # Made up: the key of T2's first line again, once as it was and once with a space.
    copies = [("T2", *POS[2][1:]), ("T2 ", *POS[2][1:])]
    raw = spark.read.parquet(os.path.join(write_fixture(spark, str(tmp_path / "chain"), [*POS, *copies]), "pos_lines.parquet"))
    none = spark.createDataFrame([], "txn_id string")
    few = ck.row_conservation_check(raw, none, none).first()
    assert (few.raw_keys, few.test_keys, few.violations) == (8, 1, 7)
    monkeypatch.setattr(st, "REPEATED_KEYS", 0)
    assert ck.row_conservation_check(raw, none, none).first() == few


def test_final_checks_read_lines_that_are_cleaned_once(spark, tmp_path, monkeypatch):
    seen = []

    def stop(star, *_):
        seen.extend(star.fact_sales.inputFiles())
        raise RuntimeError("stopped")

    monkeypatch.setattr(ck, "run_data_checks", stop)
    with pytest.raises(RuntimeError):
        jobs.run_data_checks(spark, write_fixture(spark, str(tmp_path / "chain")), None)
    assert seen and not any("pos_lines.parquet" in path for path in seen)


def test_a_year_without_ledger_fails_reconciliation(spark, tmp_path):
    chain = write_fixture(spark, str(tmp_path / "chain"))
    ledger = spark.read.parquet(os.path.join(chain, "gl_ledger.parquet")).filter("period <> '2025/02'").collect()
    spark.createDataFrame(ledger).write.mode("overwrite").parquet(os.path.join(chain, "gl_ledger.parquet"))
    controls = spark.createDataFrame([("FY25", 200.0, 120.0, 90.0)], "period string, net_sales_excl_vat double, gross_profit double, ebitda double")
    with pytest.raises(ck.CheckFailed):
        jobs.reconcile_to_finance(spark, chain, controls)


def test_trading_gaps_list_the_open_month_without_sales(spark, tmp_path):
    assert jobs.trading_gaps(spark, write_fixture(spark, str(tmp_path / "whole"))).count() == 0
    gaps = jobs.trading_gaps(spark, write_fixture(spark, str(tmp_path / "gap"), [r for r in POS if r[0] != "T6"])).collect()
    assert [r.branch_code for r in gaps] == ["ST02"]


def test_a_merge_keeps_each_line_once_with_its_own_file(spark, tmp_path):
    # Made up: a sale whose receipt number is missing, which equals no key by `=`.
    unnumbered = (None, "1", "2025-03-03 15:00:00", "ST02", "C2", "M1", "1", "115.00", "0.00", "Card", "SALE", "a")
    chain = write_fixture(spark, str(tmp_path / "chain"), [*POS, unnumbered])
    raw = spark.read.parquet(os.path.join(chain, "pos_lines.parquet"))
    costs = stage_costs(spark.read.parquet(os.path.join(chain, "item_cost_history.parquet")))
    root = str(tmp_path / "state")
    incremental.initialise(spark, raw.filter("source_file <> 'b'"), costs, root)
    merged = incremental.merge_extract(spark, raw.filter("source_file = 'b'"), root)
    assert {(r.txn_id, r.source_file) for r in merged.collect()} == {("T1", "a"), (None, "a"), ("T2", "b"), ("T3", "b"), ("T6", "b")}


def test_only_lines_with_copies_are_moved_to_find_the_kept_one(spark, monkeypatch):
    lines = spark.range(0, 100, 1, 4).select(
        (F.col("id") % 90).cast("string").alias("txn_id"), F.lit(1).alias("line_no"), F.col("id").cast("string").alias("source_file"),
        F.spark_partition_id().alias("part"))
    kept = st.dedupe_by_priority(lines)
    rows = kept.withColumn("now", F.spark_partition_id()).collect()
    assert len(rows) == 90 and all(r.part == r.now for r in rows if int(r.txn_id) >= 10)
    monkeypatch.setattr(st, "REPEATED_KEYS", 0)
    assert sorted(map(tuple, st.dedupe_by_priority(lines).collect())) == sorted(map(tuple, kept.collect()))
