"""Tables that are grouped by a nearly unique key go to as many partitions as they need."""

import re

from pyspark.sql import functions as F

from storemart.operators import checks as ck
from storemart.operators import frames
from storemart.operators import stage as st
from storemart.plans import jobs
from tests import fixture


def test_partitions_follow_the_rows_and_are_not_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_TO_GROUP", 100)
    rows = spark.range(950).select((F.col("id") % 900).alias("key"))
    spread = frames.spread(rows, "key")
    assert spread.rdd.getNumPartitions() == 10
    counted = spread.groupBy("key").count()
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert counted.filter("count = 2").count() == 50


def test_repeated_keys_are_found_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_TO_GROUP", 7)
    lines = spark.range(0, 100, 1, 4).select((F.col("id") % 90).alias("txn_id"), F.lit(None).cast("int").alias("line_no"))
    assert st.repeated_keys(lines).count() == 10


def test_counting_transactions_at_several_grains_never_copies_lines(spark, tmp_path):
    measures = jobs._measures(spark, fixture.write_fixture(spark, str(tmp_path)))
    by = ["fiscal_year_no", "branch_code"]
    found = measures.evaluate(["Transactions"], by, grains=[by, by[:1], []])
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    fine = measures.evaluate(["Transactions"], by).agg(F.sum("Transactions")).first()[0]
    assert found.filter("fiscal_year_no is null").collect()[0]["Transactions"] == fine > 0


def test_the_latest_price_is_found_without_sorting_the_lines(spark):
    lines = spark.sql("""select * from values
        ('A', 5.00, '2025-03-01 10:00:00', 'SALE'), ('A', 7.00, '2025-03-02 10:00:00', 'SALE'), ('A', 6.00, '2025-03-02 10:00:00', 'SALE'),
        ('A', 9.00, '2025-03-03 10:00:00', 'REFUND'), ('B', null, '2025-03-02 10:00:00', 'SALE'), ('B', 3.00, null, 'SALE')
        as t(item_code, price, at, txn_type)""").selectExpr(
        "item_code", "cast(price as decimal(18,2)) as unit_price_incl", "cast(at as timestamp_ntz) as txn_ts", "txn_type")
    found = st.latest_till_price(lines)
    assert {r.item_code: (r.latest_price, r.last_seen.day) for r in found.collect()} == {"A": (7, 2), "B": (None, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w*)Aggregate\(", plan)[-1] == "Hash"


def test_known_repeated_keys_are_not_searched_again(spark, tmp_path, monkeypatch):
    chain = fixture.write_fixture(spark, str(tmp_path))
    raw, star = jobs._raw(spark, chain).pos_lines, jobs._star(spark, chain)
    expected = ck.row_conservation_check(raw, star.fact_sales, star.fact_voids).collect()
    known = st.repeated_line_keys(raw)
    monkeypatch.setattr(st, "repeated_keys", lambda *_: 1 / 0)
    assert ck.row_conservation_check(raw, star.fact_sales, star.fact_voids, repeated=known).collect() == expected
