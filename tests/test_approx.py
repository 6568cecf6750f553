"""Approximate monitors against exact answers computed by brute force on the same lines."""

import os

import pytest
from pyspark.sql import functions as F

from storemart.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_transactions_within_two_percent(spark, folder):
    approx = {(r.branch_code, r.month_start): r.transactions for r in jobs.approx_transactions_by_branch_month(spark, folder).collect()}
    fs = jobs.build_fact_sales(spark, folder).filter(F.col("txn_type") == "SALE")
    exact = {
        (r.branch_code, r.month_start): r.n
        for r in fs.groupBy("branch_code", F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.count_distinct("txn_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_ticket_quantiles_rank_within_one_percent(spark, folder):
    fs = jobs.build_fact_sales(spark, folder).filter(F.col("txn_type") == "SALE")
    tickets = fs.groupBy("branch_code", "txn_id").agg((F.sum("net_incl").cast("double") / 1.15).alias("t"))
    by_store: dict[str, list[float]] = {}
    for r in tickets.collect():
        by_store.setdefault(r.branch_code, []).append(r.t)
    for r in jobs.approx_ticket_quantiles(spark, folder).collect():
        values = sorted(by_store[r.branch_code])
        n = len(values)
        assert r.tickets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (r.branch_code, q, v)
