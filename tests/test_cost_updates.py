"""Late and new item costs restate only the lines they affect."""

import datetime as dt
from decimal import Decimal

import pytest

from storemart.operators.stage import sales_lines, stage_costs
from storemart.plans import cost_updates, jobs
from tests.fixture import write_fixture

COSTS = "item_code string, effective_from string, unit_cost_excl string"


def fact_rows(df):
    return sorted(map(tuple, df.select("txn_id", "line_no", "txn_date", "qty", "unit_cost_excl", "cost_of_sales_excl", "gross_profit").collect()))


@pytest.fixture
def state(spark, tmp_path):
    """The fixture chain, knowing only the meal's first cost and no cost of the drink."""
    chain, root = write_fixture(spark, str(tmp_path / "chain")), str(tmp_path / "state")
    known = stage_costs(spark.createDataFrame([("M1", "2024-03-01", "40.00")], COSTS))
    cost_updates.initialise(spark, sales_lines(jobs.staged_lines(spark, chain)), known, root)
    return chain, root


def test_lines_are_restated_once(spark, state):
    chain, root = state
    rest = stage_costs(spark.createDataFrame([("M1", "2025-03-01", "50.00"), ("D1", "2024-03-01", "8.00")], COSTS))
    changes = {(r.txn_id, r.line_no): (r.old_unit_cost, r.new_unit_cost, r.gross_profit_change) for r in cost_updates.update_costs(spark, rest, root).collect()}
    meal, drink = (Decimal("40.00"), Decimal("50.00"), Decimal("-10.00")), (None, Decimal("8.00"), None)
    assert changes == {("T2", 1): meal, ("T6", 1): meal, ("T2", 2): drink, ("T3", 1): drink}
    whole = fact_rows(jobs.build_fact_sales(spark, chain))
    assert fact_rows(cost_updates.current_fact(spark, root)) == whole
    assert cost_updates.update_costs(spark, rest, root).count() == 0
    assert fact_rows(cost_updates.current_fact(spark, root)) == whole


def test_a_late_cost_changes_only_its_own_days(spark, state):
    _, root = state
    late = stage_costs(spark.createDataFrame([("M1", "2025-03-02", "45.00"), ("M1", "2025-03-04", "40.00")], COSTS))
    changes = cost_updates.update_costs(spark, late, root).collect()
    assert [(r.txn_id, r.txn_date, r.gross_profit_change) for r in changes] == [("T6", dt.date(2025, 3, 3), Decimal("-5.00"))]
    # A further row that repeats the cost in force changes no line.
    same = stage_costs(spark.createDataFrame([("M1", "2025-03-03", "45.00")], COSTS))
    assert cost_updates.update_costs(spark, same, root).count() == 0


def test_an_update_that_was_stopped_is_finished_by_the_next(spark, state, monkeypatch):
    chain, root = state
    rest = stage_costs(spark.createDataFrame([("M1", "2025-03-01", "50.00"), ("D1", "2024-03-01", "8.00")], COSTS))
    with monkeypatch.context() as patch:
        patch.setattr(cost_updates, "_replace_dates", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cost_updates.update_costs(spark, rest, root)
    assert cost_updates.update_costs(spark, rest, root).count() == 0
    assert fact_rows(cost_updates.current_fact(spark, root)) == fact_rows(jobs.build_fact_sales(spark, chain))


def test_each_date_of_the_fact_gets_one_file(spark, tmp_path):
    chain, root = write_fixture(spark, str(tmp_path / "chain")), str(tmp_path / "state")
    lines = sales_lines(jobs.staged_lines(spark, chain)).drop("line_no")
    many = lines.crossJoin(spark.range(0, 40, 1, 8).selectExpr("cast(id as int) as line_no")).repartition(8)
    cost_updates.initialise(spark, many, stage_costs(spark.createDataFrame([("M1", "2024-03-01", "40.00")], COSTS)), root)
    files = list((tmp_path / "state" / "fact_sales").glob("txn_date=*/*.parquet"))
    assert len(files) == lines.select("txn_date").distinct().count()
    assert cost_updates.current_fact(spark, root).count() == 40 * lines.count()
