"""Restate the sales fact when new or late item costs arrive.

State lives in one folder: the sales fact partitioned by `txn_date`, and a log
that names the current cost rows. An update compares the old and the new
validity intervals of each item, so that only the dates on which a cost really
changed are read and rewritten. Their new lines are written beside the fact
first and logged; then the dates are replaced; then the update is logged as
done. An update that was stopped in between is finished by the next one, and
the same cost rows arriving again change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.config import DEFAULT, Settings
from storemart.operators.model import FACT_SALES_COLUMNS, MONEY, fact_sales, join_effective
from storemart.operators.stage import derive_amounts, to_validity_intervals

COST = ["item_code", "effective_from", "unit_cost_excl"]
LINE = ["txn_id", "line_no", "txn_ts", "txn_date", "branch_code", "cashier", "item_code", "qty", "unit_price_incl", "discount_incl", "payment_type", "txn_type"]
LOG = "version int, costs string, lines string, done boolean"


def changed_intervals(old: DataFrame, new: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Where two cost histories differ: item, [effective_from, effective_to), `old_unit_cost` and `new_unit_cost`.

    Both hold from each start to the next, so their starts together cut an
    item's time into pieces with one old and one new cost each. A missing
    cost is NULL.
    """
    def starts(costs: DataFrame, name: str) -> DataFrame:
        # Of several costs from one day, the highest holds.
        return costs.groupBy("item_code", "effective_from").agg(F.struct(F.max("unit_cost_excl").alias("cost")).alias(name))

    by_time = Window.partitionBy("item_code").orderBy("effective_from")
    both = starts(old, "_old").join(starts(new, "_new"), ["item_code", "effective_from"], "full")
    pieces = both.select(
        "item_code", "effective_from", F.coalesce(F.lead("effective_from").over(by_time), F.lit(s.open_end)).alias("effective_to"),
        F.last("_old", True).over(by_time)["cost"].alias("old_unit_cost"), F.last("_new", True).over(by_time)["cost"].alias("new_unit_cost"),
    )
    return pieces.filter(~F.col("old_unit_cost").eqNullSafe(F.col("new_unit_cost")))


def _log(spark: SparkSession, root: str, *entry) -> None:
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _by_date(facts: DataFrame) -> DataFrame:
    """Each date's lines together, so that a date gets few files and no task sorts or opens all dates."""
    return facts.hint("rebalance", "txn_date")


def _replace_dates(spark: SparkSession, root: str, lines: str) -> None:
    prepared = _by_date(spark.read.parquet(f"{root}/{lines}"))
    prepared.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("txn_date").parquet(f"{root}/fact_sales")


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/fact_sales").select(*FACT_SALES_COLUMNS)


def initialise(spark: SparkSession, sales: DataFrame, costs: DataFrame, root: str, s: Settings = DEFAULT) -> None:
    """Build the state from staged trade lines and the cost intervals known so far.

    Amounts follow from quantity, price and discount, so they are derived after the lines have moved to their dates.
    """
    name = f"costs/{uuid.uuid4().hex}"
    costs.select(*COST).write.parquet(f"{root}/{name}")
    lines = derive_amounts(_by_date(sales.select(*LINE)), s)
    fact_sales(lines, costs).write.mode("overwrite").partitionBy("txn_date").parquet(f"{root}/fact_sales")
    _log(spark, root, 0, name, None, True)


def update_costs(spark: SparkSession, arrived: DataFrame, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Take in cost rows and restate the lines they affect.

    Returns one row per restated line: its old and new unit cost, and by how
    much its gross profit changed.
    """
    version, name, lines, done = spark.read.schema(LOG).parquet(f"{root}/log").orderBy(F.desc("version"), F.desc("done")).first()
    if not done:
        _replace_dates(spark, root, lines)
        _log(spark, root, version, name, lines, True)
    known = spark.read.parquet(f"{root}/{name}")
    run = uuid.uuid4().hex
    known.unionByName(arrived.select(*COST)).distinct().write.parquet(f"{root}/costs/{run}")
    merged = spark.read.parquet(f"{root}/costs/{run}")
    intervals = to_validity_intervals(merged, ("item_code",), "effective_from", "unit_cost_excl", open_end=s.open_end)
    differing = changed_intervals(known, intervals, s)
    first, last = differing.agg(F.min("effective_from"), F.max("effective_to")).first()
    facts = current_fact(spark, root).filter(F.lit(False) if first is None else (F.col("txn_date") >= first) & (F.col("txn_date") < last))
    changed = join_effective(facts, differing.withColumn("_changed", F.lit(True)), "item_code", "txn_date").filter("_changed")
    change = F.col("qty") * (F.col("old_unit_cost") - F.col("new_unit_cost"))
    changed.select(
        "txn_id", "line_no", "txn_date", "branch_code", "item_code", "qty", "old_unit_cost", "new_unit_cost", change.cast(MONEY).alias("gross_profit_change"),
    ).write.parquet(f"{root}/changes/{run}")
    changes = spark.read.parquet(f"{root}/changes/{run}")
    days = [row.txn_date for row in changes.select("txn_date").distinct().collect()]
    if days:
        restated = fact_sales(facts.filter(F.col("txn_date").isin(days)).drop("unit_cost_excl"), intervals)
        restated.write.parquet(f"{root}/lines/{run}")
        _log(spark, root, version + 1, f"costs/{run}", f"lines/{run}", False)
        _replace_dates(spark, root, f"lines/{run}")
    _log(spark, root, version + 1, f"costs/{run}", f"lines/{run}" if days else None, True)
    return changes
