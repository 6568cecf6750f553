"""Questions about margin and baskets that the monthly reports leave open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storemart.config import DEFAULT, Settings
from storemart.functions import excl_vat, shift_year
from storemart.operators.frames import union_all
from storemart.operators.model import MONEY


def gross_profit_bridge(fact_sales: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Why each month's gross profit differs from last year's: volume, price, discount, cost and range.

    Last year's lines are moved forward a year, up to the last sale date. For
    an item sold in both years, the change in units counts at last year's
    profit per unit, and each change per unit counts at this year's units.
    Items sold in one of the years only, or with no units left after refunds,
    are the range effect. The five effects add up to the whole change.
    """
    last = fact_sales.agg(F.max("txn_date").alias("last")).select("last").scalar()
    filled = fact_sales.dropna(subset=["qty", "gross_incl", "discount_incl", "unit_cost_excl"])
    amounts = {"u": "qty", "p": "gross_incl", "d": "discount_incl", "c": "cost_of_sales_excl"}

    def side(lines: DataFrame, mark: str) -> DataFrame:
        by_item = lines.groupBy(F.trunc("txn_date", "month").alias("month_start"), "item_code")
        return by_item.agg(*[F.sum(column).alias(f"{k}{mark}") for k, column in amounts.items()], F.lit(1).alias(f"has{mark}"))

    before = filled.withColumn("txn_date", shift_year("txn_date")).filter(F.col("txn_date") <= last)
    stacked = union_all([side(filled, "1"), side(before, "0")], allow_missing=True)
    items = stacked.groupBy("month_start", "item_code").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in stacked.columns[2:]])
    total = {k: F.col(k).cast("double") if k[0] in "uc" else excl_vat(k, s) for k in items.columns[2:] if not k.startswith("has")}
    now, then = (total[f"p{i}"] - total[f"d{i}"] - total[f"c{i}"] for i in "10")
    both = (F.col("u1") > 0) & (F.col("u0") > 0)

    def changed(k: str) -> Column:
        return total["u1"] * (F.try_divide(total[f"{k}1"], total["u1"]) - F.try_divide(total[f"{k}0"], total["u0"]))

    effects = {
        "volume_effect": (total["u1"] - total["u0"]) * F.try_divide(then, total["u0"]),
        "price_effect": changed("p"), "discount_effect": -changed("d"), "cost_effect": -changed("c"),
    }
    months = items.groupBy("month_start").agg(
        F.max("has1").alias("has1"), F.max("has0").alias("has0"), F.sum(now).alias("gross_profit"), F.sum(then).alias("gp_ly"),
        *[F.sum(F.when(both, effect).otherwise(0.0)).alias(name) for name, effect in effects.items()],
        F.sum(F.when(both, 0.0).otherwise(now - then)).alias("range_effect"),
    )
    names = ["gross_profit", "gp_ly", *effects, "range_effect"]
    return months.filter("has1 > 0 and has0 > 0").select("month_start", *[F.round(c, 2).alias(c) for c in names])


def cost_rise_price_lag(lines: DataFrame, costs: DataFrame, items: list[str] | None = None, s: Settings = DEFAULT) -> DataFrame:
    """For each cost of an item: how long its till price stayed where it was, and what the new cost took meanwhile.

    Till lines are summed to one entry per item and trading day. An item's
    days form one sorted array, as long as the calendar at most, in which each
    cost change looks up the last price before it and the first higher one.
    """
    if items is not None:
        wanted = [item.strip().upper() for item in items]
        lines, costs = lines.filter(F.col("item_code").isin(wanted)), costs.filter(F.col("item_code").isin(wanted))
    price = F.when(F.col("txn_type") == s.sale_type, F.col("unit_price_incl"))
    days = lines.filter(F.col("txn_type").isin(*s.sale_types)).groupBy("item_code", "txn_date").agg(
        F.max(price).alias("top"), F.max(F.when(price.isNotNull(), F.struct("txn_ts", price.alias("price"))))["price"].alias("latest"), F.sum("qty").alias("qty"))
    days = days.filter("txn_date is not null").groupBy("item_code").agg(F.sort_array(F.collect_list(F.struct("txn_date", "top", "latest", "qty"))).alias("days"))
    earlier = Window.partitionBy("item_code").orderBy(F.unix_date("effective_from")).rangeBetween(Window.unboundedPreceding, -1)
    known = costs.withColumn("previous_cost", F.max(F.struct("effective_from", "unit_cost_excl")).over(earlier)["unit_cost_excl"])
    priced = F.filter("days", lambda day: (day["txn_date"] < F.col("effective_from")) & day["latest"].isNotNull())
    found = known.join(days, "item_code", "left").withColumn("price_before", F.try_element_at(priced, F.lit(-1))["latest"])
    raised = F.filter("days", lambda day: (day["txn_date"] >= F.col("effective_from")) & (day["top"] > F.col("price_before")))
    found = found.withColumn("price_raised_on", F.try_element_at(raised, F.lit(1))["txn_date"])
    end = F.least("effective_to", "price_raised_on")
    waiting = F.filter("days", lambda day: (day["txn_date"] >= F.col("effective_from")) & (day["txn_date"] < end))
    units = F.coalesce(F.aggregate(waiting, F.lit(0).cast("long"), lambda total, day: total + F.coalesce(day["qty"], F.lit(0))), F.lit(0))
    return found.select(
        "item_code", "effective_from", "unit_cost_excl", "previous_cost", F.col("price_before").cast(MONEY), "price_raised_on",
        F.datediff("price_raised_on", "effective_from").alias("days_waited"),
        (units * (F.col("unit_cost_excl") - F.col("previous_cost"))).cast(MONEY).alias("extra_cost"),
    )


def items_bought_together(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Pairs of items sold in one transaction, and how much more often than by chance (`lift` above 1).

    Baskets with the same items are counted together before any pair is
    formed, so the pairs grow with the kinds of baskets, not with the sales.
    """
    baskets = lines.filter(F.col("txn_type") == s.sale_type).groupBy("txn_id").agg(F.array_sort(F.collect_set("item_code")).alias("items"))
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    single = kinds.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("baskets"))
    firsts = kinds.select("items", "n", F.posexplode("items").alias("place", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"), "n")
    counted = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("baskets"))
    total = kinds.agg(F.sum("n").alias("n")).select("n").scalar()
    one, two = (single.select(F.col("item").alias(f"item_{i}"), F.col("baskets").alias(f"baskets_{i}")) for i in "ab")
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.join(one, "item_a").join(two, "item_b").select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
