"""Profiling: questions asked of the raw extracts before and while cleaning them.

Every operator reads raw text (or the staged lines where stated) and returns a
small summary; none of them changes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.functions import clean_code, clean_upper, fiscal_year_no, parse_till_time, ratio
from storemart.operators import stage as st
from storemart.operators.frames import side_by_side

RAW_POS_COLUMNS = st.RAW_POS_COLUMNS


def rows_per_source(raw_pos: DataFrame) -> DataFrame:
    return raw_pos.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))


def branch_code_cardinality(raw_pos: DataFrame) -> DataFrame:
    return raw_pos.agg(
        F.count_distinct("branch_code").alias("raw_codes"),
        F.count_distinct(clean_code("branch_code")).alias("clean_codes"),
    )


def spelling_variants(df: DataFrame, col: str, normalizer=clean_code) -> DataFrame:
    """Each raw spelling of a code with its cleaned form, shown in brackets so spaces show."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            normalizer("raw_code").alias("clean_code"),
            "raw_code",
            F.concat(F.lit("["), F.col("raw_code"), F.lit("]")).alias("shown"),
            "lines",
        )
    )


def _value_incl(qty: str = "qty", price: str = "unit_price_incl", discount: str = "discount_incl"):
    q = F.trim(qty).cast("int")
    p = F.trim(price).cast("decimal(18,2)")
    d = F.trim(discount).cast("decimal(18,2)")
    return (q * p).cast("decimal(18,2)") - d


def txn_type_profile(raw_pos: DataFrame) -> DataFrame:
    """Lines, quantity range and incl-VAT value per transaction type as written."""
    qty = F.trim("qty").cast("int")
    return raw_pos.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(qty).alias("min_qty"),
        F.max(qty).alias("max_qty"),
        F.sum(_value_incl()).cast("decimal(38,2)").alias("value_incl"),
    )


def rarest_values(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The k values with the fewest rows, ties by value with NULL first."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").asc(), F.col(col).asc_nulls_first())
        .limit(k)
    )


def actor_activity(raw_pos: DataFrame, cashier: str = "TEST", k: int = 8) -> DataFrame:
    """Items one cashier rang most, with the earliest time of day and lowest price (as text)."""
    return (
        raw_pos.filter(F.col("cashier") == F.lit(cashier))
        .groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.date_format(parse_till_time("txn_datetime"), "HH:mm")).alias("earliest_time"),
            F.min("unit_price_incl").alias("lowest_price"),
        )
        .orderBy(F.col("lines").desc(), F.col("item_code").asc())
        .limit(k)
    )


def orphan_codes(raw_pos: DataFrame, item_master: DataFrame) -> DataFrame:
    """Item codes rung at the tills but missing from the catalogue, with raw line counts."""
    rung = raw_pos.select(clean_upper("item_code").alias("item_code")).filter(F.col("item_code").isNotNull())
    known = item_master.select(clean_upper("item_code").alias("item_code"))
    return rung.join(known, "item_code", "left_anti").groupBy("item_code").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_key_rows(raw_pos: DataFrame, keys: tuple[str, ...] = ("txn_id", "line_no")) -> DataFrame:
    """Every row whose key occurs more than once, compared exactly as written.

    Keys are counted with a partial aggregate, and the rows are found by a
    NULL-safe semi join against the repeated keys, so a heavily repeated key
    is split by the join's skew handling rather than sorted in one task.
    """
    repeated = raw_pos.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    r = repeated.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return raw_pos.join(r, cond, "left_semi")


def category_spellings(item_master: DataFrame) -> DataFrame:
    return item_master.groupBy("category").agg(
        F.concat(F.lit("["), F.first("category"), F.lit("]")).alias("shown"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def untrimmed_values(item_master: DataFrame, branches: DataFrame) -> DataFrame:
    """Values with leading or trailing spaces, with the row they sit on."""
    checks = [
        ("item_master", "description", item_master, "item_code"),
        ("item_master", "category", item_master, "item_code"),
        ("branches", "branch_name", branches, "branch_code"),
        ("branches", "region", branches, "branch_code"),
    ]
    parts = [
        df.filter(F.col(col).isNotNull() & (F.col(col) != F.trim(col))).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(key).alias("row_key"), F.col(col).alias("value"),
        )
        for table, col, df, key in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unused_items(item_master: DataFrame, raw_pos: DataFrame) -> DataFrame:
    """Catalogue rows that are inactive or never rung, with their raw line counts."""
    counts = raw_pos.groupBy(clean_upper("item_code").alias("item_code")).agg(F.count(F.lit(1)).alias("lines"))
    items = item_master.select(clean_upper("item_code").alias("item_code"), "description", "active")
    joined = items.join(counts, "item_code", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    return joined.filter(F.coalesce(F.trim("active") != "Y", F.lit(True)) | (F.col("lines") == 0))


def date_formats_by_source(raw_pos: DataFrame) -> DataFrame:
    """Which timestamp text each file uses and the time span it covers."""
    ts = parse_till_time("txn_datetime")
    return (
        raw_pos.select("source_file", "txn_datetime", ts.alias("ts"))
        .groupBy("source_file")
        .agg(
            F.min("txn_datetime").alias("sample"),
            F.min(F.length("txn_datetime")).alias("min_length"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("ts").isNull()).alias("unparsed"),
        )
    )


def key_uniqueness(raw_pos: DataFrame, keys: tuple[str, ...] = ("txn_id", "line_no")) -> DataFrame:
    """Rows, distinct keys, surplus, and rows left by a whole-row DISTINCT without lineage."""
    distinct_keys = raw_pos.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    rows = raw_pos.agg(F.count(F.lit(1)).alias("rows"))
    whole = raw_pos.drop("source_file", "loaded_at").distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    one = side_by_side(rows, distinct_keys, whole)
    return one.select(
        F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("surplus"), F.col("distinct_rows").cast("bigint"),
    )


def duplicate_sources(raw_pos: DataFrame) -> DataFrame:
    d = F.to_date(parse_till_time("txn_datetime"))
    return duplicate_key_rows(raw_pos).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.min(d).alias("first_date"), F.max(d).alias("last_date")
    )


def tax_inclusion_probe(raw_pos: DataFrame, fiscal_year: int, finance: float | None, vat_rate=None, s: Settings = DEFAULT) -> DataFrame:
    """Deduplicated trade with and without VAT beside finance's figure for one fiscal year.

    Test rings are kept: the probe asks only whether till amounts include VAT.
    """
    rate = float(s.vat_rate if vat_rate is None else vat_rate)
    kept = st.dedupe_by_priority(st.type_pos_lines(raw_pos).drop("txn_text"))
    trade = kept.filter(F.col("txn_type").isin(*s.sale_types) & (fiscal_year_no(F.to_date("txn_ts"), s) == fiscal_year))
    value = ((F.col("qty") * F.col("unit_price_incl")).cast("decimal(18,2)") - F.col("discount_incl"))
    return trade.agg(F.sum(value).cast("double").alias("sales_incl")).select(
        "sales_incl",
        (F.col("sales_incl") / F.lit(1 + rate)).alias("sales_excl"),
        F.lit(finance).cast("double").alias("finance"),
    )


def top_discounters(staged: DataFrame, k: int = 4, s: Settings = DEFAULT) -> DataFrame:
    """Stores with the largest discount share of gross on SALE lines."""
    sale = staged.filter(F.col("txn_type") == s.sale_type)
    return (
        sale.groupBy("branch_code")
        .agg(ratio(F.sum("discount_incl"), F.sum("gross_incl")).alias("discount_share"))
        .orderBy(F.col("discount_share").desc_nulls_last(), F.col("branch_code").asc())
        .limit(k)
    )


def price_history(staged: DataFrame, item_code: str) -> DataFrame:
    """Each price one item was sold at, how often, and since when."""
    return (
        staged.filter(F.col("item_code") == F.upper(F.trim(F.lit(item_code))))
        .groupBy("unit_price_incl")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("txn_date").alias("first_date"))
    )


def ledger_by_account(raw_ledger: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    names = raw_accounts.select(F.trim("account_code").alias("account_code"), F.col("account_name"))
    per = raw_ledger.groupBy(F.trim("account_code").alias("account_code")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.trim("amount_excl").cast("decimal(18,2)")).cast("decimal(38,2)").alias("total"),
    )
    return per.join(names, "account_code", "left").select("account_code", "account_name", "postings", "total")


def ledger_range(raw_ledger: DataFrame) -> DataFrame:
    month = F.to_date(F.trim("period"), "yyyy/MM")
    return raw_ledger.agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count_if(F.trim("amount_excl").cast("decimal(18,2)") < 0).alias("negative_postings"),
        F.count(F.lit(1)).alias("postings"),
    )


def negative_ledger_lines(raw_ledger: DataFrame) -> DataFrame:
    return raw_ledger.filter(F.trim("amount_excl").cast("decimal(18,2)") < 0).select(
        "period", "branch_code", "account_code", "amount_excl"
    )


def table_shape(raw_budget: DataFrame, ids: tuple[str, ...] = ("branch", "measure")) -> DataFrame:
    months = len(st.month_columns(raw_budget, ids))
    return raw_budget.agg(
        F.count(F.lit(1)).alias("budget_rows"),
        F.lit(months).cast("int").alias("month_columns"),
        F.count_distinct(F.upper(F.trim(ids[0]))).alias("stores"),
    )


def time_coverage(staged: DataFrame) -> DataFrame:
    return staged.groupBy("branch_code").agg(
        F.count_distinct(F.trunc("txn_date", "month")).alias("months_traded"),
        F.min("txn_ts").alias("first_sale"),
        F.max("txn_ts").alias("last_sale"),
    )




def preview(df: DataFrame, columns: list[str] | None = None, where=None, order_by: list | None = None, n: int = 20) -> DataFrame:
    """A small listing: chosen columns, an optional filter and order, the first n rows."""
    out = df if where is None else df.filter(where)
    if columns:
        out = out.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
