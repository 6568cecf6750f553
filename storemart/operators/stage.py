"""Staging: turn raw text extracts into typed, cleaned tables.

Order matters for till lines: type every column, keep one copy per
(txn_id, line_no), drop the till vendor's test rings, derive the money
columns, then split trade from voids.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.functions import clean_code, clean_upper, excl_vat, money, parse_till_time, to_int
from storemart.operators.frames import spread
from storemart.sources.layers import work_root

MONEY = "decimal(18,2)"
LINE_KEY = ("txn_id", "line_no")
RAW_POS_COLUMNS = (
    "txn_id", "line_no", "txn_datetime", "branch_code", "cashier", "item_code", "qty",
    "unit_price_incl", "discount_incl", "payment_type", "txn_type", "source_file",
)
STAGED_POS_COLUMNS = (
    "txn_id", "line_no", "txn_ts", "txn_date", "branch_code", "cashier", "item_code", "qty",
    "unit_price_incl", "discount_incl", "gross_incl", "net_incl", "gross_sales_excl",
    "discount_excl", "net_sales_excl", "payment_type", "txn_type", "source_file",
)
#: Hashes of repeated keys that may be sent to every executor, 8 bytes each.
REPEATED_KEYS = 8_000_000
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def type_pos_lines(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Give every till column its type and clean the codes; no row is dropped.

    `also` names further columns to keep.

    Numbers are cast strictly, so malformed text stops the job. A time that
    fits neither till format becomes NULL, which `unparsed_timestamps` reports.
    """
    return raw.select(
        F.trim("txn_id").alias("txn_id"),
        to_int(F.trim("line_no")).alias("line_no"),
        parse_till_time("txn_datetime").alias("txn_ts"),
        clean_code("branch_code").alias("branch_code"),
        F.trim("cashier").alias("cashier"),
        clean_upper("item_code").alias("item_code"),
        to_int(F.trim("qty")).alias("qty"),
        money(F.trim("unit_price_incl")).alias("unit_price_incl"),
        money(F.trim("discount_incl")).alias("discount_incl"),
        F.trim("payment_type").alias("payment_type"),
        clean_upper("txn_type").alias("txn_type"),
        F.col("source_file"),
        F.col("txn_datetime").alias("txn_text"),
        *also,
    )


def copy_order(df: DataFrame, keys: tuple[str, ...] = LINE_KEY, first: str = "source_file") -> Window:
    """Window over copies of one key, the copy to keep first.

    The lowest `first` wins; the remaining columns only break ties between
    copies in the same file, so reruns always keep the same row. NULLs sort
    last there, so a complete copy is preferred to one with missing values.
    """
    rest = [c for c in df.columns if c not in keys and c != first]
    return Window.partitionBy(*keys).orderBy(F.col(first).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])


def repeated_keys(df: DataFrame, keys: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Hashes (`_key`) of the keys that occur more than once, written at once; only hashes are shuffled."""
    hashes = spread(df.select(F.xxhash64(*keys).alias("_key")), "_key")
    repeated = hashes.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key")
    path = work_root(df.sparkSession, "repeated_keys", uuid.uuid4().hex)
    repeated.write.parquet(path)
    return df.sparkSession.read.schema("_key long").parquet(path)


def repeated_line_keys(raw: DataFrame) -> DataFrame:
    """`repeated_keys` of raw till lines, for jobs that need them in several steps."""
    return repeated_keys(type_pos_lines(raw))


def split_by_copies(
    df: DataFrame, keys: tuple[str, ...] = LINE_KEY, repeated: DataFrame | None = None
) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose key occurs once, and those that may have copies.

    Only hashes of the keys are shuffled to find those that occur more than
    once; this runs at once, unless `repeated` holds them already. With too
    many of them to send around, the first part is None and the second is
    everything.
    """
    repeated = repeated_keys(df, keys) if repeated is None else repeated
    if repeated.count() > REPEATED_KEYS:
        return None, df
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    single, others = (hashed.join(F.broadcast(repeated), "_key", kind).select(*df.columns) for kind in ("left_anti", "left_semi"))
    return single, others


def first_copies(df: DataFrame, keys: tuple[str, ...] = LINE_KEY, first: str = "source_file") -> DataFrame:
    """One row per key, the first in `copy_order`; all rows are sorted."""
    w = copy_order(df, keys, first)
    return df.withColumn("_copy_no", F.row_number().over(w)).filter(F.col("_copy_no") == 1).drop("_copy_no")


def dedupe_by_priority(
    df: DataFrame, keys: tuple[str, ...] = LINE_KEY, first: str = "source_file", repeated: DataFrame | None = None
) -> DataFrame:
    """One row per key: the copy from the lowest `first` value.

    Rows without copies stay where they are, and only the others are sorted.
    """
    single, others = split_by_copies(df, keys, repeated)
    kept = first_copies(others, keys, first)
    return kept if single is None else single.union(kept)


def is_test_line(s: Settings = DEFAULT) -> Column:
    """Test rings: cashier NULL or exactly the vendor's test code (after trimming)."""
    return F.col("cashier").isNull() | (F.col("cashier") == F.lit(s.test_cashier))


def derive_amounts(df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Exact incl-VAT line amounts plus per-line excl-VAT doubles.

    Refunds carry negative qty and discount, so they come out negative.
    Measures sum the exact decimals and remove VAT once; the per-line doubles
    are for consumers that look at single lines.
    """
    gross = (F.col("qty") * F.col("unit_price_incl")).cast(MONEY)
    return (
        df.withColumn("txn_date", F.to_date("txn_ts"))
        .withColumn("gross_incl", gross)
        .withColumn("net_incl", (F.col("gross_incl") - F.col("discount_incl")).cast(MONEY))
        .withColumn("gross_sales_excl", excl_vat("gross_incl", s))
        .withColumn("discount_excl", excl_vat("discount_incl", s))
        .withColumn("net_sales_excl", excl_vat("net_incl", s))
    )


def stage_pos_lines(raw: DataFrame, s: Settings = DEFAULT, repeated: DataFrame | None = None) -> DataFrame:
    """Typed, deduplicated till lines of every type, test rings removed; `repeated` are the `repeated_line_keys` if known."""
    typed = type_pos_lines(raw).drop("txn_text")
    kept = dedupe_by_priority(typed, repeated=repeated)
    return derive_amounts(kept.filter(~is_test_line(s)), s).select(*STAGED_POS_COLUMNS)


def sales_lines(staged: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Trade lines: SALE and REFUND."""
    return staged.filter(F.col("txn_type").isin(*s.sale_types))


def void_lines(staged: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Cancelled lines, kept apart from trade."""
    return staged.filter(F.col("txn_type") == F.lit(s.void_type))


def unexplained_lines(staged: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lines that are neither trade nor cancelled."""
    return staged.filter(F.col("txn_type").isNull() | ~F.col("txn_type").isin(s.void_type, *s.sale_types))


def stage_branches(raw: DataFrame) -> DataFrame:
    """Typed store master; an empty close date stays NULL (still open)."""
    return raw.select(
        clean_code("branch_code").alias("branch_code"),
        F.trim("branch_name").alias("branch_name"),
        F.trim("region").alias("region"),
        F.trim("ownership").alias("ownership"),
        F.to_date(F.nullif(F.trim("open_date"), F.lit("")), "yyyy-MM-dd").alias("open_date"),
        F.to_date(F.nullif(F.trim("close_date"), F.lit("")), "yyyy-MM-dd").alias("close_date"),
        to_int(F.trim("tills")).alias("tills"),
    )


def latest_till_price(staged: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Latest price rung per item on SALE lines; a tie on time goes to the higher price.

    Each price's last time comes first, because the greatest pair of time and
    price alone would make Spark sort all lines.
    """
    latest = F.max(F.struct(F.col("txn_ts"), F.col("unit_price_incl")))
    return (
        staged.filter(F.col("txn_type") == F.lit(s.sale_type))
        .groupBy("item_code", "unit_price_incl")
        .agg(F.max("txn_ts").alias("txn_ts"))
        .groupBy("item_code")
        .agg(latest.alias("_latest"))
        .select(
            "item_code",
            F.col("_latest.unit_price_incl").alias("latest_price"),
            F.col("_latest.txn_ts").alias("last_seen"),
        )
    )


def stage_items(raw: DataFrame, till_prices: DataFrame) -> DataFrame:
    """Cleaned catalogue with one row per item code.

    Category keeps a capital first letter only, so `SIDES`, ` sides ` and
    `Sides` agree. Where a code repeats, the row whose list price equals the
    latest till price wins; with no match or several, the higher list price.
    """
    category = F.trim("category")
    items = raw.select(
        clean_upper("item_code").alias("item_code"),
        F.trim("description").alias("description"),
        F.concat(F.upper(F.substring(category, 1, 1)), F.lower(F.substring(category, 2, 1 << 30))).alias("category"),
        money(F.trim("list_price_incl")).alias("list_price_incl"),
        (F.trim("active") == F.lit("Y")).alias("is_active"),
    )
    matched = items.join(till_prices.select("item_code", "latest_price"), "item_code", "left").withColumn(
        "_match", F.coalesce(F.col("list_price_incl") == F.col("latest_price"), F.lit(False))
    )
    w = Window.partitionBy("item_code").orderBy(
        F.col("_match").desc(),
        F.col("list_price_incl").desc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("is_active").desc_nulls_last(),
    )
    return (
        matched.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("item_code", "description", "category", "list_price_incl", "is_active")
    )


def to_validity_intervals(
    df: DataFrame, keys: tuple[str, ...], start: str, tiebreak: str, end: str = "effective_to", open_end: date = DEFAULT.open_end
) -> DataFrame:
    """Each row holds from `start` up to the next start of the same key (exclusive).

    Rows that share a start are ordered by `tiebreak`, so the higher value is
    the later one and the lower one gets an empty interval.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc(), F.col(tiebreak).asc_nulls_first())
    return df.withColumn(end, F.coalesce(F.lead(start).over(w), F.lit(open_end)))


def stage_costs(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Item cost history as validity intervals [effective_from, effective_to)."""
    typed = raw.select(
        clean_upper("item_code").alias("item_code"),
        F.to_date(F.trim("effective_from"), "yyyy-MM-dd").alias("effective_from"),
        money(F.trim("unit_cost_excl")).alias("unit_cost_excl"),
    )
    return to_validity_intervals(typed, ("item_code",), "effective_from", "unit_cost_excl", open_end=s.open_end).select(
        "item_code", "effective_from", "effective_to", "unit_cost_excl"
    )


def stage_accounts(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Chart of accounts; EBITDA membership comes from the P&L group, not the code range."""
    return raw.select(
        F.trim("account_code").alias("account_code"),
        F.trim("account_name").alias("account_name"),
        F.trim("pl_group").alias("pl_group"),
        (F.trim("pl_group") == F.lit(s.ebitda_group)).alias("is_in_ebitda"),
    )


def stage_ledger(raw: DataFrame) -> DataFrame:
    """One typed row per posting. Credits stay, and repeated postings all count."""
    return raw.select(
        F.to_date(F.trim("period"), "yyyy/MM").alias("month_start"),
        clean_code("branch_code").alias("branch_code"),
        F.trim("account_code").alias("account_code"),
        money(F.trim("amount_excl")).alias("amount_excl"),
    )


def month_columns(df: DataFrame, ids: tuple[str, ...] = ("branch", "measure")) -> list[str]:
    """The wide budget's month columns: every column that is not an identifier or lineage."""
    skip = {*ids, "source_file", "loaded_at"}
    return [c for c in df.columns if c not in skip]


def month_label_date(label: str, century: int = 2000) -> date:
    """`mar_24` -> 2024-03-01 (lower-case English abbreviation, two-digit year)."""
    abbr, yy = label.strip().lower().split("_")
    return date(century + int(yy), MONTH_ABBREVIATIONS.index(abbr) + 1, 1)


def unpivot_budget(raw: DataFrame, ids: tuple[str, ...] = ("branch", "measure")) -> DataFrame:
    """Wide budget to one row per store, month and measure; empty cells give no row.

    The month columns are discovered from the table, and each label becomes a
    date literal, so the unpivot is a single narrow projection.
    """
    months = month_columns(raw, ids)
    cells = F.array(
        *[F.struct(F.lit(month_label_date(c)).alias("month_start"), F.col(f"`{c}`").alias("amount")) for c in months]
    )
    long = raw.select(*ids, F.inline(cells))
    amount = F.nullif(F.trim("amount"), F.lit(""))
    return long.filter(amount.isNotNull()).select(
        clean_code(ids[0]).alias("branch_code"),
        "month_start",
        F.trim(ids[1]).alias("measure"),
        money(amount).alias("budget_amount"),
    )
