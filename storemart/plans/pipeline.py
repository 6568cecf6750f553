"""The end-to-end batch pipeline: land, stage, model, check, publish.

Every layer is written to a run folder of its own and read back, which cuts the
lineage between steps (a lost executor recomputes from the last written
layer, not from the raw extracts) and lets each gate read small, typed
tables. Gates stop the run by raising `CheckFailed`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings
from storemart.operators import checks as ck
from storemart.operators import stage as st
from storemart.operators.frames import union_all
from storemart.operators.model import STAR_TABLES, Staged, Star, build_star, stage_all
from storemart.sources.layers import current_run, make_current, new_run, read_layer, write_layer
from storemart.sources.raw import RAW_TABLES, Raw

STAGED_TABLES = ("stg_branches", "stg_items", "stg_item_costs", "stg_accounts", "stg_ledger", "stg_budget")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: raw, staged and star layers plus published runs."""

    root: str

    def layer(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


# ---------------------------------------------------------------- landing


def with_lineage(df: DataFrame, source: str | None, loaded_at: datetime) -> DataFrame:
    """Every column as text, plus `source_file` (kept when present) and `loaded_at`."""
    cols = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns if c not in ("source_file", "loaded_at")]
    src = F.col("source_file").cast("string") if "source_file" in df.columns else F.lit(source)
    return df.select(*cols, src.alias("source_file"), F.lit(loaded_at).cast("timestamp").alias("loaded_at"))


def land_raw(raw: Raw, wh: Warehouse, loaded_at: datetime) -> None:
    """Write the raw layer for all extracts by full replacement."""
    tables = {name: with_lineage(df, name, loaded_at) for name, df in raw.tables().items()}
    write_layer(tables, wh.layer("raw"))


def landing_audit(raw: Raw, landed: dict[str, DataFrame]) -> DataFrame:
    """Rows in each source against rows landed for it; a source on one side only still gets a row."""
    def counts(tables: dict[str, DataFrame], col: str) -> DataFrame:
        parts = []
        for name, df in tables.items():
            key = F.col("source_file") if name == "pos_lines" else F.lit(name)
            parts.append(df.groupBy(key.alias("source")).agg(F.count(F.lit(1)).alias(col)))
        return union_all(parts)

    src = counts(raw.tables(), "source_rows")
    got = counts(landed, "landed_rows")
    joined = src.join(got, "source", "full")
    return joined.select(
        "source",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
    ).withColumn("matches", F.col("source_rows") == F.col("landed_rows"))


def land_and_audit(spark: SparkSession, raw: Raw, wh: Warehouse, loaded_at: datetime) -> tuple[Raw, DataFrame]:
    land_raw(raw, wh, loaded_at)
    landed = read_layer(spark, wh.layer("raw"), RAW_TABLES)
    audit = landing_audit(raw, landed)
    rows = audit.collect()
    bad = [r["source"] for r in rows if not r["matches"]]
    if bad:
        raise ck.CheckFailed(f"landing audit failed for {', '.join(map(str, bad))}", rows)
    return Raw(**landed), audit


# ---------------------------------------------------------------- staging


def budget_month_range(raw_budget: DataFrame):
    months = [st.month_label_date(c) for c in st.month_columns(raw_budget)]
    return (min(months), max(months)) if months else (None, None)


def stop_at_first_failure(results: DataFrame, name_col: str, what: str) -> list:
    rows = results.collect()
    for r in rows:
        if not r["passed"]:
            raise ck.CheckFailed(f"{what} stopped at {r[name_col]} ({r['violations']} violations)", rows)
    return rows


def write_lines(spark: SparkSession, lines: DataFrame, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Write staged till lines by full replacement and read them back.

    Sales, voids and unexplained lines are tables of their own in folders of
    `stg_pos_lines`, so that no line is written twice.
    """
    parts = {"sales": st.sales_lines(lines, s), "voids": st.void_lines(lines, s), "unexplained": st.unexplained_lines(lines, s)}
    write_layer({f"stg_pos_lines/kind={kind}": part for kind, part in parts.items()}, root)
    return read_lines(spark, root)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_layer(spark, root, ["stg_pos_lines"])["stg_pos_lines"].drop("kind")


def stage_layer(spark: SparkSession, raw: Raw, wh: Warehouse, s: Settings = DEFAULT, repeated: DataFrame | None = None) -> Staged:
    """Clean the till lines once, run the staging gate on the written copy, and name the staged layer current when it passes.

    `repeated` are the `repeated_line_keys` of the raw lines if they are known.
    """
    run = new_run(wh.layer("staged"))
    pos = write_lines(spark, st.stage_pos_lines(raw.pos_lines, s, repeated), run, s)
    staged = stage_all(raw, s, pos)
    first, last = budget_month_range(raw.budget_wide)
    gate = ck.staging_stop_checks(raw.pos_lines, staged, first, last, s)
    stop_at_first_failure(gate, "check_name", "staging gate")
    write_layer({
        "stg_branches": staged.branches,
        "stg_items": staged.items,
        "stg_item_costs": staged.item_costs,
        "stg_accounts": staged.accounts,
        "stg_ledger": staged.ledger,
        "stg_budget": staged.budget,
    }, run)
    make_current(spark, wh.layer("staged"), run)
    return read_staged(spark, run)


def read_staged(spark: SparkSession, run: str) -> Staged:
    t = read_layer(spark, run, STAGED_TABLES)
    return Staged(
        pos_lines=read_lines(spark, run), branches=t["stg_branches"], items=t["stg_items"], item_costs=t["stg_item_costs"],
        accounts=t["stg_accounts"], ledger=t["stg_ledger"], budget=t["stg_budget"],
    )


# ---------------------------------------------------------------- modelling


def star_layer(spark: SparkSession, staged: Staged, raw: Raw, wh: Warehouse, s: Settings = DEFAULT) -> Star:
    """Write all eight tables, run the model gate on them, and name them current when it passes."""
    run = new_run(wh.layer("star"))
    write_layer(build_star(staged, s).tables(), run)
    star = read_star(spark, run)
    gate = ck.model_stop_checks(star, st.sales_lines(staged.pos_lines, s), raw.gl_ledger, s)
    stop_at_first_failure(gate, "check_name", "model gate")
    make_current(spark, wh.layer("star"), run)
    return star


def read_star(spark: SparkSession, root: str) -> Star:
    return Star(**read_layer(spark, root, STAR_TABLES))


def star_row_counts(star: Star) -> DataFrame:
    return union_all([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in star.tables().items()
    ])


# ---------------------------------------------------------------- publishing


def published_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the currently published run, or None when nothing was published."""
    return current_run(spark, target)


def read_published(spark: SparkSession, target: str) -> Star:
    run = published_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"nothing published under {target}")
    return read_star(spark, run)


def verify_export(built: Star, published: Star, s: Settings = DEFAULT) -> DataFrame:
    """Row counts per table plus Sales and GP at two decimals, built against published.

    Amounts are exact decimal sums from which VAT is taken once, so that they
    don't depend on the order of the lines.
    """
    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("v"))

    parts = []
    for name in STAR_TABLES:
        e = count(built.tables()[name]).withColumnRenamed("v", "expected")
        a = count(published.tables()[name]).withColumnRenamed("v", "actual")
        parts.append(union_all([e, a], allow_missing=True).agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
                     .select(F.lit(name).alias("check_name"), "expected", "actual"))
    net = F.sum("net_incl").cast("decimal(28,6)") / F.lit(1 + s.vat_rate)
    for check, amount in (("sales", net), ("gross_profit", net - F.sum("cost_of_sales_excl"))):
        e, a = (star.fact_sales.agg(F.round(amount, 2).cast("decimal(38,2)").alias(name)) for star, name in ((built, "expected"), (published, "actual")))
        parts.append(union_all([e, a], allow_missing=True).agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
                     .select(F.lit(check).alias("check_name"), "expected", "actual"))
    return union_all(parts).withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))


def publish_marts(spark: SparkSession, star: Star, final_checks: DataFrame, target: str) -> DataFrame:
    """Publish the eight star tables only when every final check passed.

    The tables go to a new run folder; only after they are written and read
    back correctly is it named current. A failed check or
    a failed verification leaves the previous run untouched and current.
    """
    ck.raise_on_failure(final_checks, "final checks", "check_name")
    run_dir = new_run(target)
    write_layer(star.tables(), run_dir)
    published = read_star(spark, run_dir)
    verification = verify_export(star, published)
    rows = verification.collect()
    if not all(r["ok"] for r in rows):
        raise ck.CheckFailed("published copy differs from the built tables", rows)
    make_current(spark, target, run_dir)
    built = star_row_counts(star).withColumnRenamed("row_count", "built_rows")
    got = star_row_counts(published).withColumnRenamed("row_count", "published_rows")
    return built.join(got, "table_name").withColumn("matches", F.col("built_rows") == F.col("published_rows"))
