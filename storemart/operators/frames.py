"""Small helpers for combining DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups by a key that hardly repeats; their hash tables stay near 100 MB.
ROWS_TO_GROUP = 500_000


def union_all(dfs: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Rows with equal keys in one partition, in as many partitions as the number of rows asks for.

    It goes before a grouping by a key that hardly repeats. Grouping alone would
    first build a hash table of a whole file split, which shrinks nothing and
    spills. `rows` is the number of rows if it is known already.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(1 + rows // ROWS_TO_GROUP, *keys)


def side_by_side(*dfs: DataFrame) -> DataFrame:
    """Put one-row aggregates next to each other without a cartesian join.

    Each input contributes its own columns; the union has one row per input,
    and `max` over each column picks the single non-NULL value.
    """
    cols: list[str] = []
    for df in dfs:
        cols += [c for c in df.columns if c not in cols]
    return union_all(list(dfs), allow_missing=True).agg(*[F.max(c).alias(c) for c in cols])
