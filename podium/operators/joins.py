"""Joins of the fact table with the biography dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and Spark plans a shuffle join, so a side
    that grows with the data can never be shipped whole to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str = "athlete_id",
    rename: dict[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Inner equi-join of fact rows with dimension rows of equal key.

    Null keys never match, rows without a partner drop out and several dimension rows for one
    key multiply the fact row. ``rename`` renames dimension columns first (to avoid clashes),
    ``columns`` narrows the dimension. The key appears once, first.

    The join strategy is left to Spark: adaptive execution broadcasts the dimension when its
    runtime size is small and otherwise sort-merge joins, splitting skewed key partitions.
    """
    if rename:
        for old, new in rename.items():
            dim = dim.withColumnRenamed(old, new)
    if columns is not None:
        dim = dim.select(on, *[c for c in columns if c != on])
    return fact.join(dim, on=on, how="inner")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns where null equals null; the key columns appear once, from ``left``."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in on])
