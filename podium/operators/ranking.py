"""Competition ranking ("1, 2, 2, 4") with ties kept at the cut.

A window over all rows of a partition would put every athlete of a sport, or of the whole
table, into one task. Ranking needs only how many rows sit at each distinct ordering key, so
the rows are first counted per (partition, key), the small key table is ranked with a window,
and the rows are joined back to their key's rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import null_safe_join


def competition_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_desc: Sequence[str],
    top: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows in the partition with a strictly greater key.

    Keys compare lexicographically by ``order_desc``, all descending. With ``top`` only rows of
    rank at most ``top`` are kept, so rows tied at the cut all stay.
    """
    keys = df.groupBy(*partition_by, *order_desc).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).desc() for c in order_desc])
    before = F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    keys = keys.withColumn(rank_col, (F.coalesce(before, F.lit(0)) + 1).cast("int")).drop("__c")
    if top is not None:
        keys = keys.filter(F.col(rank_col) <= top)
    return null_safe_join(df, keys, [*partition_by, *order_desc])
