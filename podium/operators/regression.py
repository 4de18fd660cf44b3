"""Ordinary least squares of one measure on another, per group, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_line(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group: n, slope, intercept and r2 of ``y = intercept + slope * x``.

    Uses Spark's numerically stable central-moment aggregates. Slope and intercept are null
    with fewer than two distinct x values; r2 is also null when every y is equal.
    """
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("__cxy"),
        F.var_pop(x).alias("__vx"),
        F.var_pop(y).alias("__vy"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"),
        (F.min(x) < F.max(x)).alias("__xvar"),
        (F.min(y) < F.max(y)).alias("__yvar"),
    )
    slope = F.when(F.col("__xvar"), F.col("__cxy") / F.col("__vx"))
    intercept = F.col("__my") - slope * F.col("__mx")
    r2 = F.when(F.col("__xvar") & F.col("__yvar"), (F.col("__cxy") * F.col("__cxy")) / (F.col("__vx") * F.col("__vy")))
    return agg.select(group, "n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))
