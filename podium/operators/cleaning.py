"""Silver cleaning: text normalisation, weight repair, measure checks and row dedupe.

All transforms are single projections or filters over built-in expressions, so Catalyst fuses
them into one whole-stage-codegen span with the scan; only ``dedupe`` shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.dates import parse_compact_date
from podium.functions.numbers import decimal_number, weight_kg
from podium.functions.text import clean_string


def clean_text(df: DataFrame) -> DataFrame:
    """Lower-case and strip U+0020 spaces in every string column; other columns untouched.

    Columns keep their order. One ``select`` instead of one projection per column keeps
    analysis cheap on wide tables.
    """
    return df.select(
        *(
            clean_string(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        )
    )


def repair_weight(df: DataFrame, columns: Iterable[str] = ("weight",)) -> DataFrame:
    """Replace each named text measure by ``weight_kg`` in place; a no-op for absent columns.

    A column that is already numeric is only cast to double, so the step is idempotent.
    """
    targets = {c for c in columns if c in df.columns}
    if not targets:
        return df
    out = []
    for f in df.schema.fields:
        if f.name in targets:
            expr = weight_kg(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("double")
            out.append(expr.alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def dedupe(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, nulls counting as equal.

    Spark plans this as a partial aggregate before the shuffle, so a group of copies holding a
    large share of the rows collapses map-side instead of landing in one task.
    """
    return df.dropDuplicates()


def refine(df: DataFrame) -> DataFrame:
    """Bronze to silver: clean every text column, repair the weight, then drop identical rows."""
    return dedupe(repair_weight(clean_text(df)))


def measure_ok(col: str) -> F.Column:
    """The measure reads as a decimal number that is not NaN and is greater than 0."""
    v = decimal_number(col)
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def valid_measures(df: DataFrame, columns: Iterable[str] = ("height", "weight")) -> DataFrame:
    """Rows whose named measures all read as positive numbers; columns stay as they are."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & measure_ok(c)
    return df.filter(cond)


def cast_measures(df: DataFrame, columns: Iterable[str] = ("height", "weight")) -> DataFrame:
    """Replace the named text measures by doubles in place (null where not a number)."""
    targets = set(columns)
    return df.select(
        *(decimal_number(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns)
    )


def prepare_dimension(bio: DataFrame) -> DataFrame:
    """Biographies fit for the streaming join.

    Keeps rows whose height and weight are usable positive numbers, parses the compact birth
    date, types both measures as doubles and renames the NOC so it cannot clash with the
    result row's own ``country_noc``. No text cleaning happens here.
    """
    kept = valid_measures(bio)
    return kept.select(
        "athlete_id",
        "name",
        "sex",
        parse_compact_date("born").alias("born"),
        decimal_number("height").alias("height"),
        decimal_number("weight").alias("weight"),
        "country",
        F.col("country_noc").alias("athlete_country_noc"),
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Take the schema's columns by name and convert them to its types.

    A missing column is an error; extra columns are dropped. Conversions use ``try_cast`` so
    one bad value becomes null instead of failing the job.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing canonical columns: {', '.join(missing)}")
    return df.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields))
