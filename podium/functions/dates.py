"""Date parsing for compact birth dates and games editions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December; a month is written in full or by its first
# three letters, in any case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

COMPACT_DATE_PATTERN = r"^([0-9]{1,2})([A-Za-z]+)([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(word: Column) -> Column:
    w = F.lower(word)
    expr = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        cond = (w == name) | (w == name[:3])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def parse_compact_date(col: Column | str) -> Column:
    """``4April1949``, ``04apr1949``, ``14Apr1949`` to a date; null for any other form.

    The text must be a 1- or 2-digit day, a month name (full or three letters, any case) and
    a 4-digit year with nothing around or between them. Impossible days give null.
    """
    c = _col(col)
    day = F.regexp_extract(c, COMPACT_DATE_PATTERN, 1)
    month = _month_number(F.regexp_extract(c, COMPACT_DATE_PATTERN, 2))
    year = F.regexp_extract(c, COMPACT_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(c.rlike(COMPACT_DATE_PATTERN) & month.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))


def edition_year(col: Column | str) -> Column:
    """The four digits that open an edition text such as ``1948 Winter Games``, else null."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{4}"), F.substring(c, 1, 4).cast("int"))


def edition_season(col: Column | str) -> Column:
    """'summer' or 'winter' when the edition text contains that word (any case), else null."""
    c = F.lower(_col(col))
    return F.when(c.contains("summer"), F.lit("summer")).when(c.contains("winter"), F.lit("winter"))
