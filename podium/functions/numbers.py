"""Reading numbers out of exported text.

Two different readings exist on purpose:

* ``decimal_number`` reads a measure the way the streaming dimension needs it: surrounding
  white space is ignored, a decimal number gives its value, ``nan`` gives NaN, anything
  else null, numbers too large for a double included. It never fails, whatever the ANSI setting.
* ``weight_kg`` is the silver weight repair: an integer range ``63-70`` becomes its midpoint,
  a plain unsigned number its value, anything else (even with padding) null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Forms of a weight, each matched on the whole text: integer range, unsigned number.
RANGE_PATTERN = r"^[0-9]+-[0-9]+\z"
NUMBER_PATTERN = r"^[0-9]+\.?[0-9]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def decimal_number(col: Column | str, nan: bool = True) -> Column:
    """Text read as a decimal number, white space around it ignored; null if it is not one.

    With ``nan=True`` the text ``nan`` (any case) reads as NaN.
    """
    s = _strip_space(_col(col).cast("string"))
    number = s.try_cast("double")
    value = F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
    if nan:
        value = value.when(F.lower(s) == "nan", F.lit(float("nan")))
    return value


def finite_decimal(col: Column | str) -> Column:
    """Like ``decimal_number`` but NaN is null too: only finite numbers survive."""
    return decimal_number(col, nan=False)


def weight_kg(col: Column | str) -> Column:
    """Silver weight: midpoint of an integer range, value of a plain number, else null.

    Takes text; ``repair_weight`` leaves columns that are numbers already as they are.
    """
    # A plain number is a range whose two ends are the same text.
    ends = F.split(_col(col).cast("string"), "-")
    middle = (F.get(ends, F.lit(0)).try_cast("double") + F.element_at(ends, -1).try_cast("double")) / 2
    return F.when(_col(col).cast("string").rlike(f"{RANGE_PATTERN}|{NUMBER_PATTERN}") & (middle < float("inf")), middle)
