"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_string(col: Column | str) -> Column:
    """Lower-case with full Unicode rules, then strip leading and trailing U+0020 spaces.

    Tabs, line breaks and inner spaces are kept, and null stays null. Both steps are
    idempotent, so cleaning a cleaned value changes nothing.
    """
    return F.trim(F.lower(F.col(col) if isinstance(col, str) else col))


def is_blank(col: Column | str) -> Column:
    """True for a non-null text that is empty or holds only white space (any Unicode space)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(r"(?U)^\s*\z")
