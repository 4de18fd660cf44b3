"""Column expressions shared by the operators. All are built-in Spark functions."""

from podium.functions.codec import decode_json, encode_row, is_json_object
from podium.functions.dates import edition_season, edition_year, parse_compact_date
from podium.functions.numbers import decimal_number, finite_decimal, weight_kg
from podium.functions.text import clean_string, is_blank

__all__ = [
    "clean_string",
    "is_blank",
    "decimal_number",
    "finite_decimal",
    "weight_kg",
    "parse_compact_date",
    "edition_year",
    "edition_season",
    "encode_row",
    "decode_json",
    "is_json_object",
]
