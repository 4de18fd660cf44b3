"""JSON message codec: one row as one JSON object text, and back."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Timestamps are written with all six fraction digits (Spark's default keeps three), so a
# decoded timestamp equals the encoded one.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_row(*cols: str) -> Column:
    """The row (or the named columns) as the text of one JSON object.

    Field names are the column names and null fields are left out, so a decoder with the same
    schema gives the row back, timestamps to the microsecond included.
    """
    return F.to_json(F.struct(*(cols or ["*"])), JSON_WRITE_OPTIONS)


def _objects(text: Column, schema: T.StructType) -> Column:
    """The JSON objects of a text as an array, null if the text is anything else or broken UTF-8.

    The parser would stop at the end of the first value. Inside brackets it must go on to the closing
    one, so what follows an object makes the text fail or adds an element.
    """
    inside = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(inside, T.ArrayType(schema), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and one JSON object, with nothing after it; false for arrays,
    scalars, cut-off or non-JSON text and for null."""
    found = _objects(text, T.StructType([]))
    return F.coalesce((F.size(found) == 1) & F.get(found, F.lit(0)).isNotNull(), F.lit(False))


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Decode a JSON object text by ``schema`` into a struct.

    A text field takes a JSON string's text and the JSON text of any other value (5 gives ``'5'``); an
    integer field takes integer numbers only (a number given as a JSON string, or a fraction, is
    null). Absent fields and JSON nulls are null, extra fields are ignored, and of a repeated field the last
    counts. Text that is not a JSON object (an array, a scalar, a cut-off object, no JSON at all)
    gives null in every field, and null text a null struct. Decoding never fails.
    """
    found = _objects(text, schema)
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    # Both uses of ``found`` are always evaluated, so Spark parses the text once for them; inside a condition it would not.
    only = F.get(found, F.when(F.size(found) == 1, F.lit(0)))
    return F.coalesce(only, F.when(text.isNotNull(), nothing))
