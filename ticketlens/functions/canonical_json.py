"""Canonical JSON of a row and its SHA-256, as JVM-side expressions.

Canonical form: keys sorted, separators ``,`` and ``:`` without spaces,
strings with every character outside printable ASCII escaped (``\\n``,
``\\r``, ``\\t``, ``\\b``, ``\\f`` short forms, otherwise ``\\uXXXX`` in
lower-case hex, characters above U+FFFF as surrogate pairs), integers as
numbers, nulls as ``null`` and timestamps as UTC ``YYYY-MM-DDTHH:MM:SS``
with ``.ffffff`` only when non-zero, then ``Z``. Two rows with the same
content therefore get the same digest on any engine that follows the form.

Strings made only of printable ASCII (the common case) take a fast path;
others are escaped through their UTF-16 code units with a higher-order
``transform``, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from ticketlens.functions.timestamps import iso_utc_text

# Printable ASCII except the quote and the backslash needs no escaping.
PLAIN_TEXT = r'\A[ !#-\[\]-~]*\z'
# JSON short escapes, by UTF-16 code unit (upper-case hex).
SHORT_ESCAPES = {
    "0022": '\\"', "005C": "\\\\", "000A": "\\n", "000D": "\\r", "0009": "\\t", "0008": "\\b", "000C": "\\f",
}


def _escape_unit(unit: Column) -> Column:
    expr = None
    for code, text in SHORT_ESCAPES.items():
        expr = (F.when(unit == code, F.lit(text)) if expr is None else expr.when(unit == code, F.lit(text)))
    printable = (unit >= F.lit("0020")) & (unit <= F.lit("007E"))
    return (expr.when(printable, F.decode(F.unhex(unit), "UTF-16BE"))
            .otherwise(F.concat(F.lit("\\u"), F.lower(unit))))


def json_string(text: Column) -> Column:
    """A JSON string literal (with quotes) for ``text``, or ``null``."""
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), F.lit(1))
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    body = F.when(text.rlike(PLAIN_TEXT), text).otherwise(escaped)
    return F.when(text.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_value(value: Column, dtype: DataType) -> Column:
    """The canonical JSON text of one value of type ``dtype``."""
    if isinstance(dtype, StringType):
        return json_string(value)
    if isinstance(dtype, (IntegerType, LongType, ShortType)):
        return F.coalesce(value.cast("string"), F.lit("null"))
    if isinstance(dtype, TimestampType):
        return F.coalesce(F.concat(F.lit('"'), iso_utc_text(value), F.lit('"')), F.lit("null"))
    if isinstance(dtype, BooleanType):
        return F.coalesce(F.when(value, F.lit("true")).otherwise(F.lit("false")), F.lit("null"))
    if isinstance(dtype, DateType):
        return F.coalesce(F.concat(F.lit('"'), F.date_format(value, "yyyy-MM-dd"), F.lit('"')), F.lit("null"))
    if isinstance(dtype, DoubleType):
        return F.coalesce(value.cast("string"), F.lit("null"))
    return json_string(value.cast("string"))


def canonical_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Canonical JSON object of ``columns`` (default: all) of ``df``, keys sorted."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = sorted(columns if columns is not None else list(types))
    pieces = []
    for i, name in enumerate(names):
        pieces.append(F.lit(("," if i else "") + '"' + name + '":'))
        pieces.append(json_value(F.col(name), types[name]))
    return F.concat(F.lit("{"), *pieces, F.lit("}"))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Lower-case hex SHA-256 of the row's canonical JSON."""
    return sha256_hex(canonical_json(df, columns))
