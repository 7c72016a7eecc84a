"""Strict parsing of CSV lines and their numeric fields.

Spark's CSV parser repairs unclosed quotes and supports only one null token. These expressions
detect malformed lines instead, so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from adyield.functions.numbers import finite

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?>{_QUOTED}|(?!")[^,]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DIGITS = r"\A *+[+-]?[0-9]++ *+\z"
_COUNT = r"\A *+[+-]?[0-9]++(?:\.0)? *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    # find_in_set is one call per field. isin would inline a comparison per token and push the
    # generated code past the compiler's size limit.
    return when(find_in_set(text, lit(",".join(NULL_TOKENS))) == 0, text)


def split_line(line: Column) -> Column:
    """Split a CSV line into fields, or return null if a quoted field is not properly closed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE), transform(raw_fields, _unquote)
    )


def parse_digits(text: Column) -> Column:
    """Parse a signed 64-bit integer, or return null if it is invalid or out of range."""
    return when(text.rlike(_DIGITS), text.try_cast("long"))


def parse_count(text: Column) -> Column:
    """Parse an integer like :func:`parse_digits`, also accepting spreadsheet-style ``26.0``."""
    return when(text.rlike(_COUNT), substring_index(text, ".", 1).try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number such as ``1``, ``0.``, ``.5`` or ``1e-3``, or return null."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))
