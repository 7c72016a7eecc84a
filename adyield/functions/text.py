"""Case conversion and number formatting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    initcap,
    lit,
    regexp_replace,
    translate,
    when,
)

from adyield.functions.columns import ColumnLike, as_column

_TITLE_CASE_WORD = r"\A[A-Z][a-z]*+\z"


def title_case(text: ColumnLike) -> Column:
    """Capitalise every run of letters: ``port d'ambrelle`` becomes ``Port D'Ambrelle``.

    ``initcap`` starts a word only after a space, so each run is lent a space for the length of
    that call. Most values are a single word that is right already, and skip the detour.
    """
    text = as_column(text)
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    titled = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    result = when(text.rlike(_TITLE_CASE_WORD), text).otherwise(titled)
    # Explicit null propagation lets Spark evaluate null checks without running the case conversion.
    return when(text.isNotNull(), coalesce(result, lit("")))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def two_decimals(value: Column) -> Column:
    """Format a number with two decimal places, e.g. ``1234.50``."""
    return value.cast("decimal(38,2)").cast("string")


def dollars(amount: Column, grouped: bool = True) -> Column:
    """Format as ``$1,234.50`` or ``$-1,234.50``, with thousands separators only if ``grouped``."""
    return concat(
        lit("$"), format_number(amount, 2) if grouped else two_decimals(amount)
    )


def percent(value: Column) -> Column:
    """Format a percentage with two decimal places, e.g. ``1234.50%``."""
    return concat(two_decimals(value), lit("%"))
